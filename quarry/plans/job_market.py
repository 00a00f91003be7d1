"""Job-market reports over a folder of star-schema tables.

Each function reads the whole tables it needs from ``folder`` (one
``<name>.parquet`` per table) and returns the report as a DataFrame.  The two
notebook jobs, :func:`skill_demand_analysis` and :func:`salary_analysis`, run
a whole set of reports and save each one as a Parquet table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.operators import flat_postings, role_skills, salaries
from quarry.operators import postings as P
from quarry.sources.tables import load_table, small_frame


def _jobs(spark, folder):
    return load_table(spark, folder, "job_postings_fact")


def _bridge(spark, folder):
    return load_table(spark, folder, "skills_job_dim")


def _skills(spark, folder):
    return load_table(spark, folder, "skills_dim")


def _companies(spark, folder):
    return load_table(spark, folder, "company_dim")


def skill_share_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each role's postings that ask for each skill."""
    return role_skills.role_skill_share(_jobs(spark, folder), _bridge(spark, folder), _skills(spark, folder))


def skill_pay_premium(spark: SparkSession, folder: str) -> DataFrame:
    """How much more postings pay that ask for a skill, within each role."""
    return role_skills.skill_pay_premium(_jobs(spark, folder), _bridge(spark, folder), _skills(spark, folder))


def skill_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of skills that many postings ask for together."""
    return role_skills.skill_bundles(_jobs(spark, folder), _bridge(spark, folder), _skills(spark, folder))


def salary_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """An estimated yearly salary for every posting, beside the stated one."""
    return salaries.salary_estimates(_jobs(spark, folder), _bridge(spark, folder), _skills(spark, folder))


def write_flat_postings(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the flat postings table to ``<out>/postings`` and the bridge rows
    that name no posting or no skill to ``<out>/quarantine``; returns the
    table."""
    tables = (_jobs(spark, folder), _bridge(spark, folder), _skills(spark, folder))
    flat_postings.flat_postings(*tables, _companies(spark, folder)).write.parquet(f"{out}/postings")
    flat_postings.broken_references(*tables).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/postings")


def job_titles_preview(spark: SparkSession, folder: str) -> DataFrame:
    return P.job_titles(_jobs(spark, folder), 10)


def distinct_roles(spark: SparkSession, folder: str) -> DataFrame:
    return P.distinct_roles(_jobs(spark, folder))


def role_demand(spark: SparkSession, folder: str) -> DataFrame:
    return P.role_demand(_jobs(spark, folder))


def skill_catalog_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.skill_catalog_counts(_skills(spark, folder))


def skill_demand(spark: SparkSession, folder: str) -> DataFrame:
    return P.skill_demand(_bridge(spark, folder), _skills(spark, folder), 10)


def top_data_analyst_skills(spark: SparkSession, folder: str) -> DataFrame:
    """The ten skills most requested by 'Data Analyst' postings."""
    return P.top_skills_for_role(_jobs(spark, folder), _bridge(spark, folder), _skills(spark, folder), "Data Analyst", 10)


def top_skills_each_role(spark: SparkSession, folder: str) -> DataFrame:
    return P.top_skills_each_role(_jobs(spark, folder), _bridge(spark, folder), _skills(spark, folder))


def skill_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return P.skill_cooccurrence(_bridge(spark, folder), _skills(spark, folder), 20)


def skill_demand_by_remote(spark: SparkSession, folder: str) -> DataFrame:
    return P.skill_demand_by_remote(_jobs(spark, folder), _bridge(spark, folder), _skills(spark, folder), 20)


def skill_demand_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return P.skill_demand_monthly_trend(_jobs(spark, folder), _bridge(spark, folder), _skills(spark, folder))


def salaried_data_analyst_postings(spark: SparkSession, folder: str) -> DataFrame:
    """'Data Analyst' postings that state a salary."""
    return P.salaried_postings(_jobs(spark, folder), "Data Analyst")


def salary_by_role(spark: SparkSession, folder: str) -> DataFrame:
    return P.salary_by_role(_jobs(spark, folder))


def salary_stats_by_role(spark: SparkSession, folder: str) -> DataFrame:
    return P.salary_stats_by_role(_jobs(spark, folder))


def senior_premium(spark: SparkSession, folder: str) -> DataFrame:
    return P.senior_premium(_jobs(spark, folder))


def salary_by_work_type(spark: SparkSession, folder: str) -> DataFrame:
    return P.salary_by_work_type(_jobs(spark, folder))


def top_paying_companies(spark: SparkSession, folder: str) -> DataFrame:
    return P.top_paying_companies(_jobs(spark, folder), _companies(spark, folder))


def skill_salary(spark: SparkSession, folder: str) -> DataFrame:
    return P.skill_salary(_jobs(spark, folder), _bridge(spark, folder), _skills(spark, folder))


def skill_salary_levels(spark: SparkSession, folder: str) -> DataFrame:
    return P.skill_salary_levels(_jobs(spark, folder), _bridge(spark, folder), _skills(spark, folder))


def approx_skill_job_reach(spark: SparkSession, folder: str) -> DataFrame:
    return P.approx_skill_job_reach(_bridge(spark, folder), _skills(spark, folder))


def approx_salary_percentiles_by_role(spark: SparkSession, folder: str) -> DataFrame:
    return P.approx_salary_percentiles_by_role(_jobs(spark, folder))


def _save_reports(reports: dict[str, DataFrame], out_folder: str, parallel: int = 4) -> DataFrame:
    """Write each report to ``<out_folder>/<name>`` (a new folder each; an
    existing one is an error) and return (report, rows) for all of them.

    Reports are small, independent aggregates: their jobs are submitted
    ``parallel`` at a time so that short jobs share the cores.  Each is
    written as one file, and its row count is observed during the write
    rather than read back."""
    spark = next(iter(reports.values())).sparkSession

    def save(name: str, df: DataFrame) -> tuple[str, int, str]:
        path = f"{out_folder.rstrip('/')}/{name}"
        written = Observation(name)
        df.observe(written, F.count(F.lit(1)).alias("n")).coalesce(1).write.mode("errorifexists").parquet(path)
        return name, int(written.get.get("n") or 0), path

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = list(pool.map(lambda item: save(*item), reports.items()))
    return small_frame(spark, rows, "report string, rows bigint, path string")


def skill_demand_reports(jobs: DataFrame, bridge: DataFrame, skills: DataFrame) -> dict[str, DataFrame]:
    """The job-market notebook's reports, in its order."""
    reports = {
        "role_demand": P.role_demand(jobs),
        "skill_demand": P.skill_demand(bridge, skills, 10),
        "top_skills_all_roles": P.top_skills_for_role(jobs, bridge, skills, None, 10),
        "top_skills_each_role": P.top_skills_each_role(jobs, bridge, skills),
        "skill_salary_levels": P.skill_salary_levels(jobs, bridge, skills),
        "skill_cooccurrence": P.skill_cooccurrence(bridge, skills, 20),
        "skill_demand_by_remote": P.skill_demand_by_remote(jobs, bridge, skills, 20),
    }
    for role in P.ANALYSED_ROLES:
        key = "top_skills_" + role.lower().replace(" ", "_")
        reports[key] = P.top_skills_for_role(jobs, bridge, skills, role, 10)
    return reports


def salary_reports(jobs: DataFrame, bridge: DataFrame, skills: DataFrame, companies: DataFrame) -> dict[str, DataFrame]:
    """The salary notebook's reports, in its order."""
    return {
        "distinct_roles": P.distinct_roles(jobs),
        "salary_by_role": P.salary_by_role(jobs),
        "senior_premium": P.senior_premium(jobs),
        "salary_stats_by_role": P.salary_stats_by_role(jobs),
        "top_paying_companies": P.top_paying_companies(jobs, companies),
        "salary_by_work_type": P.salary_by_work_type(jobs),
        "skill_salary": P.skill_salary(jobs, bridge, skills),
    }


def run_skill_demand_analysis(spark: SparkSession, folder: str, out_folder: str) -> DataFrame:
    """Run the job-market notebook end to end, saving every report under
    ``out_folder``; returns one row per saved report."""
    return _save_reports(skill_demand_reports(_jobs(spark, folder), _bridge(spark, folder), _skills(spark, folder)), out_folder)


def run_salary_analysis(spark: SparkSession, folder: str, out_folder: str) -> DataFrame:
    """Run the salary notebook end to end, saving every report under
    ``out_folder``; returns one row per saved report."""
    reports = salary_reports(_jobs(spark, folder), _bridge(spark, folder), _skills(spark, folder), _companies(spark, folder))
    return _save_reports(reports, out_folder)
