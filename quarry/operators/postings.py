"""Skill demand and salary analysis over the job-postings star schema.

Tables: ``job_postings_fact`` (one posting per row), ``skills_job_dim`` (the
bridge: one row per posting and skill mention), ``skills_dim`` (the skill
catalogue) and ``company_dim``.

Conventions shared by every report:

* skills and companies are grouped by their *name* string, exactly, so two
  catalogue ids with one name form one group;
* counts are bridge rows, repeated bridge rows included;
* joins are inner: a bridge row naming an unknown skill (or, where postings
  are involved, an unknown posting) drops out;
* top-k reports break ties by name in byte order, so results are repeatable;
* means are exact decimal means rounded half away from zero.

Each report is one declarative plan.  Catalyst pushes role and salary
filters into the Parquet scan, prunes columns, and chooses a broadcast join
for the skill catalogue when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks the
size at run time and falls back to a sort-merge join beyond it).  Grouping by
skill name aggregates partially before the shuffle, so a hot skill such as
"sql" costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.numeric import exact_mean, round_half_up
from quarry.functions.sqltext import duck_exact_mean

# The five roles the job-market analysis reports on, in its order.
ANALYSED_ROLES = (
    "Data Analyst",
    "Data Engineer",
    "Data Scientist",
    "Machine Learning Engineer",
    "Business Analyst",
)

# Salaries are DOUBLE; up to 6 decimals are kept exactly when averaging.
_SALARY_SCALE = 6


def _mentions(bridge: DataFrame, skills: DataFrame) -> DataFrame:
    """Bridge rows with their skill name (inner join on skill_id)."""
    return bridge.select("job_id", "skill_id").join(skills.select("skill_id", "skills"), "skill_id")


def _top(df: DataFrame, n: int | None, *order) -> DataFrame:
    ordered = df.orderBy(*order)
    return ordered.limit(n) if n is not None else ordered


def filter_postings(jobs: DataFrame, role: str | None = None, salaried: bool = False) -> DataFrame:
    """Postings of one short role title (exact, case-sensitive) and/or with a
    stated salary."""
    out = jobs
    if role is not None:
        out = out.where(F.col("job_title_short") == F.lit(role))
    if salaried:
        out = out.where(F.col("salary_year_avg").isNotNull())
    return out


def job_titles(jobs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` postings with the smallest job_id: full and short titles."""
    return jobs.orderBy("job_id").limit(n).select("job_title", "job_title_short")


def distinct_roles(jobs: DataFrame) -> DataFrame:
    """Distinct short role titles, byte order, NULL last."""
    return jobs.select("job_title_short").distinct().orderBy(F.asc_nulls_last("job_title_short"))


def role_demand(jobs: DataFrame) -> DataFrame:
    """Postings per short role title, most demanded first."""
    return (
        jobs.groupBy("job_title_short")
        .agg(F.count(F.lit(1)).alias("demand_count"))
        .orderBy(F.desc("demand_count"), F.asc("job_title_short"))
    )


def skill_catalog_counts(skills: DataFrame) -> DataFrame:
    """Catalogue rows per (skill name, type); no postings involved."""
    return (
        skills.groupBy("skills", "type")
        .agg(F.count(F.lit(1)).alias("demand_count"))
        .orderBy(F.desc("demand_count"), "skills", "type")
    )


def skill_demand(bridge: DataFrame, skills: DataFrame, n: int | None = 10) -> DataFrame:
    """Mentions per skill name across all bridge rows; top ``n``."""
    counts = _mentions(bridge, skills).groupBy("skills").agg(F.count(F.lit(1)).alias("demand_count"))
    return _top(counts, n, F.desc("demand_count"), F.asc("skills"))


def _role_mentions(jobs: DataFrame, bridge: DataFrame, skills: DataFrame, role: str | None) -> DataFrame:
    postings = filter_postings(jobs, role=role).select("job_id", "job_title_short")
    return postings.join(bridge.select("job_id", "skill_id"), "job_id").join(
        skills.select("skill_id", "skills"), "skill_id"
    )


def top_skills_for_role(
    jobs: DataFrame, bridge: DataFrame, skills: DataFrame, role: str | None = "Data Analyst", n: int = 10
) -> DataFrame:
    """Skills most requested by postings of ``role`` (all postings if None)."""
    counts = _role_mentions(jobs, bridge, skills, role).groupBy("skills").agg(F.count(F.lit(1)).alias("demand_count"))
    return _top(counts, n, F.desc("demand_count"), F.asc("skills"))


def top_skills_each_role(
    jobs: DataFrame, bridge: DataFrame, skills: DataFrame, roles=ANALYSED_ROLES, n: int = 10
) -> DataFrame:
    """Top ``n`` skills of every role in ``roles`` from one join and one
    aggregation; ``rank`` 1..n per role."""
    postings = jobs.where(F.col("job_title_short").isin(list(roles))).select("job_id", "job_title_short")
    counts = (
        postings.join(bridge.select("job_id", "skill_id"), "job_id")
        .join(skills.select("skill_id", "skills"), "skill_id")
        .groupBy("job_title_short", "skills")
        .agg(F.count(F.lit(1)).alias("demand_count"))
    )
    w = Window.partitionBy("job_title_short").orderBy(F.desc("demand_count"), F.asc("skills"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        "job_title_short", F.col("rank").cast("int").alias("rank"), "skills", "demand_count"
    ).orderBy("job_title_short", "rank")


def skill_cooccurrence(bridge: DataFrame, skills: DataFrame, n: int = 20) -> DataFrame:
    """Pairs of skills named on the same posting most often.

    A pair is two bridge rows of one posting with ``skill_id`` first < second,
    grouped by the two names.  Repeated bridge rows are first collapsed into
    a weight per (posting, skill id), so the pairs generated per posting are
    bounded by its distinct catalogue skills, and each pair counts
    weight1 * weight2, exactly as the pairs of repeated rows would.
    """
    weighted = (
        _mentions(bridge, skills).groupBy("job_id", "skill_id", "skills").agg(F.count(F.lit(1)).alias("w"))
    )
    a = weighted.select("job_id", F.col("skill_id").alias("id1"), F.col("skills").alias("skill1"), F.col("w").alias("w1"))
    b = weighted.select("job_id", F.col("skill_id").alias("id2"), F.col("skills").alias("skill2"), F.col("w").alias("w2"))
    pairs = a.join(b, "job_id").where(F.col("id1") < F.col("id2"))
    counts = pairs.groupBy("skill1", "skill2").agg(F.sum(F.col("w1") * F.col("w2")).cast("bigint").alias("co_occurrence_count"))
    return _top(counts, n, F.desc("co_occurrence_count"), F.asc("skill1"), F.asc("skill2"))


def skill_demand_by_remote(jobs: DataFrame, bridge: DataFrame, skills: DataFrame, n: int = 20) -> DataFrame:
    """Mentions per (skill name, remote flag); first ``n`` by skill name, then
    flag NULL, true, false."""
    mentions = (
        jobs.select("job_id", "job_work_from_home")
        .join(bridge.select("job_id", "skill_id"), "job_id")
        .join(skills.select("skill_id", "skills"), "skill_id")
    )
    counts = mentions.groupBy("skills", "job_work_from_home").agg(F.count(F.lit(1)).alias("demand_count"))
    return _top(counts, n, F.asc("skills"), F.desc_nulls_first("job_work_from_home"))


def skill_demand_monthly_trend(jobs: DataFrame, bridge: DataFrame, skills: DataFrame) -> DataFrame:
    """Mentions and distinct postings per (skill name, UTC month)."""
    mentions = (
        jobs.select("job_id", F.trunc(F.to_date("job_posted_date"), "month").alias("month"))
        .join(bridge.select("job_id", "skill_id"), "job_id")
        .join(skills.select("skill_id", "skills"), "skill_id")
    )
    return (
        mentions.groupBy("skills", "month")
        .agg(F.count(F.lit(1)).alias("demand_count"), F.countDistinct("job_id").alias("postings"))
        .orderBy("skills", "month")
    )


def salaried_postings(jobs: DataFrame, role: str = "Data Analyst") -> DataFrame:
    """Postings of ``role`` that state a salary, all columns."""
    return filter_postings(jobs, role=role, salaried=True)


def _is_senior(title) -> F.Column:
    return title.startswith("Senior")


def salary_by_role(jobs: DataFrame) -> DataFrame:
    """Per short title: postings with a salary, whole-number mean and median.
    Non-senior titles first, then by title."""
    salaried = filter_postings(jobs, salaried=True)
    out = salaried.groupBy("job_title_short").agg(
        F.count(F.lit(1)).alias("num_postings"),
        exact_mean("salary_year_avg", 0, _SALARY_SCALE).alias("avg_salary"),
        round_half_up(F.median("salary_year_avg"), 0).alias("median_salary"),
    )
    return out.orderBy(_is_senior(F.col("job_title_short")).cast("int"), "job_title_short")


def salary_stats_by_role(jobs: DataFrame) -> DataFrame:
    """Per short title: count, mean (2 dp), extremes and median; best paid first."""
    salaried = filter_postings(jobs, salaried=True)
    out = salaried.groupBy("job_title_short").agg(
        F.count(F.lit(1)).alias("num_jobs"),
        exact_mean("salary_year_avg", 2, _SALARY_SCALE).alias("avg_salary"),
        F.min("salary_year_avg").alias("min_salary"),
        F.max("salary_year_avg").alias("max_salary"),
        F.median("salary_year_avg").cast("double").alias("median_salary"),
    )
    return out.orderBy(F.desc("avg_salary"), "job_title_short")


def senior_premium(jobs: DataFrame) -> DataFrame:
    """Per role family, how much senior titles out-earn the others, in %.

    Each title's mean salary is rounded to a whole number first; the family
    is the title with every 'Senior ' removed.
    """
    per_title = filter_postings(jobs, salaried=True).groupBy("job_title_short").agg(
        exact_mean("salary_year_avg", 0, _SALARY_SCALE).alias("avg_salary")
    )
    senior = _is_senior(F.col("job_title_short"))
    fam = per_title.groupBy(F.replace(F.col("job_title_short"), F.lit("Senior "), F.lit("")).alias("role_family")).agg(
        F.max(F.when(~senior, F.col("avg_salary"))).alias("junior_avg_salary"),
        F.max(F.when(senior, F.col("avg_salary"))).alias("senior_avg_salary"),
    )
    j = F.col("junior_avg_salary").cast("decimal(20,0)")
    s = F.col("senior_avg_salary").cast("decimal(20,0)")
    pct = F.round(F.try_divide((s - j) * F.lit(100), j), 1).cast("double")
    return fam.withColumn("senior_premium_pct", pct).orderBy(F.desc_nulls_first("senior_premium_pct"), "role_family")


def salary_by_work_type(jobs: DataFrame) -> DataFrame:
    """Remote versus on-site (false and NULL) salary summary."""
    work_type = F.when(F.col("job_work_from_home"), F.lit("Remote")).otherwise(F.lit("On-site"))
    out = filter_postings(jobs, salaried=True).groupBy(work_type.alias("work_type")).agg(
        F.count(F.lit(1)).alias("num_jobs"),
        exact_mean("salary_year_avg", 2, _SALARY_SCALE).alias("avg_salary"),
        round_half_up(F.min("salary_year_avg"), 2).alias("min_salary"),
        round_half_up(F.max("salary_year_avg"), 2).alias("max_salary"),
    )
    return out.orderBy(F.desc("avg_salary"), "work_type")


def top_paying_companies(jobs: DataFrame, companies: DataFrame, min_jobs: int = 5, n: int = 20) -> DataFrame:
    """Companies (by name) with the highest mean salary among those with at
    least ``min_jobs`` salaried postings.

    Salaries are summed per company_id before the join, so a recruiter with a
    large share of all postings reaches the join as one row.
    """
    scale = _SALARY_SCALE
    per_company = filter_postings(jobs, salaried=True).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("salary_year_avg").cast(f"decimal(26,{scale})")).alias("total"),
        F.min("salary_year_avg").alias("lo"),
        F.max("salary_year_avg").alias("hi"),
    )
    named = per_company.join(companies.select("company_id", F.col("name").alias("company_name")), "company_id")
    agg = named.groupBy("company_name").agg(
        F.sum("n").alias("num_jobs"),
        F.sum("total").cast(f"decimal(26,{scale})").alias("total"),
        round_half_up(F.min("lo"), 2).alias("min_salary"),
        round_half_up(F.max("hi"), 2).alias("max_salary"),
    )
    avg = F.round(F.try_divide(F.col("total"), F.col("num_jobs").cast("decimal(20,0)")), 2).cast("double")
    out = agg.where(F.col("num_jobs") >= min_jobs).select(
        "company_name", F.col("num_jobs").cast("bigint").alias("num_jobs"), avg.alias("avg_salary"), "min_salary", "max_salary"
    )
    return _top(out, n, F.desc("avg_salary"), F.asc("company_name"))


def _salaried_mentions(jobs: DataFrame, bridge: DataFrame, skills: DataFrame) -> DataFrame:
    return (
        filter_postings(jobs, salaried=True)
        .select("job_id", "salary_year_avg")
        .join(bridge.select("job_id", "skill_id"), "job_id")
        .join(skills.select("skill_id", "skills"), "skill_id")
    )


def skill_salary(jobs: DataFrame, bridge: DataFrame, skills: DataFrame, min_jobs: int = 5, n: int = 20) -> DataFrame:
    """Mean salary per skill over salaried mentions; the ``n`` skills with the
    most such mentions (at least ``min_jobs``)."""
    out = (
        _salaried_mentions(jobs, bridge, skills)
        .groupBy("skills")
        .agg(F.count(F.lit(1)).alias("num_jobs"), exact_mean("salary_year_avg", 2, _SALARY_SCALE).alias("avg_salary"))
        .where(F.col("num_jobs") >= min_jobs)
    )
    return _top(out, n, F.desc("num_jobs"), F.asc("skills"))


def skill_salary_levels(
    jobs: DataFrame, bridge: DataFrame, skills: DataFrame, more_than: int = 10, n: int = 10
) -> DataFrame:
    """Exact salary levels shared by more than ``more_than`` mentions of one
    skill; the ``n`` highest levels."""
    out = (
        _salaried_mentions(jobs, bridge, skills)
        .groupBy("skills", "salary_year_avg")
        .agg(F.count(F.lit(1)).alias("num_jobs"))
        .where(F.col("num_jobs") > more_than)
        .select("skills", round_half_up("salary_year_avg", 2).alias("avg_salary"), "num_jobs", "salary_year_avg")
    )
    return _top(out, n, F.desc("salary_year_avg"), F.asc("skills")).drop("salary_year_avg")


def approx_skill_job_reach(bridge: DataFrame, skills: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per skill name: exact mentions and an HyperLogLog++ estimate of
    distinct postings (relative standard deviation ``rsd``)."""
    return _mentions(bridge, skills).groupBy("skills").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.approx_count_distinct("job_id", rsd).cast("bigint").alias("jobs"),
    ).orderBy("skills")


def approx_salary_percentiles_by_role(jobs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per short title: exact count and approximate salary quartiles (rank
    error at most n / ``accuracy``), each an observed salary."""
    q = F.percentile_approx("salary_year_avg", [0.25, 0.5, 0.75], accuracy)
    out = filter_postings(jobs, salaried=True).groupBy("job_title_short").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return out.select(
        "job_title_short",
        "n",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
    ).orderBy("job_title_short")


# ---------------------------------------------------------------------------
# DuckDB reference queries over views named after the tables.

SKILL_DEMAND_SQL = """
SELECT s.skills, count(*) AS demand_count
FROM skills_job_dim b JOIN skills_dim s ON b.skill_id = s.skill_id
GROUP BY s.skills ORDER BY demand_count DESC, s.skills LIMIT 10
"""

TOP_DATA_ANALYST_SKILLS_SQL = """
SELECT s.skills, count(*) AS demand_count
FROM job_postings_fact j JOIN skills_job_dim b ON j.job_id = b.job_id
JOIN skills_dim s ON b.skill_id = s.skill_id
WHERE j.job_title_short = 'Data Analyst'
GROUP BY s.skills ORDER BY demand_count DESC, s.skills LIMIT 10
"""

TOP_SKILLS_EACH_ROLE_SQL = """
SELECT job_title_short, CAST(rank AS INTEGER) AS rank, skills, demand_count FROM (
  SELECT j.job_title_short, s.skills, count(*) AS demand_count,
         row_number() OVER (PARTITION BY j.job_title_short ORDER BY count(*) DESC, s.skills) AS rank
  FROM job_postings_fact j JOIN skills_job_dim b ON j.job_id = b.job_id
  JOIN skills_dim s ON b.skill_id = s.skill_id
  WHERE j.job_title_short IN ('Data Analyst', 'Data Engineer', 'Data Scientist',
                              'Machine Learning Engineer', 'Business Analyst')
  GROUP BY j.job_title_short, s.skills) t
WHERE rank <= 10 ORDER BY job_title_short, rank
"""

SKILL_COOCCURRENCE_SQL = """
SELECT s1.skills AS skill1, s2.skills AS skill2, count(*) AS co_occurrence_count
FROM skills_job_dim a JOIN skills_job_dim b ON a.job_id = b.job_id AND a.skill_id < b.skill_id
JOIN skills_dim s1 ON a.skill_id = s1.skill_id
JOIN skills_dim s2 ON b.skill_id = s2.skill_id
GROUP BY s1.skills, s2.skills
ORDER BY co_occurrence_count DESC, skill1, skill2 LIMIT 20
"""

SKILL_DEMAND_BY_REMOTE_SQL = """
SELECT s.skills, j.job_work_from_home, count(*) AS demand_count
FROM job_postings_fact j JOIN skills_job_dim b ON j.job_id = b.job_id
JOIN skills_dim s ON b.skill_id = s.skill_id
GROUP BY s.skills, j.job_work_from_home
ORDER BY s.skills, j.job_work_from_home DESC NULLS FIRST LIMIT 20
"""

SKILL_DEMAND_MONTHLY_TREND_SQL = """
SELECT s.skills, CAST(date_trunc('month', j.job_posted_date AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS demand_count, count(DISTINCT j.job_id) AS postings
FROM job_postings_fact j JOIN skills_job_dim b ON j.job_id = b.job_id
JOIN skills_dim s ON b.skill_id = s.skill_id
GROUP BY 1, 2
"""

ROLE_DEMAND_SQL = """
SELECT job_title_short, count(*) AS demand_count FROM job_postings_fact
GROUP BY job_title_short ORDER BY demand_count DESC, job_title_short
"""

DISTINCT_ROLES_SQL = """
SELECT DISTINCT job_title_short FROM job_postings_fact ORDER BY job_title_short NULLS LAST
"""

JOB_TITLES_PREVIEW_SQL = """
SELECT job_title, job_title_short FROM job_postings_fact ORDER BY job_id LIMIT 10
"""

SKILL_CATALOG_COUNTS_SQL = """
SELECT skills, type, count(*) AS demand_count FROM skills_dim
GROUP BY skills, type ORDER BY demand_count DESC, skills, type
"""

SALARIED_DATA_ANALYST_POSTINGS_SQL = """
SELECT * FROM job_postings_fact
WHERE job_title_short = 'Data Analyst' AND salary_year_avg IS NOT NULL
"""

SALARY_BY_ROLE_SQL = f"""
SELECT job_title_short, count(*) AS num_postings,
       {duck_exact_mean('salary_year_avg', 0, 6)} AS avg_salary,
       CAST(round(CAST(median(salary_year_avg) AS DECIMAL(38,6)), 0) AS DOUBLE) AS median_salary
FROM job_postings_fact WHERE salary_year_avg IS NOT NULL
GROUP BY job_title_short
ORDER BY CASE WHEN job_title_short LIKE 'Senior%' THEN 1 ELSE 0 END, job_title_short
"""

SALARY_STATS_BY_ROLE_SQL = f"""
SELECT job_title_short, count(*) AS num_jobs,
       {duck_exact_mean('salary_year_avg', 2, 6)} AS avg_salary,
       min(salary_year_avg) AS min_salary, max(salary_year_avg) AS max_salary,
       CAST(median(salary_year_avg) AS DOUBLE) AS median_salary
FROM job_postings_fact WHERE salary_year_avg IS NOT NULL
GROUP BY job_title_short ORDER BY avg_salary DESC, job_title_short
"""

SENIOR_PREMIUM_SQL = f"""
WITH t AS (
  SELECT job_title_short, {duck_exact_mean('salary_year_avg', 0, 6)} AS avg_salary
  FROM job_postings_fact WHERE salary_year_avg IS NOT NULL GROUP BY job_title_short),
f AS (
  SELECT replace(job_title_short, 'Senior ', '') AS role_family,
         max(CASE WHEN job_title_short NOT LIKE 'Senior%' THEN avg_salary END) AS junior_avg_salary,
         max(CASE WHEN job_title_short LIKE 'Senior%' THEN avg_salary END) AS senior_avg_salary
  FROM t GROUP BY 1)
SELECT role_family, junior_avg_salary, senior_avg_salary,
       CASE WHEN junior_avg_salary <> 0 THEN CAST(round(
         CAST(senior_avg_salary - junior_avg_salary AS DECIMAL(38,6)) * 100
         / CAST(junior_avg_salary AS DECIMAL(38,6)), 1) AS DOUBLE) END AS senior_premium_pct
FROM f ORDER BY senior_premium_pct DESC NULLS FIRST, role_family
"""

SALARY_BY_WORK_TYPE_SQL = f"""
SELECT CASE WHEN job_work_from_home THEN 'Remote' ELSE 'On-site' END AS work_type,
       count(*) AS num_jobs, {duck_exact_mean('salary_year_avg', 2, 6)} AS avg_salary,
       min(salary_year_avg) AS min_salary, max(salary_year_avg) AS max_salary
FROM job_postings_fact WHERE salary_year_avg IS NOT NULL
GROUP BY 1 ORDER BY avg_salary DESC
"""

TOP_PAYING_COMPANIES_SQL = f"""
SELECT c.name AS company_name, count(*) AS num_jobs,
       {duck_exact_mean('j.salary_year_avg', 2, 6)} AS avg_salary,
       min(j.salary_year_avg) AS min_salary, max(j.salary_year_avg) AS max_salary
FROM job_postings_fact j JOIN company_dim c ON j.company_id = c.company_id
WHERE j.salary_year_avg IS NOT NULL
GROUP BY c.name HAVING count(*) >= 5
ORDER BY avg_salary DESC, company_name LIMIT 20
"""

SKILL_SALARY_SQL = f"""
SELECT s.skills, count(*) AS num_jobs, {duck_exact_mean('j.salary_year_avg', 2, 6)} AS avg_salary
FROM job_postings_fact j JOIN skills_job_dim b ON j.job_id = b.job_id
JOIN skills_dim s ON b.skill_id = s.skill_id
WHERE j.salary_year_avg IS NOT NULL
GROUP BY s.skills HAVING count(*) >= 5
ORDER BY num_jobs DESC, s.skills LIMIT 20
"""

SKILL_SALARY_LEVELS_SQL = """
SELECT s.skills, CAST(round(CAST(j.salary_year_avg AS DECIMAL(38,6)), 2) AS DOUBLE) AS avg_salary,
       count(*) AS num_jobs
FROM job_postings_fact j JOIN skills_job_dim b ON j.job_id = b.job_id
JOIN skills_dim s ON b.skill_id = s.skill_id
WHERE j.salary_year_avg IS NOT NULL
GROUP BY s.skills, j.salary_year_avg HAVING count(*) > 10
ORDER BY j.salary_year_avg DESC, s.skills LIMIT 10
"""
