"""Job-market reports against DuckDB reference queries over the same tables."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import flat_postings
from quarry.operators import postings as P
from quarry.operators import role_skills
from quarry.plans import job_market as J

from .conftest import assert_same_rows, data_dir, duck_rows, rows_of

CASES = [
    (J.skill_demand, P.SKILL_DEMAND_SQL, True),
    (J.top_data_analyst_skills, P.TOP_DATA_ANALYST_SKILLS_SQL, True),
    (J.top_skills_each_role, P.TOP_SKILLS_EACH_ROLE_SQL, True),
    (J.skill_cooccurrence, P.SKILL_COOCCURRENCE_SQL, True),
    (J.skill_demand_by_remote, P.SKILL_DEMAND_BY_REMOTE_SQL, True),
    (J.skill_demand_monthly_trend, P.SKILL_DEMAND_MONTHLY_TREND_SQL, False),
    (J.role_demand, P.ROLE_DEMAND_SQL, True),
    (J.distinct_roles, P.DISTINCT_ROLES_SQL, True),
    (J.job_titles_preview, P.JOB_TITLES_PREVIEW_SQL, True),
    (J.skill_catalog_counts, P.SKILL_CATALOG_COUNTS_SQL, True),
    (J.salaried_data_analyst_postings, P.SALARIED_DATA_ANALYST_POSTINGS_SQL, False),
    (J.salary_by_role, P.SALARY_BY_ROLE_SQL, True),
    (J.salary_stats_by_role, P.SALARY_STATS_BY_ROLE_SQL, True),
    (J.senior_premium, P.SENIOR_PREMIUM_SQL, True),
    (J.salary_by_work_type, P.SALARY_BY_WORK_TYPE_SQL, True),
    (J.top_paying_companies, P.TOP_PAYING_COMPANIES_SQL, True),
    (J.skill_salary, P.SKILL_SALARY_SQL, True),
    (J.skill_salary_levels, P.SKILL_SALARY_LEVELS_SQL, True),
    (J.skill_share_by_role, role_skills.ROLE_SKILL_SHARE_SQL, False),
    (J.skill_pay_premium, role_skills.SKILL_PAY_PREMIUM_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, scale, run, sql, ordered):
    got = rows_of(run(spark, data_dir(scale)))
    want = duck_rows(sql, scale)
    assert_same_rows(got, want, ordered=ordered)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_notebook_runs_save_every_report_whole(spark, scratch, scale):
    folder = data_dir(scale)
    jobs, bridge = J._jobs(spark, folder), J._bridge(spark, folder)
    skills, companies = J._skills(spark, folder), J._companies(spark, folder)
    runs = [
        (J.run_skill_demand_analysis, J.skill_demand_reports(jobs, bridge, skills)),
        (J.run_salary_analysis, J.salary_reports(jobs, bridge, skills, companies)),
    ]
    for i, (run, reports) in enumerate(runs):
        saved = {r["report"]: (r["rows"], r["path"]) for r in run(spark, folder, f"{scratch}/{i}").collect()}
        assert list(saved) == list(reports)
        for name, df in reports.items():
            n, path = saved[name]
            back = rows_of(spark.read.parquet(path))
            assert n == len(back)
            assert_same_rows(back, rows_of(df), ordered=False)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flat_table_matches_reference_sql(spark, scratch, scale):
    got = J.write_flat_postings(spark, data_dir(scale), scratch)
    assert got.count() == J._jobs(spark, data_dir(scale)).count()
    assert_same_rows(rows_of(got), duck_rows(flat_postings.FLAT_POSTINGS_SQL, scale), ordered=False)
    bridge, known = J._bridge(spark, data_dir(scale)).count(), duck_rows(
        "SELECT count(*) FROM skills_job_dim SEMI JOIN job_postings_fact USING (job_id) SEMI JOIN skills_dim USING (skill_id)", scale
    )
    assert spark.read.parquet(f"{scratch}/quarantine").count() == bridge - known[0][0]


def _market(spark):
    jobs = [
        (1, 7, "Data  Analyst", 100.0), (2, 7, "data analyst ", 50.0), (3, 9, "Data Analyst", 31.0), (4, 9, "Data Analyst", None),
        (5, 7, "DBA\t", 10.0), (6, 7, "dba", 0.0),
    ]
    bridge = [(1, 1), (1, 1), (1, 2), (1, 3), (3, 1), (4, 1), (4, 99), (77, 1), (77, 99), (6, 2)]
    return (
        spark.createDataFrame(jobs, "job_id long, company_id long, job_title_short string, salary_year_avg double"),
        spark.createDataFrame(bridge, "job_id long, skill_id long"),
        spark.createDataFrame([(1, "sql"), (2, "r"), (3, "sql")], "skill_id long, skills string"),
        spark.createDataFrame([(7, " Acme ")], "company_id long, name string"),
    )


def test_flat_postings_and_their_quarantine(spark):
    jobs, bridge, skills, companies = _market(spark)
    got = {r.job_id: (r.role, r.company_name, r.skills) for r in flat_postings.flat_postings(jobs, bridge, skills, companies).collect()}
    assert got == {
        1: ("Data Analyst", " Acme ", ["r", "sql"]), 2: ("Data Analyst", " Acme ", []), 3: ("Data Analyst", None, ["sql"]),
        4: ("Data Analyst", None, ["sql"]), 5: ("DBA", " Acme ", []), 6: ("DBA", " Acme ", ["r"]),
    }
    broken = sorted(tuple(r) for r in flat_postings.broken_references(jobs, bridge, skills).collect())
    assert broken == [(4, 99, "unknown_skill"), (77, 1, "unknown_job"), (77, 99, "unknown_job")]


def test_share_and_premium_within_a_role(spark):
    jobs, bridge, skills, _ = _market(spark)
    jobs = jobs.withColumn("job_title_short", F.substring(F.lower(F.trim("job_title_short")), 1, 2))
    share = sorted(tuple(r) for r in role_skills.role_skill_share(jobs, bridge, skills).collect())
    assert share == [("da", 1, "sql", 5, 3, 4, 0.75), ("da", 2, "r", 1, 1, 4, 0.25), ("db", 1, "r", 1, 1, 2, 0.5)]
    # sql: (100 + 31) / 2 with, 50 without; r: 100 with, (50 + 31) / 2 without.
    pay = sorted(tuple(r) for r in role_skills.skill_pay_premium(jobs, bridge, skills).collect())
    assert pay == [("da", "r", 1, 100.0, 2, 40.5, 146.9), ("da", "sql", 2, 65.5, 1, 50.0, 31.0), ("db", "r", 1, 0.0, 1, 10.0, -100.0)]
    alone = role_skills.skill_pay_premium(jobs.where("job_id = 1"), bridge, skills).where("skills = 'r'").first()
    assert tuple(alone)[2:] == (1, 100.0, 0, None, None)


def test_bundles_match_counting_every_set(spark):
    rng = random.Random(5)
    asked = {job: set(rng.sample("abcdef", rng.randint(0, 4))) | ({"a", "b"} if job % 3 else set()) for job in range(200)}
    ids = {name: i for i, name in enumerate("abcdef")}
    bridge = [(job, ids[name]) for job, names in asked.items() for name in names] + [(0, 77), (999, 1), (1, 0), (1, 0)]
    asked[1].add("a")
    got = role_skills.skill_bundles(
        spark.createDataFrame([(job,) for job in asked], "job_id long"),
        spark.createDataFrame(bridge, "job_id long, skill_id long"),
        spark.createDataFrame([(i, name) for name, i in ids.items()], "skill_id long, skills string"),
        least=20, share=0.12,
    )
    sets = [set(some) for size in range(2, 7) for some in itertools.combinations("abcdef", size)]
    want = {tuple(sorted(s)): n for s in sets if (n := sum(s <= names for names in asked.values())) >= 24}
    assert {tuple(r.skills): r.postings for r in got.collect()} == want and want
