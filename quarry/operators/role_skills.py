"""What skills mean within a role: how many of its postings ask for them, and
how much more these pay.  Roles and skills are exact names."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.sqltext import duck_exact_mean
from quarry.sources.tables import reliable_checkpoint


def _asked(postings: DataFrame, bridge: DataFrame, skills: DataFrame) -> DataFrame:
    """One row per posting and skill name, with how often the bridge says so;
    rows without a posting or a catalogued skill drop out."""
    named = bridge.join(skills.select("skill_id", "skills"), "skill_id")
    named = named.groupBy("job_id", "skills").agg(F.count("*").alias("mentions"))
    return named.join(postings, "job_id")


def role_skill_share(jobs: DataFrame, bridge: DataFrame, skills: DataFrame) -> DataFrame:
    """Per role and skill: bridge rows, postings, their share of all of the
    role's postings, and the skill's rank by postings."""
    postings = jobs.select("job_id", "job_title_short")
    roles = postings.groupBy("job_title_short").agg(F.count("*").alias("role_postings"))
    asked = _asked(postings, bridge, skills).groupBy("job_title_short", "skills")
    asked = asked.agg(F.sum("mentions").alias("demand_count"), F.count("*").alias("postings"))
    order = Window.partitionBy("job_title_short").orderBy(F.desc("postings"), "skills")
    return asked.join(roles, "job_title_short").select(
        "job_title_short",
        F.row_number().over(order).alias("rank"),
        "skills",
        "demand_count",
        "postings",
        "role_postings",
        (F.col("postings") / F.col("role_postings")).alias("share"),
    )


def skill_bundles(jobs: DataFrame, bridge: DataFrame, skills: DataFrame, least: int = 20, share: float = 0.01) -> DataFrame:
    """Sets of two or more skills that at least ``least`` postings and at least
    ``share`` of all postings ask for together, found by MLlib's parallel
    FP-growth over each posting's distinct skills."""
    asked = _asked(jobs.select("job_id"), bridge, skills).groupBy("job_id").agg(F.collect_set("skills").alias("items"))
    asked = reliable_checkpoint(asked)
    n, with_skills = jobs.count(), asked.count()
    needed = max(least, math.ceil(round(share * n, 6)))
    # Half a posting less, so that rounding can't raise the count needed.
    support = min(1.0, (needed - 0.5) / max(with_skills, 1))
    sets = FPGrowth(itemsCol="items", minSupport=support).fit(asked).freqItemsets.where((F.size("items") > 1) & (F.col("freq") >= needed))
    return sets.select(
        F.array_sort("items").alias("skills"), F.size("items").alias("size"), F.col("freq").alias("postings"), (F.col("freq") / n).alias("share")
    )


def _mean(total: Column, n: Column) -> Column:
    return F.round(F.try_divide(total.cast("decimal(26,6)"), n.cast("decimal(12,0)")), 2)


def skill_pay_premium(jobs: DataFrame, bridge: DataFrame, skills: DataFrame) -> DataFrame:
    """Per role and skill: salaried postings that ask for the skill and their
    mean salary, the same for the role's other postings, and the difference in
    percent.

    The other postings are the role's total less those with the skill, in exact
    decimals, so no posting is paired with skills it lacks.
    """
    paid = jobs.where("salary_year_avg is not null")
    paid = paid.select("job_id", "job_title_short", F.col("salary_year_avg").cast("decimal(16,6)").alias("salary"))
    roles = paid.groupBy("job_title_short").agg(F.count("*").alias("jobs"), F.sum("salary").alias("total"))
    with_skill = _asked(paid, bridge, skills).groupBy("job_title_short", "skills")
    with_skill = with_skill.agg(F.count("*").alias("jobs_with"), F.sum("salary").alias("total_with"))
    jobs_without = F.col("jobs") - F.col("jobs_with")
    pay = with_skill.join(roles, "job_title_short").select(
        "job_title_short",
        "skills",
        "jobs_with",
        _mean(F.col("total_with"), F.col("jobs_with")).alias("avg_with"),
        jobs_without.alias("jobs_without"),
        _mean(F.col("total") - F.col("total_with"), F.nullif(jobs_without, F.lit(0))).alias("avg_without"),
    )
    more = (F.col("avg_with") - F.col("avg_without")).cast("decimal(18,2)") * 100
    premium = F.round(F.try_divide(more, F.col("avg_without").cast("decimal(16,2)")), 1)
    return pay.select(
        "job_title_short",
        "skills",
        "jobs_with",
        F.col("avg_with").cast("double"),
        "jobs_without",
        F.col("avg_without").cast("double"),
        premium.cast("double").alias("premium_pct"),
    )


_ASKED_SQL = """
SELECT job_title_short, skills, job_id, any_value(salary_year_avg) AS salary_year_avg, count(*) AS mentions
FROM job_postings_fact JOIN skills_job_dim USING (job_id) JOIN skills_dim USING (skill_id) GROUP BY ALL
"""

ROLE_SKILL_SHARE_SQL = f"""
SELECT job_title_short, CAST(row_number() OVER (PARTITION BY job_title_short ORDER BY count(*) DESC, skills) AS INTEGER) AS rank,
       skills, CAST(sum(mentions) AS BIGINT) AS demand_count, count(*) AS postings, any_value(n) AS role_postings,
       count(*) / any_value(n) AS share
FROM ({_ASKED_SQL})
JOIN (SELECT job_title_short, count(*) AS n FROM job_postings_fact GROUP BY 1) USING (job_title_short)
GROUP BY job_title_short, skills
"""

SKILL_PAY_PREMIUM_SQL = f"""
WITH asked AS ({_ASKED_SQL}), pairs AS (SELECT DISTINCT job_title_short, skills FROM asked WHERE salary_year_avg IS NOT NULL),
pay AS (
  SELECT p.job_title_short, p.skills, a.job_id IS NOT NULL AS has, j.salary_year_avg AS salary
  FROM pairs p JOIN job_postings_fact j ON j.job_title_short = p.job_title_short AND j.salary_year_avg IS NOT NULL
  LEFT JOIN asked a ON a.job_id = j.job_id AND a.skills = p.skills),
means AS (
  SELECT job_title_short, skills,
         count(*) FILTER (WHERE has) AS jobs_with, {duck_exact_mean("CASE WHEN has THEN salary END", 2, 6)} AS avg_with,
         count(*) FILTER (WHERE NOT has) AS jobs_without, {duck_exact_mean("CASE WHEN NOT has THEN salary END", 2, 6)} AS avg_without
  FROM pay GROUP BY 1, 2)
SELECT *, CAST(round(CAST(1000000 * (avg_with - avg_without) / nullif(avg_without, 0) AS DECIMAL(38,6)) / 10000, 1) AS DOUBLE) AS premium_pct
FROM means
"""
