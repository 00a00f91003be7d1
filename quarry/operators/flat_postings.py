"""The postings star schema as one flat table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tidy_roles(titles: DataFrame) -> DataFrame:
    """``(job_title_short, role)`` for every distinct title.

    White space is trimmed and reduced to single spaces.  Titles that then
    differ only in letter case are one role, spelled as on most rows; ties go to
    the smallest spelling.
    """
    spelling = F.trim(F.regexp_replace("job_title_short", r"\s+", " "))
    counts = titles.groupBy("job_title_short").agg(F.count("*").alias("n"))
    counts = counts.select("job_title_short", spelling.alias("spelling"), F.lower(spelling).alias("key"), "n")
    spellings = counts.groupBy("key", "spelling").agg(F.sum("n").alias("n"))
    best = spellings.groupBy("key").agg(F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias("role"))
    return counts.join(best, "key").select("job_title_short", "role")


def flat_postings(jobs: DataFrame, bridge: DataFrame, skills: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per posting: its columns, a tidied ``role``, the ``company_name``
    (NULL if unknown) and the sorted distinct names of its ``skills``, an empty
    list if it has none."""
    named = bridge.join(skills.select("skill_id", "skills"), "skill_id").groupBy("job_id")
    named = named.agg(F.array_sort(F.collect_set("skills")).alias("skills"))
    names = companies.select("company_id", F.col("name").alias("company_name"))
    flat = jobs.join(tidy_roles(jobs), "job_title_short").join(names, "company_id", "left").join(named, "job_id", "left")
    none = F.array().cast("array<string>")
    return flat.select(*jobs.columns, "role", "company_name", F.coalesce("skills", none).alias("skills"))


def broken_references(jobs: DataFrame, bridge: DataFrame, skills: DataFrame) -> DataFrame:
    """Bridge rows that name no posting or no skill, with the ``reason``:
    ``unknown_job`` before ``unknown_skill``."""
    known = bridge.join(skills.select("skill_id", F.lit(True).alias("has_skill")), "skill_id", "left")
    known = known.join(jobs.select("job_id", F.lit(True).alias("has_job")), "job_id", "left")
    reason = F.when(F.col("has_job").isNull(), "unknown_job").when(F.col("has_skill").isNull(), "unknown_skill")
    return known.select(*bridge.columns, reason.alias("reason")).where("reason is not null")


FLAT_POSTINGS_SQL = r"""
WITH s AS (SELECT *, trim(regexp_replace(job_title_short, '\s+', ' ', 'g')) AS spelling FROM job_postings_fact),
roles AS (
  SELECT DISTINCT ON (lower(spelling)) lower(spelling) AS key, spelling AS role
  FROM (SELECT spelling, count(*) AS n FROM s GROUP BY 1) ORDER BY lower(spelling), n DESC, spelling),
named AS (SELECT job_id, list_sort(list(DISTINCT skills)) AS skills FROM skills_job_dim JOIN skills_dim USING (skill_id) GROUP BY 1)
SELECT s.* EXCLUDE (spelling), role, name AS company_name, coalesce(named.skills, []) AS skills
FROM s JOIN roles ON key = lower(spelling) LEFT JOIN company_dim USING (company_id) LEFT JOIN named USING (job_id)
"""
