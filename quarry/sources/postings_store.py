"""The postings star schema as stored tables that deliveries are loaded into.

Four tables of the session's catalog make up a store: ``<store>_postings`` and
``<store>_job_skills``, both kept by month, and the names in
``<store>_companies`` and ``<store>_skills``.  A company or skill gets its key
when it is first delivered and keeps it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators.ordering import with_earlier_total
from quarry.sources.catalog import ensure_table, replace_days
from quarry.sources.tables import reliable_checkpoint

POSTING_COLUMNS = (
    "job_id bigint, company_id bigint, job_title_short string, job_title string, job_location string, "
    "job_schedule_type string, job_work_from_home boolean, job_posted_date timestamp, job_country string, "
    "salary_year_avg double, month date"
)
#: Month under which postings without a date are kept.
NO_DATE = dt.date(1970, 1, 1)


def ensure_postings_store(spark: SparkSession, store: str, folder: str) -> None:
    """Create those of the store's tables that are missing, below ``folder``."""
    tables = {
        "postings": (POSTING_COLUMNS, "month"),
        "job_skills": ("job_id bigint, skill_id bigint, month date", "month"),
        "companies": ("id bigint, name string", None),
        "skills": ("id bigint, name string", None),
    }
    for table, (columns, month) in tables.items():
        ensure_table(spark, f"{store}_{table}", StructType.fromDDL(columns), f"{folder}/{table}", month)


def _add_names(spark: SparkSession, table: str, names: DataFrame) -> None:
    """Give keys to those of ``names`` that the table doesn't hold yet."""
    known = spark.table(table)
    new = names.where("name is not null").distinct().join(known, "name", "left_anti")
    highest = known.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    numbered = with_earlier_total(new.select("name", F.lit(0).alias("all"), F.lit(1).alias("one")), "all", ["name"], "one")
    numbered.select((F.col("earlier") + highest + 1).alias("id"), "name").write.insertInto(table)


def load_delivery(spark: SparkSession, store: str, delivery: DataFrame) -> None:
    """Load flat postings, with their ``company_name`` and list of ``skills``.

    A posting that is already stored is replaced, with its skills.  Where a
    delivery holds a ``job_id`` several times, the row with the latest posting
    date counts, of those the greatest.  Only months that hold a delivered
    posting, in its old or its new version, are written anew.  Loading a
    delivery again, also after a run that stopped halfway, changes nothing more.
    """
    others = [c for c in delivery.columns if c not in ("job_id", "job_posted_date")]
    rows = delivery.groupBy("job_id").agg(F.max(F.struct("job_posted_date", *others)).alias("row")).select("job_id", "row.*")
    month = F.coalesce(F.trunc("job_posted_date", "month"), F.lit(NO_DATE))
    rows = reliable_checkpoint(rows.withColumn("month", month))
    skills = rows.select("job_id", F.explode(F.array_distinct("skills")).alias("name"), "month")
    _add_names(spark, f"{store}_companies", rows.select(F.col("company_name").alias("name")))
    _add_names(spark, f"{store}_skills", skills.select("name"))

    companies = spark.table(f"{store}_companies").toDF("company_id", "company_name")
    new = {
        "postings": rows.join(companies, "company_name", "left"),
        "job_skills": skills.join(spark.table(f"{store}_skills").toDF("skill_id", "name"), "name"),
    }
    # The bridge goes first: its old months are found through the postings.
    old = spark.table(f"{store}_postings").join(rows.select("job_id"), "job_id", "left_semi")
    months = [row["month"] for row in rows.select("month").union(old.select("month")).distinct().collect()]
    for table in ("job_skills", "postings"):
        stored = spark.table(f"{store}_{table}")
        kept = stored.where(F.col("month").isin(months)).join(rows.select("job_id"), "job_id", "left_anti")
        kept = kept.select(*stored.columns)
        replace_days(spark, f"{store}_{table}", kept.union(new[table].select(*stored.columns)), months)


def stored_postings(spark: SparkSession, store: str) -> DataFrame:
    """The store as one flat table: a row per posting, with its company's key
    and name and the sorted names of its skills, an empty list if it has none."""
    postings = spark.table(f"{store}_postings").drop("month")
    named = spark.table(f"{store}_job_skills").join(spark.table(f"{store}_skills").toDF("skill_id", "name"), "skill_id")
    named = named.groupBy("job_id").agg(F.array_sort(F.collect_set("name")).alias("skills"))
    companies = spark.table(f"{store}_companies").toDF("company_id", "company_name")
    flat = postings.join(companies, "company_id", "left").join(named, "job_id", "left")
    none = F.array().cast("array<string>")
    job_id, company_id, *others = postings.columns
    return flat.select(job_id, company_id, "company_name", *others, F.coalesce("skills", none).alias("skills"))
