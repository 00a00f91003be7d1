"""Occupancy and readmissions from hospital stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Days after a discharge within which an admission is a readmission.
FOLLOW_UP_DAYS = 30


def _stays(admissions: DataFrame) -> DataFrame:
    """Each stay once, without those that end before they begin."""
    return admissions.distinct().where("discharge_date >= date_of_admission")


def readmission_rates(admissions: DataFrame) -> DataFrame:
    """Per medical condition: discharges whose follow-up is complete, how many
    of them saw the patient admitted again within 30 days, and their share.

    A patient is a name, whatever its letter case and spacing, with a gender and
    a blood type.  Each patient's admissions and discharges are read from the
    latest back, so a discharge meets the next admission without a join.
    """
    name = F.lower(F.trim(F.regexp_replace("patient_name", r"\s+", " ")))
    stays = _stays(admissions).select(name.alias("name"), "gender", "blood_type", "medical_condition", "date_of_admission", "discharge_date")
    last = stays.agg(F.max("date_of_admission")).first()[0]
    events = stays.select(
        "name", "gender", "blood_type",
        F.inline(F.array(
            F.struct(F.col("date_of_admission").alias("day"), F.col("date_of_admission").alias("came"), F.lit(None).cast("string").alias("condition")),
            F.struct(F.col("discharge_date").alias("day"), F.lit(None).cast("date").alias("came"), F.col("medical_condition").alias("condition")),
        )),
    )
    # On one day discharges come first, so that only later admissions count.
    later = Window.partitionBy("name", "gender", "blood_type").orderBy(F.desc("day"), F.col("came").isNotNull())
    later = later.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = events.withColumn("next", F.min("came").over(later)).where(
        F.col("came").isNull() & (F.datediff(F.lit(last).cast("date"), "day") >= FOLLOW_UP_DAYS)
    )
    again = F.count_if(F.datediff("next", "day") <= FOLLOW_UP_DAYS)
    rates = counted.groupBy(F.col("condition").alias("medical_condition")).agg(F.count("*").alias("discharges"), again.alias("readmitted"))
    return rates.withColumn("rate", F.col("readmitted") / F.col("discharges"))


def daily_census(admissions: DataFrame) -> DataFrame:
    """Patients in hospital per medical condition and calendar day.

    A stay adds a patient on the day of admission and takes one away on the day
    of discharge, so the patients of a day are a running total; stays are never
    spread over their days.  Every condition has every day from the first
    admission to the last discharge of all.  Repeated rows are one stay, and
    stays that end before they begin are left out.
    """
    stays = _stays(admissions)
    turns = F.inline(
        F.array(
            F.struct(F.col("date_of_admission").alias("day"), F.lit(1).alias("came"), F.lit(0).alias("went")),
            F.struct(F.col("discharge_date").alias("day"), F.lit(0).alias("came"), F.lit(1).alias("went")),
        )
    )
    moves = stays.select("medical_condition", turns).groupBy("medical_condition", "day")
    moves = moves.agg(F.sum("came").alias("admitted"), F.sum("went").alias("discharged"))
    first, last = moves.agg(F.min("day"), F.max("day")).first()
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day")
    calendar = moves.select("medical_condition").distinct().select("medical_condition", days)
    so_far = Window.partitionBy("medical_condition").orderBy("day")
    return (
        calendar.join(moves, ["medical_condition", "day"], "left")
        .fillna(0, ["admitted", "discharged"])
        .withColumn("inpatients", F.sum(F.col("admitted") - F.col("discharged")).over(so_far))
    )


DAILY_CENSUS_SQL = """
WITH stays AS (SELECT DISTINCT * FROM admissions WHERE discharge_date >= date_of_admission),
days AS (
  SELECT medical_condition, CAST(unnest(generate_series(
    (SELECT min(date_of_admission) FROM stays), (SELECT max(discharge_date) FROM stays), INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT DISTINCT medical_condition FROM stays))
SELECT medical_condition, day,
       count(*) FILTER (WHERE date_of_admission = day) AS admitted,
       count(*) FILTER (WHERE discharge_date = day) AS discharged,
       count(*) FILTER (WHERE date_of_admission <= day AND day < discharge_date) AS inpatients
FROM days LEFT JOIN stays USING (medical_condition) GROUP BY ALL
"""

READMISSION_RATES_SQL = r"""
WITH stays AS (
  SELECT *, lower(trim(regexp_replace(patient_name, '\s+', ' ', 'g'))) AS name
  FROM (SELECT DISTINCT * FROM admissions) WHERE discharge_date >= date_of_admission)
SELECT medical_condition, count(*) AS discharges, count(*) FILTER (WHERE again) AS readmitted, count(*) FILTER (WHERE again) / count(*) AS rate
FROM (
  SELECT medical_condition, EXISTS (
    SELECT 1 FROM stays n WHERE n.name = s.name AND n.gender = s.gender AND n.blood_type = s.blood_type
      AND n.date_of_admission - s.discharge_date BETWEEN 1 AND 30) AS again
  FROM stays s WHERE (SELECT max(date_of_admission) FROM stays) - discharge_date >= 30)
GROUP BY medical_condition
"""
