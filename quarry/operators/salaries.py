"""Yearly salaries estimated for all postings from those that state one."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import reliable_checkpoint

#: Postings are dealt to this many folds; each is estimated from the others.
FOLDS = 5
#: Traits are hashed to this many columns.
WIDTH = 1024
#: A trait's effect is drawn towards none as if by this many postings.
PRIOR_POSTINGS = 5
#: Salaries well above this count by their ratio, those below by their difference.
SCALE = 10_000
TRAITS = ("job_title_short", "job_country", "job_schedule_type", "job_work_from_home")


def salary_estimates(jobs: DataFrame, bridge: DataFrame, skills: DataFrame) -> DataFrame:
    """``(job_id, salary_year_avg, estimated_salary)`` for every posting.

    A ridge regression learns what each role, country, schedule, remote offer
    and skill adds.  A posting's estimate comes from the other folds only, so
    never from its own salary, and stays within the salaries stated there.  It
    is NULL if they state none, as with fewer than two stated salaries overall.
    """
    asked = bridge.join(skills.select("skill_id", "skills"), "skill_id").groupBy("job_id").agg(F.collect_set("skills").alias("asked"))
    traits = [F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in TRAITS]
    asked_for = F.transform(F.coalesce("asked", F.array().cast("array<string>")), lambda skill: F.concat(F.lit("skill="), skill))
    finite = F.abs("salary_year_avg") < float("inf")  # NaN is greater than infinity
    # Multiples of 1/1024 add up exactly, so the order of rows changes no estimate.
    label = F.round(F.asinh(F.col("salary_year_avg") / SCALE) * 1024) / 1024
    rows = jobs.join(asked, "job_id", "left").select(
        "job_id", "salary_year_avg", F.concat(F.array(*traits), asked_for).alias("traits"), F.when(finite, label).alias("label")
    )
    rows = reliable_checkpoint(HashingTF(numFeatures=WIDTH, binary=True, inputCol="traits", outputCol="features").transform(rows).drop("traits"))

    for seed in range(64):  # a few stated salaries may all fall into one fold
        fold = F.pmod(F.xxhash64("job_id", F.lit(seed)), F.lit(FOLDS))
        stated = rows.where("label is not null").groupBy(fold.alias("fold"))
        spans = stated.agg(F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high")).collect()
        if len(spans) > 1 or sum(span["n"] for span in spans) < 2:
            break
    parts = []
    for number in range(FOLDS):
        own, others = rows.where(fold == number), [span for span in spans if span["fold"] != number]
        if others:
            ridge = PRIOR_POSTINGS / sum(span["n"] for span in others)
            learner = LinearRegression(labelCol="label", solver="normal", regParam=ridge, standardization=False)
            model = learner.fit(rows.where((fold != number) & F.col("label").isNotNull()))
            low, high = min(span["low"] for span in others), max(span["high"] for span in others)
            within = F.greatest(F.least("prediction", F.lit(high)), F.lit(low))
            own = model.transform(own).withColumn("estimated_salary", F.round(F.sinh(within) * SCALE, 2))
        else:
            own = own.withColumn("estimated_salary", F.lit(None).cast("double"))
        parts.append(own.select("job_id", "salary_year_avg", "estimated_salary"))
    first, *rest = parts
    for part in rest:
        first = first.union(part)
    return first
