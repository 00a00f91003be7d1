"""Hourly temperature forecasts from earlier readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.instants import instant
from quarry.functions.numeric import exact_mean

#: An hour's swing in one country is drawn to that of all countries as if by
#: this many readings.
PRIOR_READINGS = 50


def temperature_forecast(w: DataFrame, day: dt.date) -> DataFrame:
    """``(city, hour, forecast_temp, actual_temp)`` for each UTC hour of ``day``
    and each city with a temperature before it.

    The forecast is the city's level plus the daily swing.  The swing is how far
    readings of that hour lie from their city's mean, on average over the
    country in which the city was read most; the level is the city's mean after
    taking the swing off each reading, so it does not depend on the hours at
    which the city happened to be read.  Only readings before ``day`` count.
    ``actual_temp`` is the mean of what was then measured, NULL without any.
    """
    start = dt.datetime.combine(day, dt.time())
    read = w.where("temperature is not null").select(
        "city", F.coalesce("country", F.lit("")).alias("country"), F.date_trunc("hour", "fetched_at").alias("hour"), "temperature"
    )
    # Sums per city, country and hour of day are all that the forecast needs.
    past = read.where(F.col("hour") < instant(start)).groupBy("city", "country", F.hour("hour").alias("of_day"))
    past = past.agg(F.count("*").alias("n"), F.sum("temperature").cast("double").alias("total"))
    means = past.groupBy("city").agg((F.sum("total") / F.sum("n")).alias("mean"))
    homes = past.groupBy("city", "country").agg(F.sum("n").alias("n"))
    homes = homes.groupBy("city").agg(F.min_by("country", F.struct(-F.col("n"), "country")).alias("country"))
    past = past.drop("country").join(homes, "city")
    off = past.join(means, "city").select("country", "of_day", "n", (F.col("total") - F.col("n") * F.col("mean")).alias("off"))
    off = off.groupBy("country", "of_day").agg(F.sum("n").alias("n"), F.sum("off").alias("off"))
    overall = off.groupBy("of_day").agg((F.sum("off") / F.sum("n")).alias("usual"))
    hours = homes.select("country").distinct().withColumn("of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
    swing = hours.join(off, ["country", "of_day"], "left").join(overall, "of_day", "left")
    usual = F.coalesce("usual", F.lit(0.0))
    drawn = (F.coalesce("off", F.lit(0.0)) + PRIOR_READINGS * usual) / (F.coalesce("n", F.lit(0)) + PRIOR_READINGS)
    swing = swing.select("country", "of_day", drawn.alias("swing"))
    levels = past.join(swing, ["country", "of_day"]).groupBy("city", "country")
    levels = levels.agg(((F.sum("total") - F.sum(F.col("n") * F.col("swing"))) / F.sum("n")).alias("level"))
    hour = F.timestamp_add("HOUR", F.col("of_day"), instant(start))
    forecast = levels.join(swing, "country").select("city", hour.alias("hour"), F.round(F.col("level") + F.col("swing"), 2).alias("forecast_temp"))
    then = read.where((F.col("hour") >= instant(start)) & (F.col("hour") < instant(start + dt.timedelta(days=1))))
    actual = then.groupBy("city", "hour").agg(exact_mean("temperature", 2, 2).alias("actual_temp"))
    return forecast.join(actual, ["city", "hour"], "left")
