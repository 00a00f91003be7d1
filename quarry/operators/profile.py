"""Profiling and cleaning for any table: shape, missing values, modes,
summary statistics, frequencies, conversion rates and the numbers behind box
plots, histograms and density curves.

Statistics that the rest of a report depends on (a mode, a mean, quartiles,
the histogram range) are computed in one aggregate and come back to the
driver as a single row of scalars; the per-row work then runs with those
values as literals.  No step gathers a column or a group into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.ordering import exact_quantiles
from quarry.sources.tables import empty_frame, small_frame

_FLOATING = (T.FloatType, T.DoubleType)
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for a floating column."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, _FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def numeric_columns(df: DataFrame, exclude=("row_id",)) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC) and f.name not in exclude]


def table_shape(df: DataFrame) -> DataFrame:
    """Row and column counts."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_columns", F.lit(len(df.columns)).cast("int"))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column, in table order, from one aggregate."""
    counts = df.agg(*[F.count_if(_missing(df, c)).alias(f"c{i}") for i, c in enumerate(df.columns)])
    rows = F.inline(
        F.array(
            *[
                F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(f"c{i}").alias("null_count"))
                for i, c in enumerate(df.columns)
            ]
        )
    )
    return counts.select(rows).orderBy("pos").select("column_name", F.col("null_count").cast("bigint"))


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Rows with no NULL (or floating NaN) in any column."""
    return df.na.drop(how="any")


def drop_columns(df: DataFrame, columns) -> DataFrame:
    """Remove the named columns; naming a missing column is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"no such column(s): {missing}")
    return df.drop(*columns)


def map_values(df: DataFrame, column: str, mapping: dict, data_type: str = "int") -> DataFrame:
    """Recode ``column`` through ``mapping`` (exact matches); anything else,
    NULL included, becomes NULL.  Column order is kept."""
    expr = None
    for k, v in mapping.items():
        cond = F.col(column) == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return df.withColumn(column, expr.cast(data_type))


def yes_no_to_int(df: DataFrame, column: str = "y") -> DataFrame:
    """'no' -> 0, 'yes' -> 1, anything else -> NULL."""
    return map_values(df, column, {"no": 0, "yes": 1})


def attach_target(features: DataFrame, target: DataFrame, key: str = "row_id") -> DataFrame:
    """Left-join a separately delivered target to the feature rows by key."""
    return features.join(target, key, "left")


def _mode(df: DataFrame, name: str) -> DataFrame:
    """One row ``b``: the most frequent non-NULL value ``v`` of a column and its
    frequency ``n``, the smallest value winning a tie (native order: bytes or
    numbers).  Values are counted by groups, never gathered."""
    counts = df.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.min_by(F.struct("v", "n"), F.struct((-F.col("n")).alias("k"), F.col("v"))).alias("b"))


def _mode_row(df: DataFrame, name: str) -> DataFrame:
    """(column_name, mode, frequency) for one column."""
    return _mode(df, name).select(
        F.lit(name).alias("column_name"),
        F.col("b.v").cast("string").alias("mode"),
        F.coalesce(F.col("b.n"), F.lit(0)).cast("bigint").alias("frequency"),
    )


def column_mode(df: DataFrame, columns) -> DataFrame:
    """Most frequent value and its frequency for each listed column."""
    out = None
    for i, c in enumerate(columns):
        row = _mode_row(df, c).withColumn("_pos", F.lit(i))
        out = row if out is None else out.unionByName(row)
    return out.orderBy("_pos").drop("_pos")


def column_modes(df: DataFrame, columns) -> dict:
    """Mode of each listed column as a Python value (None for a column with no
    values); ties go to the smallest value."""
    return {c: (_mode(df, c).first()["b"] or {"v": None})["v"] for c in columns}


def impute_mode(df: DataFrame, columns) -> DataFrame:
    """Fill NULLs of each listed column with that column's mode."""
    modes = column_modes(df, columns)
    out = df
    for c, m in modes.items():
        if m is not None:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(m).cast(df.schema[c].dataType)))
    return out


def describe_numeric(df: DataFrame, columns=None) -> DataFrame:
    """Per numeric column: count, mean, sample deviation, min, interpolated
    quartiles, max, over non-NULL values."""
    columns = list(columns or numeric_columns(df))
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs.append(F.struct(F.count(x), F.avg(x), F.stddev_samp(x), F.min(x), F.max(x)).alias(str(i)))
    stats = df.agg(*aggs).first()
    quartiles = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    rows = []
    for (count, mean, std, low, high), c in zip(stats, columns):
        rows.append((c, count, mean, std, low, *(quartiles[c] or [None] * 3), high))
    return small_frame(
        df.sparkSession,
        rows,
        "column_name string, count bigint, mean double, std double, min double, p25 double, p50 double, p75 double, max double",
    )


def column_stats(df: DataFrame, column: str = "age") -> DataFrame:
    """Mean, min, max, median and sample deviation of one column."""
    x = F.col(column)
    median = (exact_quantiles(df, [column], [0.5])[column] or [None])[0]
    return df.agg(
        F.avg(x.cast("double")).alias("mean"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.lit(median).cast("double").alias("median"),
        F.stddev_samp(x.cast("double")).alias("std"),
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency and percentage of each non-NULL value, most frequent first."""
    present = df.where(F.col(column).isNotNull())
    total = present.agg(F.count(F.lit(1))).first()[0]
    counts = present.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("count"))
    pct = (F.col("count") * F.lit(100.0)) / F.lit(float(total or 1))
    return counts.orderBy(F.desc("count"), F.asc("v")).select(
        F.col("v").cast("string").alias("value"), "count", pct.alias("pct")
    )


def rate_by_group(df: DataFrame, group: str, outcome: str = "y", values=("no", "yes")) -> DataFrame:
    """Share of each outcome value among a group's rows with a known outcome;
    a value that never occurs gives 0.0."""
    known = df.where(F.col(group).isNotNull())
    rows = F.count(F.col(outcome))
    aggs = [rows.alias("rows")]
    for v in values:
        aggs.append(F.coalesce(F.try_divide(F.count_if(F.col(outcome) == F.lit(v)), rows).cast("double"), F.lit(0.0)).alias(f"share_{v}"))
    return known.groupBy(F.col(group).cast("string").alias("group_value")).agg(*aggs).orderBy("group_value")


def box_stats(df: DataFrame, column: str = "age") -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR of the box,
    and the number of values beyond each whisker."""
    x = F.col(column).cast("double")
    q = exact_quantiles(df, [column], [0.25, 0.5, 0.75])[column]
    spark = df.sparkSession
    schema = (
        "q1 double, median double, q3 double, iqr double, lower_whisker double, upper_whisker double, "
        "n_low_outliers bigint, n_high_outliers bigint"
    )
    if q is None:
        return small_frame(spark, [(None, None, None, None, None, None, 0, 0)], schema)
    q1, med, q3 = q
    iqr = q3 - q1
    lo_fence, hi_fence = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    stats = df.agg(
        F.min(F.when(x >= F.lit(lo_fence), x)).alias("lower_whisker"),
        F.max(F.when(x <= F.lit(hi_fence), x)).alias("upper_whisker"),
    ).first()
    lw, uw = stats["lower_whisker"], stats["upper_whisker"]
    counts = df.agg(
        F.count_if(x < F.lit(lw)).alias("lo"),
        F.count_if(x > F.lit(uw)).alias("hi"),
    ).first()
    return small_frame(spark, [(q1, med, q3, iqr, lw, uw, int(counts["lo"]), int(counts["hi"]))], schema)


def _range(df: DataFrame, column: str):
    x = F.col(column).cast("double")
    r = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi"), F.count(x).alias("n"), F.stddev_samp(x).alias("s")).first()
    return r["lo"], r["hi"], int(r["n"]), r["s"]


def histogram(df: DataFrame, column: str = "age", bins: int = 15) -> DataFrame:
    """Equal-width bins from min to max (the last bin closed), empty bins
    kept; a constant column spans value - 0.5 .. value + 0.5."""
    spark = df.sparkSession
    lo, hi, n, _ = _range(df, column)
    schema = "bin int, bin_start double, bin_end double, count bigint"
    if n == 0:
        return empty_frame(spark, schema)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    x = F.col(column).cast("double")

    def start(i):
        return F.lit(lo) + (i - 1) * F.lit(width)

    def end(i):
        return F.when(i == bins, F.lit(hi)).otherwise(F.lit(lo) + i * F.lit(width))

    guess = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(1)), F.lit(bins))
    fixed = (
        F.when(x < start(guess), guess - 1)
        .when((x >= end(guess)) & (guess < bins), guess + 1)
        .otherwise(guess)
    )
    counts = df.where(x.isNotNull()).groupBy(fixed.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    b = F.col("bin")
    return (
        grid.join(counts, "bin", "left")
        .select(
            b,
            start(b).alias("bin_start"),
            end(b).alias("bin_end"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy("bin")
    )


def kde(df: DataFrame, column: str = "age", grid: int = 200, bins: int = 15) -> DataFrame:
    """Gaussian kernel density over ``grid`` points from min to max with
    Scott's bandwidth ``s * n^(-1/5)``, also scaled to histogram counts.

    Values are first counted per distinct value (partially, map-side); each
    distinct value then adds its weighted kernel to every grid point, and the
    grid sums are aggregated per point.  No pairs of rows are formed.
    """
    spark = df.sparkSession
    lo, hi, n, s = _range(df, column)
    schema = "i int, x double, density double, scaled double"
    if n == 0 or s is None or s == 0:
        return empty_frame(spark, schema)
    h = s * n ** (-0.2)
    step = (hi - lo) / (grid - 1)
    x = F.col(column).cast("double")
    weights = df.where(x.isNotNull()).groupBy(x.alias("v")).agg(F.count(F.lit(1)).alias("w"))
    points = F.sequence(F.lit(0), F.lit(grid - 1))
    per_point = weights.select(F.col("v"), F.col("w"), F.posexplode(points).alias("_p", "i"))
    gx = F.lit(lo) + F.col("i") * F.lit(step)
    z = (gx - F.col("v")) / F.lit(h)
    phi = F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    sums = per_point.groupBy("i").agg(F.sum(F.col("w") * phi).alias("k"))
    density = F.col("k") / F.lit(n * h)
    return sums.select(
        F.col("i").cast("int").alias("i"),
        (F.lit(lo) + F.col("i") * F.lit(step)).alias("x"),
        density.alias("density"),
        (density * F.lit(n * (hi - lo) / bins)).alias("scaled"),
    ).orderBy("i")


def standardize(df: DataFrame, columns, key: str = "row_id", keep_other: bool = False) -> DataFrame:
    """Z-scores with the population deviation, from one aggregate of means
    and deviations; a constant column gives 0 and NULL stays NULL."""
    stats = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in columns],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in columns],
    ).first()
    out = []
    for c in columns:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        x = F.col(c).cast("double")
        if m is None:
            z = F.lit(None).cast("double")
        elif not s:
            z = F.when(x.isNotNull(), F.lit(0.0))
        else:
            z = (x - F.lit(m)) / F.lit(s)
        out.append(z.alias(c))
    if keep_other:
        return df.select(*[c if c not in columns else out[columns.index(c)] for c in df.columns])
    return df.select(key, *out)
