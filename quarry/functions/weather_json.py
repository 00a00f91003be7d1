"""Flattening and validating landed current-weather API responses.

A landed response is a row ``(request_id, status, body, fetched_at)`` where
``body`` is the raw JSON text the API returned.  Parsing uses Spark's VARIANT
type (``try_parse_json``), which keeps the JSON type of every value, so a
temperature sent as the string ``"20.99"`` can be told apart from the number
``20.99``, and a key that is present with ``null`` from one that is absent.
Everything runs as JVM expressions inside whole-stage code generation; no
Python runs per row.

The reading fields, and the JSON paths they come from:

====================  ============================
reading column        JSON path
====================  ============================
city                  ``name`` (trimmed)
country               ``sys.country``
temperature           ``main.temp``
feels_like            ``main.feels_like``
temp_min              ``main.temp_min``
temp_max              ``main.temp_max``
humidity              ``main.humidity``
pressure              ``main.pressure``
wind_speed            ``wind.speed``
wind_deg              ``wind.deg``
description           ``weather[0].description``
visibility            ``visibility``
cloudiness            ``clouds.all``
sunrise, sunset       ``sys.sunrise``, ``sys.sunset`` (epoch seconds)
====================  ============================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reasons a landed response is set aside, in the order they are tested.
REJECT_REASONS = (
    "http_status",
    "bad_json",
    "null_object",
    "empty_weather",
    "null_sun",
    "no_city",
    "bad_value",
)

# Sub-objects that must be JSON objects when they are present.
_OBJECTS = ("main", "wind", "clouds", "sys")

# (column, path) of the readings stored as DECIMAL(5,2).
_DECIMAL_FIELDS = (
    ("temperature", "$.main.temp"),
    ("feels_like", "$.main.feels_like"),
    ("temp_min", "$.main.temp_min"),
    ("temp_max", "$.main.temp_max"),
    ("wind_speed", "$.wind.speed"),
)
# (column, path) of the readings stored as INT; the JSON value must be whole.
_INT_FIELDS = (
    ("humidity", "$.main.humidity"),
    ("pressure", "$.main.pressure"),
    ("wind_deg", "$.wind.deg"),
    ("visibility", "$.visibility"),
    ("cloudiness", "$.clouds.all"),
)
# (column, path) of the readings stored as text.
_STRING_FIELDS = (
    ("country", "$.sys.country"),
    ("description", "$.weather[0].description"),
)
_SUN_FIELDS = (("sunrise", "$.sys.sunrise"), ("sunset", "$.sys.sunset"))

# Column order of a parsed reading (the readings table without its id).
READING_FIELDS = (
    "city",
    "country",
    "temperature",
    "feels_like",
    "temp_min",
    "temp_max",
    "humidity",
    "pressure",
    "wind_speed",
    "wind_deg",
    "description",
    "visibility",
    "cloudiness",
    "sunrise",
    "sunset",
    "fetched_at",
)

# Largest epoch second that formats as a timestamp (year 9999).
_MAX_EPOCH_SECONDS = 253402300799


def _kind(path: str) -> Column:
    """JSON type name at ``path``: 'BIGINT', 'DECIMAL(4,2)', 'STRING', 'VOID'
    (JSON null), 'OBJECT<...>', 'ARRAY<...>' ...; SQL NULL when absent."""
    return F.expr(f"schema_of_variant(variant_get(_v, '{path}'))")


def _is_number(kind: Column) -> Column:
    return kind.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$")


def _present(kind: Column) -> Column:
    """Present with a non-null value."""
    return kind.isNotNull() & (kind != F.lit("VOID"))


def _fit_5_2(raw: Column) -> Column:
    """Round half away from zero to 2 places; NULL unless it fits DECIMAL(5,2)."""
    rounded = F.round(raw, 2)
    return F.when(F.abs(rounded) < F.lit(1000), rounded.cast("decimal(5,2)"))


def _sun_text(seconds: Column) -> Column:
    return F.date_format(F.timestamp_seconds(seconds), "HH:mm 'UTC'")


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch input over all cores when it has fewer splits than
    cores (a few large files); parsing is CPU-bound.  Inputs that already
    have enough splits, and streams, are left as they are, so no shuffle is
    added at scale."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def _with_variant(raw: DataFrame) -> DataFrame:
    """Add the parsed body, NULL unless it is one JSON value and nothing else.

    The parser stops after the first value.  Text after it can't go on both as
    an element of an array and as a member of an object, so the body has none if
    it parses inside each.
    """
    alone = "try_parse_json(concat('[', body, ']')) IS NOT NULL AND try_parse_json(concat('{\"_\":', body, '}')) IS NOT NULL"
    return spread(raw).withColumn("_v", F.expr(f"CASE WHEN {alone} THEN try_parse_json(body) END"))


def _typed_fields(df: DataFrame) -> DataFrame:
    """Add, per used field, its JSON kind (``_k_<col>``) and its typed value
    (NULL when absent, null, wrongly typed or not fitting)."""
    cols = []
    for name, path in _DECIMAL_FIELDS + _INT_FIELDS + _STRING_FIELDS + _SUN_FIELDS:
        cols.append(_kind(path).alias(f"_k_{name}"))
    cols.append(_kind("$.name").alias("_k_city"))
    cols.append(_kind("$.weather").alias("_k_weather"))
    cols.append(_kind("$.weather[0]").alias("_k_weather0"))
    cols.append(F.expr("try_variant_get(_v, '$', 'map<string,variant>') IS NOT NULL").alias("_is_object"))
    cols.append(F.size(F.expr("try_variant_get(_v, '$.weather', 'array<variant>')")).alias("_n_weather"))
    for obj in _OBJECTS:
        cols.append(_kind(f"$.{obj}").alias(f"_k_{obj}"))
    for name, path in _DECIMAL_FIELDS:
        cols.append(_fit_5_2(F.expr(f"try_variant_get(_v, '{path}', 'decimal(38,18)')")).alias(f"_x_{name}"))
    for name, path in _INT_FIELDS:
        number = F.expr(f"try_variant_get(_v, '{path}', 'decimal(38,18)')")
        cols.append(F.when(number == F.floor(number), number.try_cast("int")).alias(f"_x_{name}"))
    for name, path in _STRING_FIELDS:
        cols.append(F.expr(f"try_variant_get(_v, '{path}', 'string')").alias(f"_x_{name}"))
    for name, path in _SUN_FIELDS:
        cols.append(F.expr(f"try_variant_get(_v, '{path}', 'bigint')").alias(f"_x_{name}"))
    cols.append(F.expr("try_variant_get(_v, '$.name', 'string')").alias("_x_city"))
    return df.select("*", *cols)


def _field_ok(name: str) -> Column:
    """True when the used field is absent, null, or of its JSON type and fits."""
    k = F.col(f"_k_{name}")
    x = F.col(f"_x_{name}")
    if name in {n for n, _ in _DECIMAL_FIELDS}:
        good = _is_number(k) & x.isNotNull()
    elif name in {n for n, _ in _INT_FIELDS}:
        good = _is_number(k) & x.isNotNull()
    elif name in {n for n, _ in _SUN_FIELDS}:
        good = _is_number(k) & x.isNotNull() & (F.abs(x) <= F.lit(_MAX_EPOCH_SECONDS))
    else:
        good = (k == F.lit("STRING")) & x.isNotNull()
    return ~_present(k) | good


def _object_kind_ok(name: str) -> Column:
    k = F.col(f"_k_{name}")
    return k.isNull() | k.startswith("OBJECT<")


def _reason(df: DataFrame) -> Column:
    city = F.trim(F.col("_x_city"))
    null_object = None
    for obj in _OBJECTS:
        bad = ~_object_kind_ok(obj)
        null_object = bad if null_object is None else (null_object | bad)
    weather_k = F.col("_k_weather")
    empty_weather = weather_k.isNotNull() & (~weather_k.startswith("ARRAY<") | (F.col("_n_weather") == 0))
    null_sun = (F.col("_k_sunrise") == F.lit("VOID")) | (F.col("_k_sunset") == F.lit("VOID"))
    no_city = (F.col("_k_city") != F.lit("STRING")) | F.col("_k_city").isNull() | (F.length(city) == 0)
    fields = [n for n, _ in _DECIMAL_FIELDS + _INT_FIELDS + _STRING_FIELDS + _SUN_FIELDS]
    bad_value = None
    for name in fields:
        bad = ~_field_ok(name)
        bad_value = bad if bad_value is None else (bad_value | bad)
    w0 = F.col("_k_weather0")
    bad_value = bad_value | (_present(w0) & ~w0.startswith("OBJECT<"))
    return (
        F.when(F.col("status") != 200, F.lit("http_status"))
        .when(~F.coalesce(F.col("_is_object"), F.lit(False)), F.lit("bad_json"))
        .when(null_object, F.lit("null_object"))
        .when(empty_weather, F.lit("empty_weather"))
        .when(null_sun, F.lit("null_sun"))
        .when(no_city, F.lit("no_city"))
        .when(bad_value, F.lit("bad_value"))
    )


def _sun_column(name: str) -> Column:
    """``HH:mm UTC`` text of an epoch-seconds field; '00:00 UTC' when the key
    (or the whole ``sys`` object) is absent."""
    k = F.col(f"_k_{name}")
    x = F.col(f"_x_{name}")
    sys_k = F.col("_k_sys")
    sys_absent = sys_k.isNull()
    sys_is_object = sys_k.startswith("OBJECT<")
    ok = _is_number(k) & x.isNotNull() & (F.abs(x) <= F.lit(_MAX_EPOCH_SECONDS))
    return (
        F.when(sys_absent, F.lit("00:00 UTC"))
        .when(sys_is_object & k.isNull(), F.lit("00:00 UTC"))
        .when(ok, _sun_text(x))
    )


def _reading_columns() -> list[Column]:
    city = F.trim(F.col("_x_city"))
    out = [F.when((F.col("_k_city") == "STRING") & (F.length(city) > 0), city).alias("city")]
    for name in READING_FIELDS[1:-1]:
        if name in ("sunrise", "sunset"):
            out.append(_sun_column(name).alias(name))
            continue
        k = F.col(f"_k_{name}")
        x = F.col(f"_x_{name}")
        if name in {n for n, _ in _DECIMAL_FIELDS}:
            out.append(F.when(_is_number(k), x).alias(name))
        elif name in {n for n, _ in _INT_FIELDS}:
            out.append(F.when(_is_number(k), x).alias(name))
        else:
            out.append(F.when(k == "STRING", x).alias(name))
    out.append(F.col("fetched_at"))
    return out


def classify_responses(raw: DataFrame) -> DataFrame:
    """Every landed row with its parsed reading fields and a ``reason``.

    ``reason`` is NULL for a valid response and otherwise the first entry of
    :data:`REJECT_REASONS` that applies.  Output columns: ``request_id``,
    ``status``, ``body``, ``reason`` and the sixteen :data:`READING_FIELDS`.
    """
    df = _typed_fields(_with_variant(raw.select("request_id", "status", "body", "fetched_at")))
    row = F.struct(
        F.col("request_id"),
        F.col("status"),
        F.col("body"),
        _reason(df).alias("reason"),
        *_reading_columns(),
    )
    return _parse_once(df, row)


def _parse_once(df: DataFrame, row: Column) -> DataFrame:
    """Emit ``row`` as the output columns through a one-element ``inline``.

    Catalyst pushes filters down through projections by substituting the
    projected expressions, which would copy the JSON parse into the filter
    once per field reference.  Columns produced by a generator cannot be
    substituted, so a later filter on ``reason`` or ``city`` stays above the
    single parse.
    """
    return df.select(F.inline(F.array(row)))


def parse_readings(raw: DataFrame) -> DataFrame:
    """Flatten each successful response into the sixteen reading fields.

    Keeps every landed row (replays included) with status 200 whose body is a
    JSON object, without validating it: a field that is absent, null, inside a
    null or non-object parent, of the wrong JSON type, or a decimal that does
    not fit DECIMAL(5,2) gives NULL.  An absent sunrise or sunset gives
    ``'00:00 UTC'``.
    """
    df = _typed_fields(_with_variant(raw.select("request_id", "status", "body", "fetched_at")))
    df = df.where((F.col("status") == 200) & F.coalesce(F.col("_is_object"), F.lit(False)))
    return _parse_once(df, F.struct(F.col("request_id"), *_reading_columns()))
