"""Feature encoding and binary logistic regression with held-out scoring.

Encoding and scaling are DataFrame jobs; the fit is MLlib's distributed
L-BFGS logistic regression, whose gradient is a tree aggregate over the
partitions of the training rows.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.readings_store import assign_ids
from quarry.sources.tables import reliable_checkpoint, small_frame

#: Most codes of one column that are sent to every task.
BROADCAST_CODES = 1_000_000

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def label_codes(df: DataFrame, columns) -> DataFrame:
    """Code book: (column, text value, numeric value, code) with codes
    0..k-1 in sorted value order per column (strings by bytes, numbers
    numerically).

    One scan emits a (column, value) pair per row and column, and one
    distinct (combined map-side) keeps each pair once.  The distinct values
    of all columns are then numbered in one dense, ordered numbering (a
    range-partitioned sort, never a single-partition window); each column's
    codes start at its first number.
    """
    pairs = []
    for c in columns:
        numeric = isinstance(df.schema[c].dataType, _NUMERIC)
        pairs.append(F.struct(
            F.lit(c).alias("column"),
            (F.lit(None).cast("string") if numeric else F.col(c).cast("string")).alias("s"),
            (F.col(c).cast("decimal(38,10)") if numeric else F.lit(None).cast("decimal(38,10)")).alias("d"),
        ))
    values = (
        df.select(F.inline(F.array(*pairs)))
        .where(F.col("s").isNotNull() | F.col("d").isNotNull())
        .distinct()
    )
    numbered, _ = assign_ids(values, 0, ["column", "d", "s"])
    first = numbered.groupBy("column").agg(F.min("id").alias("first"))
    return numbered.join(first, "column").select("column", "s", "d", (F.col("id") - F.col("first")).cast("int").alias("code"))


def label_encode(df: DataFrame, columns, keep_other: bool = True) -> DataFrame:
    """Replace each listed column by its ordinal code; NULL stays NULL.

    A column's codes are sent to every task while there are at most
    ``BROADCAST_CODES`` of them, so the table isn't shuffled by values such as
    yes and no.
    """
    book = reliable_checkpoint(label_codes(df, columns))
    sizes = {row["column"]: row["n"] for row in book.groupBy("column").agg(F.count("*").alias("n")).collect()}
    out = df
    for c in columns:
        numeric = isinstance(df.schema[c].dataType, _NUMERIC)
        value, kind = ("d", "decimal(38,10)") if numeric else ("s", "string")
        codes = book.where(F.col("column") == F.lit(c)).select(F.col(value).alias("_k"), F.col("code").alias("_code"))
        if sizes.get(c, 0) <= BROADCAST_CODES:
            codes = F.broadcast(codes)
        out = out.withColumn("_k", F.col(c).cast(kind)).join(codes, "_k", "left").withColumn(c, F.col("_code")).drop("_k", "_code")
    ordered = out.select(*df.columns)
    return ordered if keep_other else ordered.select("row_id", *columns)


def assemble(df: DataFrame, features, output: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="error").transform(df)


def fit_logistic(train: DataFrame, features, label: str = "label", c: float = 1.0, max_iter: int = 1000) -> LogisticRegressionModel:
    """Fit minimising ½‖w‖² + C·Σ log-loss with an unpenalised intercept.

    MLlib minimises mean log-loss + λ/2·‖w‖², so λ = 1 / (C·n) with
    standardisation off gives the same minimiser.
    """
    n = train.count()
    lr = LogisticRegression(
        featuresCol="features",
        labelCol=label,
        maxIter=max_iter,
        regParam=1.0 / (c * max(n, 1)),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        tol=1e-12,
        family="binomial",
    )
    return lr.fit(assemble(train, features))


def coefficients(spark, model: LogisticRegressionModel, features) -> DataFrame:
    """One row per term: each feature's coefficient, then the intercept."""
    rows = [(f, float(w)) for f, w in zip(features, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    return small_frame(spark, rows, "term string, coefficient double")


def score(model: LogisticRegressionModel, features) -> F.Column:
    """The model's linear score, intercept + w . x, as a column expression."""
    total = F.lit(float(model.intercept))
    for name, w in zip(features, model.coefficients.toArray()):
        total = total + F.lit(float(w)) * F.col(name).cast("double")
    return total


def predict(model: LogisticRegressionModel, df: DataFrame, features, keep=("row_id",)) -> DataFrame:
    """Probability of class 1 (the logistic of the linear score) and the
    predicted class, 1 when the probability is above 0.5.

    Scoring is a plain column expression built from the fitted coefficients,
    so it runs inside whole-stage code generation without shipping the model.
    """
    p1 = F.lit(1.0) / (F.lit(1.0) + F.exp(-score(model, features)))
    return df.select(*keep, p1.alias("probability"), F.when(p1 > 0.5, 1).otherwise(0).cast("int").alias("prediction"))


def accuracy(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Share of predictions equal to the label."""
    return pred.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


def classification_report(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy, macro and
    weighted averages; an undefined ratio is 0.0.

    The data pass is one grouped count (the confusion table, one row per
    label/prediction pair); the report is derived from those few counts.
    """
    spark = pred.sparkSession
    cells = pred.groupBy(F.col(label).alias("l"), F.col(prediction).alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()
    conf = {(r["l"], r["p"]): int(r["n"]) for r in cells}
    classes = sorted({k for pair in conf for k in pair if k is not None})
    total = sum(conf.values())

    def ratio(a, b):
        return a / b if b else 0.0

    rows, per_class = [], []
    for c in classes:
        tp = conf.get((c, c), 0)
        predicted = sum(v for (l_, p_), v in conf.items() if p_ == c)
        actual = sum(v for (l_, p_), v in conf.items() if l_ == c)
        prec, rec = ratio(tp, predicted), ratio(tp, actual)
        f1 = ratio(2 * prec * rec, prec + rec)
        per_class.append((prec, rec, f1, actual))
        rows.append((str(c), prec, rec, f1, actual))
    correct = sum(v for (l_, p_), v in conf.items() if l_ == p_)
    rows.append(("accuracy", None, None, ratio(correct, total), total))
    k = len(per_class)
    if k:
        rows.append(("macro avg", *[sum(x[i] for x in per_class) / k for i in range(3)], total))
        w = sum(x[3] for x in per_class)
        rows.append(("weighted avg", *[ratio(sum(x[i] * x[3] for x in per_class), w) for i in range(3)], total))
    return small_frame(spark, rows, "row_label string, precision double, recall double, f1_score double, support bigint")
