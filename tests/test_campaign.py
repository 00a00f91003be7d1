"""Campaign profiling, cleaning and modelling against DuckDB reference SQL,
brute-force NumPy/pandas versions and hand-made rows."""

import math

import numpy as np
import pandas as pd
import pytest

from quarry.operators import classify as C
from quarry.operators import profile as Pr
from quarry.operators import sampling as S
from quarry.operators.segments import responsive_segments
from quarry.plans import campaign as K
from quarry.sources.tables import load_table

from .conftest import assert_same_rows, data_dir, duck_rows, rows_of

CASES = [
    (K.table_shape, K.TABLE_SHAPE_SQL, True),
    (K.null_counts, K.NULL_COUNTS_SQL, True),
    (K.column_mode, K.COLUMN_MODE_SQL, True),
    (K.describe_numeric, K.DESCRIBE_NUMERIC_SQL, True),
    (K.age_stats, K.AGE_STATS_SQL, True),
    (K.job_value_counts, K.JOB_VALUE_COUNTS_SQL, True),
    (K.conversion_rate_by_job, K.CONVERSION_RATE_BY_JOB_SQL, True),
    (K.drop_incomplete_rows, K.DROP_INCOMPLETE_ROWS_SQL, False),
    (K.drop_sparse_columns, K.DROP_SPARSE_COLUMNS_SQL, False),
    (K.impute_mode, K.IMPUTE_MODE_SQL, False),
    (K.campaign_clean, K.CAMPAIGN_CLEAN_SQL, False),
    (K.yes_no_to_int, K.YES_NO_TO_INT_SQL, False),
    (K.label_encode, K.LABEL_ENCODE_SQL, False),
    (K.standardize_features, K.STANDARDIZE_FEATURES_SQL, False),
    (K.head_preview, K.HEAD_PREVIEW_SQL, True),
    (K.campaign_segments, K.CAMPAIGN_SEGMENTS_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, run, sql, ordered):
    assert_same_rows(rows_of(run(spark, data_dir(scale))), duck_rows(sql, scale), ordered=ordered, rel=1e-9)


def _ages(spark, scale="sf0.01"):
    return pd.read_parquet(f"{data_dir(scale)}/bank_marketing.parquet")["age"].dropna().astype(float).to_numpy()


def test_histogram_brute_force(spark):
    got = rows_of(K.age_histogram(spark, data_dir()))
    v = _ages(spark)
    lo, hi = v.min(), v.max()
    assert len(got) == 15 and sum(r[3] for r in got) == len(v)
    for b, start, end, count in got:
        inside = (v >= start) & ((v < end) | ((b == 15) & (v <= end)))
        assert count == int(inside.sum())
    assert got[0][1] == lo and got[-1][2] == hi


def test_histogram_edge_rows(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (None,)], "x double")
    got = rows_of(Pr.histogram(df, "x", 3))
    assert [r[3] for r in got] == [0, 2, 0]
    assert got[0][1] == 4.5 and got[-1][2] == 5.5
    assert rows_of(Pr.histogram(spark.createDataFrame([(None,)], "x double"), "x", 3)) == []
    top = rows_of(Pr.histogram(spark.createDataFrame([(0.0,), (0.5,), (3.0,)], "x double"), "x", 3))
    assert [r[3] for r in top] == [2, 0, 1]
    edges = rows_of(Pr.histogram(spark.createDataFrame([(0.0,), (1.0,), (3.0,)], "x double"), "x", 3))
    assert [r[3] for r in edges] == [1, 1, 1]


def test_box_stats_brute_force(spark):
    (q1, med, q3, iqr, lw, uw, nlo, nhi), = rows_of(K.age_box_stats(spark, data_dir()))
    v = _ages(spark)
    p = np.percentile(v, [25, 50, 75])
    assert (q1, med, q3) == tuple(p)
    assert lw == v[v >= p[0] - 1.5 * (p[2] - p[0])].min()
    assert uw == v[v <= p[2] + 1.5 * (p[2] - p[0])].max()
    assert nlo == int((v < lw).sum()) and nhi == int((v > uw).sum())


def test_kde_brute_force(spark):
    got = rows_of(K.age_kde_curve(spark, data_dir()))
    v = _ages(spark)
    n, s = len(v), v.std(ddof=1)
    h = s * n ** (-0.2)
    xs = np.linspace(v.min(), v.max(), 200)
    dens = np.exp(-0.5 * ((xs[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert len(got) == 200
    for (i, x, d, sc), ex, ed in zip(got, xs, dens):
        assert math.isclose(x, ex, rel_tol=1e-9) and math.isclose(d, ed, rel_tol=1e-9)
        assert math.isclose(sc, ed * n * (v.max() - v.min()) / 15, rel_tol=1e-9)


def test_kde_constant_column_gives_no_rows(spark):
    assert rows_of(Pr.kde(spark.createDataFrame([(2.0,), (2.0,)], "x double"), "x")) == []


def test_mode_ties_and_empty_column(spark):
    df = spark.createDataFrame([("b", None), ("a", None), ("b", None), ("a", None), (None, None)], "s string, e string")
    assert rows_of(Pr.column_mode(df, ["s", "e"])) == [("s", "a", 2), ("e", None, 0)]
    filled = rows_of(Pr.impute_mode(df, ["s", "e"]))
    assert [r[0] for r in filled] == ["b", "a", "b", "a", "a"] and all(r[1] is None for r in filled)


def test_label_encode_numbers_sort_numerically(spark):
    df = spark.createDataFrame([(1, 10, "b"), (2, 1, "a"), (3, 2, None), (4, 10, "b")], "row_id long, n int, s string")
    got = sorted(rows_of(C.label_encode(df, ["n", "s"], keep_other=False)))
    assert got == [(1, 2, 1), (2, 0, 0), (3, 1, None), (4, 2, 1)]


def test_rate_by_group_missing_outcome_is_zero(spark):
    df = spark.createDataFrame([("a", "no"), ("a", "no"), ("b", "yes"), (None, "yes"), ("a", None)], "g string, y string")
    assert rows_of(Pr.rate_by_group(df, "g", "y")) == [("a", 2, 1.0, 0.0), ("b", 1, 0.0, 1.0)]


def test_drop_columns_rejects_unknown(spark):
    with pytest.raises(ValueError):
        Pr.drop_columns(spark.createDataFrame([(1,)], "a int"), ["b"])


def test_stratified_split_quotas_and_repeatability(spark):
    got = rows_of(K.stratified_split(spark, data_dir()))
    n = len(got)
    test_rows = [r for r in got if r[2] == "test"]
    assert len(test_rows) == math.ceil(0.3 * n)
    by_class = {}
    for r in got:
        by_class.setdefault(r[1], [0, 0])[0] += 1
    for r in test_rows:
        by_class[r[1]][1] += 1
    for c, (nc, tc) in by_class.items():
        exact = nc * len(test_rows) / n
        assert tc in (math.floor(exact), math.ceil(exact))
    again = rows_of(K.stratified_split(spark, data_dir()))
    assert sorted(got) == sorted(again)


def test_stratified_split_largest_remainder():
    assert sorted(S._quotas({"a": 5, "b": 5}, 0.3).values()) == [1, 2]
    assert S._quotas({"big": 7, "small": 3}, 0.3) == {"big": 2, "small": 1}
    assert sum(S._quotas({"x": 1, "y": 1, "z": 1}, 0.3).values()) == 1


def _newton(X, y, C=1.0, iters=50):
    Xb = np.hstack([X, np.ones((len(X), 1))])
    w = np.zeros(Xb.shape[1])
    reg = np.ones(Xb.shape[1]) / C
    reg[-1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xb @ w))
        g = Xb.T @ (p - y) + reg * w
        H = Xb.T @ (Xb * (p * (1 - p))[:, None]) + np.diag(reg)
        w -= np.linalg.solve(H, g)
    return w


def test_fit_logistic_matches_newton_solve(spark):
    got = dict(rows_of(K.fit_logistic(spark, data_dir())))
    pdf = pd.read_parquet(f"{data_dir()}/bank_marketing.parquet")
    X = pdf[list(K.NUMERIC_COLUMNS)].astype(float).to_numpy()
    X = (X - X.mean(axis=0)) / X.std(axis=0)
    y = (pdf["y"] == "yes").astype(float).to_numpy()
    w = _newton(X, y)
    for name, want in zip(list(K.NUMERIC_COLUMNS) + ["intercept"], w):
        assert math.isclose(got[name], want, rel_tol=1e-4, abs_tol=1e-6), (name, got[name], want)


def test_classification_report_rules(spark):
    # made-up labels and predictions: class 1 is never predicted
    pred = spark.createDataFrame([(0, 0), (0, 0), (1, 0), (0, 0)], "label int, prediction int")
    got = {r[0]: r[1:] for r in rows_of(C.classification_report(pred))}
    assert got["1"] == (0.0, 0.0, 0.0, 1)
    assert got["0"][0] == 0.75 and got["0"][1] == 1.0
    assert got["accuracy"] == (None, None, 0.75, 4)
    assert rows_of(C.accuracy(pred)) == [(0.75,)]


def test_response_model_report(spark):
    rep = {r[0]: r[1:] for r in rows_of(K.campaign_response_model(spark, data_dir()))}
    assert set(rep) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    n_test = rep["accuracy"][3]
    assert rep["0"][3] + rep["1"][3] == n_test
    assert rep["accuracy"][2] >= max(rep["0"][3], rep["1"][3]) / n_test - 0.01


def test_call_gains_match_a_plain_sort(spark):
    bank = load_table(spark, data_dir(), "bank_marketing")
    got = K.call_gains(bank)
    fitted = K.response_model(bank.drop("duration"))
    held_out = fitted.split.where("split = 'test'")
    scored = C.predict(got.model, held_out, fitted.features, keep=("row_id", "label")).collect()
    order = sorted(scored, key=lambda r: (-r.probability, r.row_id))
    n, everyone, so_far = len(order), sum(r.label for r in order), 0
    for tenth, row in enumerate(got.gains.orderBy("tenth").collect(), 1):
        labels = [r.label for i, r in enumerate(order) if i * 10 // n + 1 == tenth]
        so_far += sum(labels)
        assert (row.tenth, row.clients, row.subscribers) == (tenth, len(labels), sum(labels))
        assert math.isclose(row.lift, sum(labels) / len(labels) / (everyone / n))
        assert math.isclose(row.cumulative_share, so_far / everyone)


def test_segments_match_trying_every_combination(spark):
    rows = [(a, b, "yes" if (i * 7 + (a == "x") * 5 + (b == "q") * 4) % 10 > 6 else "no") for i in range(90) for a in "xy" for b in "pq"]
    got = responsive_segments(spark.createDataFrame(rows, "a string, b string, y string"), ["a", "b"]).collect()
    overall, want = sum(r[2] == "yes" for r in rows) / len(rows), {}
    for a in ("x", "y", None):
        for b in ("p", "q", None):
            mine = [r[2] == "yes" for r in rows if a in (None, r[0]) and b in (None, r[1])]
            n, p = len(mine), sum(mine) / len(mine)
            low = (p + 1.96**2 / (2 * n) - 1.96 * math.sqrt(p * (1 - p) / n + 1.96**2 / (4 * n * n))) / (1 + 1.96**2 / n)
            if (a or b) and low > overall:
                want[a, b] = (n, sum(mine))
    assert {(r.a, r.b): (r.clients, r.subscribers) for r in got} == want
    none = spark.createDataFrame([("x", "p", "no")], "a string, b string, y string")
    assert responsive_segments(none, ["a", "b"]).collect() == []
