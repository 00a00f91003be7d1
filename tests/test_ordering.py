"""Running totals and exact quantiles against sorting everything."""

import random

import numpy as np

from quarry.operators.ordering import exact_quantiles, with_earlier_total


def test_totals_run_across_partitions(spark):
    rng = random.Random(1)
    rows = [("hot" if i % 3 else f"g{i % 7}", rng.randrange(10**6), i, rng.randrange(5)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, at long, i long, n long").repartition(7)
    got = {r.i: r.earlier for r in with_earlier_total(df, "g", ["at", "i"], "n").collect()}
    totals, want = {}, {}
    for g, _, i, n in sorted(rows):
        want[i] = totals.get(g, 0)
        totals[g] = want[i] + n
    assert got == want


def test_quantiles_match_numpy(spark):
    rng = random.Random(2)
    rows = [(rng.choice([1, 1, 1, 2, 7]), rng.gauss(0, 5) if i % 4 else None, None) for i in range(2001)]
    shares = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = exact_quantiles(spark.createDataFrame(rows, "a int, b double, c double"), ["a", "b", "c"], shares)
    for k, name in enumerate("ab"):
        np.testing.assert_allclose(got[name], np.quantile([r[k] for r in rows if r[k] is not None], shares), rtol=1e-12)
    assert got["c"] is None
    assert exact_quantiles(spark.createDataFrame([], "a int"), ["a"], [0.5]) == {"a": None}
