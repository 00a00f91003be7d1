"""Top-k search against all products, with ties and vectors of odd length."""

import numpy as np

from quarry.llm import vector_search


def test_top_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 300)
    table = np.random.default_rng(4).integers(-3, 4, (1000, 6))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(table)] + [(5000, [1.0]), (5001, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = sorted(tuple(r) for r in vector_search.top_products(vectors, "vec_id % 50 = 0", 7).collect())
    want = []
    for q in range(0, 1000, 50):
        best = sorted((-int(table[q] @ v), i) for i, v in enumerate(table) if i != q)[:7]
        want += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert got == sorted(want)
    assert vector_search.top_products(vectors.limit(0), "true", 7).collect() == []


def test_products_beyond_double_precision_are_exact():
    big = np.array([[2.0**30, 1.0]])
    assert vector_search._products(big, big).tolist() == [[2**60 + 1]]
