"""Components of small made-up graphs, however the edges are dealt."""

import random

from quarry.llm import graph


def test_few_edges_are_kept_in_few_files(spark, monkeypatch):
    rng = random.Random(3)
    pairs = [(i, rng.randrange(i // 50 * 50, i)) for i in range(500) if i % 50]
    edges = spark.createDataFrame(pairs, "a long, b long")
    want = {(i, i // 50 * 50) for i in range(500)}
    files, stored = [], graph.stored

    def counted(df):
        df = stored(df)
        files.append(df.rdd.getNumPartitions())
        return df

    monkeypatch.setattr(graph, "stored", counted)
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        assert {tuple(r) for r in graph.connected_components(edges).collect()} == want
        assert set(files[1:]) == {1}
        monkeypatch.setattr(graph, "PART_EDGES", 1)
        monkeypatch.setattr(graph, "BROADCAST_IDS", 0)  # as if there were many
        assert {tuple(r) for r in graph.connected_components(edges).collect()} == want
    finally:
        spark.conf.set(name, before)
