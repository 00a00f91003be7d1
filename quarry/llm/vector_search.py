"""Exact inner-product top-k by branch and bound over ball trees.

Vectors are dealt into shards, and each shard's task builds a ball tree: every
node has a centre and a radius, so no vector below it scores more against a
query than ``query . centre + |query| * radius``.  Nodes are visited in order
of that bound, by all queries at once that may still gain from them.  The
search runs twice: over one shard per query, whose k-th score is a floor that
all queries then take along to the other shards.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.storage import stored
from quarry.sources.tables import load_table

#: Vectors in a shard, queries in a block, and vectors in a leaf.
SHARD_ROWS, BLOCK_QUERIES, LEAF_ROWS = 8_192, 1_024, 256
#: Below this, sums of products are exact in double precision.
EXACT = 2.0**52
NONE = -(1 << 63)


def _tree(vectors: np.ndarray, rows: np.ndarray):
    """``(centre, radius, rows, children)``; a leaf has no children."""
    points = vectors[rows]
    centre = points.mean(0)
    away = np.linalg.norm(points - centre, axis=1)
    node = (centre, float(away.max()) * (1 + 1e-9), rows, [])
    if len(rows) > LEAF_ROWS:
        far = points[away.argmax()]
        other = points[np.linalg.norm(points - far, axis=1).argmax()]
        side = points @ (far - other)
        order = np.argsort(side, kind="stable")
        half = len(rows) // 2
        node[3].extend(_tree(vectors, rows[part]) for part in (order[:half], order[half:]))
    return node


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products; those beyond 64 bits stay at the largest."""
    if np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1] < EXACT:
        return (queries @ vectors.T).astype(np.int64)
    whole = [[int(x) for x in row] for row in queries], [[int(x) for x in row] for row in vectors]
    exact = [[sum(a * b for a, b in zip(q, v)) for v in whole[1]] for q in whole[0]]
    return np.array([[min(max(x, NONE + 1), -NONE - 1) for x in row] for row in exact], np.int64).reshape(len(queries), len(vectors))


def search(queries: np.ndarray, own: np.ndarray, floor: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """The ``k`` best ``(ids, scores)`` of each query among the vectors, its own
    id left out, as arrays of ``k`` columns; the score ``NONE`` marks a gap.
    What scores below a query's ``floor`` may be missing."""
    best_ids = np.full((len(queries), k), -NONE - 1)
    best = np.full((len(queries), k), NONE)
    norms = np.linalg.norm(queries, axis=1)

    def bound(node) -> np.ndarray:
        reach = queries @ node[0] + norms * node[1]
        return reach + 1e-6 * (1 + np.abs(reach) + norms * np.linalg.norm(node[0]))

    root = _tree(vectors, np.arange(len(ids)))
    first = bound(root)
    waiting = [(-first.max(), 0, root, first)]
    made = 1
    while waiting:
        _, _, node, reach = heapq.heappop(waiting)
        active = np.flatnonzero(reach >= np.maximum(floor, best[:, -1]))
        if not len(active):
            continue
        for child in node[3]:
            inner = bound(child)
            heapq.heappush(waiting, (-inner[active].max(), made, child, inner))
            made += 1
        if not node[3]:
            names = ids[node[2]]
            scores = _products(queries[active], vectors[node[2]])
            scores[own[active][:, None] == names] = NONE
            gains = np.flatnonzero((scores >= np.maximum(floor, best[:, -1])[active][:, None]).any(1))
            active = active[gains]
            scores = np.concatenate((best[active], scores[gains]), 1)
            names = np.concatenate((best_ids[active], np.broadcast_to(names, (len(gains), len(names)))), 1)
            order = np.lexsort((names, -scores.astype(np.float64) if np.abs(scores[scores > NONE]).max(initial=0) < EXACT else ~scores), axis=1)[:, :k]
            best[active], best_ids[active] = np.take_along_axis(scores, order, 1), np.take_along_axis(names, order, 1)
    return best_ids, best


def _shard_search(k: int):
    def run(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(queries) and len(vectors):
            for size, some in queries.groupby(queries["query"].map(len)):  # vectors of another length have no product
                fitting = vectors[vectors.vector.map(len) == size]
                if not len(fitting) or not size:
                    continue
                table, ids = np.stack(fitting.vector.to_numpy()), fitting.vec_id.to_numpy()
                own = some.query_id.to_numpy()
                names, scores = search(np.stack(some["query"].to_numpy()), own, some.floor.to_numpy(), table, ids, k)
                full = scores > NONE
                parts.append(pd.DataFrame({"query_id": np.repeat(own, full.sum(1)), "vec_id": names[full], "score": scores[full]}))
        return pd.concat(parts) if parts else pd.DataFrame({c: np.zeros(0, np.int64) for c in ("query_id", "vec_id", "score")})

    return run


def top_products(vectors: DataFrame, is_query: str, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors with the highest
    integer inner product for each row where ``is_query`` holds, itself left
    out; ties go to the smaller ``vec_id``, and fewer rows give them all.

    ``vectors`` has ``vec_id`` and ``vector``, whole numbers as doubles.  Every
    query meets every shard, in blocks; only its ``k`` best there come back.
    """
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    held = vectors.withColumn("shard", shard)
    schema = "query_id long, vec_id long, score long"
    blocks = max(1, -(-vectors.where(is_query).count() // BLOCK_QUERIES // shards))
    queries = held.where(is_query).select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.col("shard").alias("home"), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int").alias("block")
    )
    spread = held.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    near = stored(
        queries.withColumn("shard", F.col("home")).withColumn("floor", F.lit(NONE)).groupBy("shard", "block")
        .cogroup(spread.groupBy("shard", "block")).applyInPandas(_shard_search(k), schema)
    )
    floors = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).otherwise(NONE).alias("floor"))
    others = (
        queries.join(floors, "query_id", "left").fillna(NONE, ["floor"])
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard <> home")
    )
    far = others.groupBy("shard", "block").cogroup(spread.groupBy("shard", "block")).applyInPandas(_shard_search(k), schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.union(far).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, with
    components taken as floor(64 * x).  A vector that is null or holds a null or
    non-finite component takes no part."""
    scaled = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double"))
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    table = load_table(spark, folder, "embeddings").where("vec_id is not null and embedding is not null").where(~broken)
    return top_products(table.select("vec_id", scaled.alias("vector")), "vec_id % 20 = 0", 20)
