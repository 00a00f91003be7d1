"""Groups of near-duplicate documents, by MinHash with tensored banding.

A document is the set of its word shingles.  Documents whose sets have a
Jaccard similarity of at least ``similarity`` are linked, and linked documents
form groups.

Table keys are formed by combining pairs: each document gets ``side`` short
sketches of one family of minhashes and ``side`` of another, and every pair of
sketches, one of each family, is its key in one of ``side ** 2`` tables.  So
81 tables of four minhashes each take 36 minhashes per document, not 324.  Two
documents at similarity 0.8 share a table with probability 0.9998.  Every
candidate link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.graph import connected_components
from quarry.llm.storage import BROADCAST_IDS, rows_with_ids, stored
from quarry.llm.text import int64_lists, mix, multipliers, shingles, word_blocks
from quarry.sources.tables import load_table

#: Sketches in each of the two families, and minhashes in a sketch.
SIDE, ROWS = 9, 2
#: Orders in which a turn draws pivots.  Tables that share an order mostly share
#: pivots, so a document in a large group isn't compared with another one in
#: each table.
RANKINGS = 4
#: Turns of comparisons with pivots before the exact join.  They only save work.
TURNS = 3
#: Documents with one shingle that are joined on it in one part.
PART_DOCUMENTS = 2_000


def _sketches(width: int):
    """Per document: set size, two hashes of the set, and both sketch families."""
    factors = multipliers(2 * SIDE * ROWS, 11)
    places = multipliers(ROWS, 12)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, words, first in word_blocks(batch.column(1)):
                hashes, starts = shingles(words, first, width)
                sizes, one, two = (np.zeros(high - low, np.uint64) for _ in range(3))
                for i in range(high - low):
                    own = np.unique(hashes[starts[i] : starts[i + 1]])
                    sizes[i], one[i], two[i] = len(own), own.sum(), mix(own).sum()
                full = np.flatnonzero(np.diff(starts))
                lows = np.zeros((len(factors), high - low), np.uint64)
                for k, factor in enumerate(factors if len(full) else ()):
                    lows[k, full] = np.minimum.reduceat(mix(hashes + factor), starts[full])
                lows = lows.reshape(2 * SIDE, ROWS, -1)
                keys = mix(sum(lows[:, r] * places[r] for r in range(ROWS)) + np.arange(2 * SIDE, dtype=np.uint64)[:, None])
                ends = np.arange(high - low + 1) * SIDE
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low)]
                    + [pa.array(x.view(np.int64)) for x in (sizes, one, two)]
                    + [int64_lists(keys[s : s + SIDE].T.ravel(), ends) for s in (0, SIDE)],
                    names=["doc_id", "n_shingles", "set_1", "set_2", "left", "right"],
                )

    return run


def _sets(width: int):
    """Per document: its distinct shingle hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, words, first in word_blocks(batch.column(1)):
                hashes, starts = shingles(words, first, width)
                own = [np.unique(hashes[a:b]) for a, b in zip(starts[:-1], starts[1:])]
                ends = np.concatenate(([0], np.cumsum([len(x) for x in own])))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), int64_lists(np.concatenate(own), ends)],
                    names=["doc_id", "shingles"],
                )

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    sides = [sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab"]
    common = F.size(F.array_intersect("set_a", "set_b"))
    either = F.size("set_a") + F.size("set_b") - common
    return pairs.join(sides[0], "a").join(sides[1], "b").where(100 * common >= percent * either).select("a", "b")


def _remaining_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of ``members``, ``(doc_id, component)``, that lie in different
    components and may be similar enough.

    With all shingles in one order, rarest first, the first one that two similar
    sets share stands early in both: what comes before it is missing from the
    other set.  In the smaller set that is a ninth at a similarity of 0.8, less
    than what tells dissimilar texts on one template apart, so the template's own
    shingles join nothing.  Shingles of a single component come first of all.
    """
    items = stored(members.join(sets, "doc_id").select("doc_id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("item")))
    often = (
        items.groupBy("item", "component").agg(F.count("*").alias("own")).groupBy("item")
        .agg(F.sum("own").alias("often"), F.max(F.struct("own", "component")).alias("top"), F.count("*").alias("components"))
        .where("components > 1").select("item", "often", F.col("top.component").alias("top"))
    )
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("often", "item"))
    early = stored(
        items.join(often, "item", "left").fillna(0, ["often"]).withColumn("place", place)
        .where(f"often > 0 and place <= n - ceil(n * {percent} / 100) + 1")
        .withColumn("parts", F.expr(f"1 + often div {PART_DOCUMENTS}"))
    )
    # an item's largest component is joined with the others only, not with itself
    smaller = early.where(f"place <= n - ceil(2 * n * {percent} / (100 + {percent})) + 1").select(
        "item", F.expr("2 * pmod(xxhash64(doc_id), parts) + int(component = top)").alias("part"), "doc_id", "component", "n", "place"
    )
    larger = early.select(
        "item", F.explode(F.expr("sequence(0L, 2 * parts - 1, if(component = top, 2L, 1L))")).alias("part"),
        *(F.col(c).alias(f"{c}_b") for c in ("doc_id", "component", "n", "place")),
    )
    close = (
        f"component <> component_b and (n < n_b or n = n_b and doc_id < doc_id_b) and 100 * n >= {percent} * n_b"
        f" and (100 + {percent}) * (1 + least(n - place, n_b - place_b)) >= {percent} * (n + n_b)"
    )
    return smaller.join(larger, ["item", "part"]).where(close).select(F.col("doc_id").alias("a"), F.col("doc_id_b").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, and
    ``kept`` marks the document that has it.  Only ``doc_id`` and ``text`` are
    read.  A document of fewer words than a shingle has one shingle of all its
    words; one without words, or with a null text, links with nothing.  Rows
    that share a ``doc_id`` are versions of one document and get one group.  A
    null ``doc_id`` is its own group and is kept.

    Equal sets are merged first.  Each turn draws a pivot in every bucket that
    still spans several groups and compares the members outside its group with
    it, so a bucket of any size costs one comparison a member, not one a pair.
    Members of buckets that span several groups after the last turn are joined
    on their rarest shingles, which finds every link that is left among them.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(docs.mapInArrow(
        _sketches(shingle_words),
        "doc_id long, n_shingles long, set_1 long, set_2 long, left array<long>, right array<long>",
    ))
    named = sketches.where("doc_id is not null and n_shingles > 0")
    content = ["n_shingles", "set_1", "set_2"]
    texts = stored(named.groupBy(*content).agg(F.min(F.struct("doc_id", "left", "right")).alias("rep"), F.count("*").alias("copies")))
    copies = named.join(texts.where("copies > 1"), content).select(F.col("doc_id").alias("a"), F.col("rep.doc_id").alias("b"))

    keys = (
        texts.select("rep.*", "n_shingles").select("doc_id", "n_shingles", "right", F.explode("left").alias("l"))
        .select("doc_id", "n_shingles", "l", F.explode("right").alias("r"))
        .select(F.xxhash64("l", "r").alias("key"), "doc_id", F.col("n_shingles").alias("n"))
    )

    def pivot(turn: int):
        return F.min(F.struct(F.xxhash64(F.pmod("key", F.lit(RANKINGS)), F.lit(turn), "doc_id"), "doc_id", "n")).alias("pivot")

    shared = keys.groupBy("key").agg(pivot(0), F.count("*").alias("members")).where("members > 1").select("key", "pivot.doc_id", "pivot.n").toDF("key", "pivot", "m")
    members = stored(keys.join(shared, "key").withColumn("component", F.col("doc_id")))
    sets = stored(
        rows_with_ids(docs, stored(members.select("doc_id").distinct()), "doc_id").mapInArrow(_sets(shingle_words), "doc_id long, shingles array<long>")
    )
    links = copies
    for turn in range(1, TURNS + 1):
        near = f"doc_id <> pivot and 100 * least(n, m) >= {percent} * greatest(n, m)"
        pairs = members.where(near).select(F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b")).distinct()
        links = stored(links.union(_confirmed(pairs, sets, percent)))
        groups = stored(connected_components(links))
        if groups.count() <= BROADCAST_IDS:
            groups = F.broadcast(groups)
        members = members.select("key", "doc_id", "n").join(groups, F.col("doc_id") == F.col("node"), "left").select(
            "key", "doc_id", "n", F.coalesce("component", "doc_id").alias("component")
        )
        mixed = (
            members.groupBy("key").agg(pivot(turn), F.min("component").alias("low"), F.max("component").alias("high"))
            .where("low < high").select("key", F.col("pivot.doc_id").alias("pivot"), F.col("pivot.n").alias("m"))
        )
        members = stored(members.join(mixed, "key"))
    left = stored(members.select("doc_id", "component").distinct())
    links = links.union(_confirmed(_remaining_pairs(left, sets, percent), sets, percent))

    groups = connected_components(links)
    component = F.coalesce("component", "doc_id")
    return sketches.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of four words."""
    return near_duplicate_groups(load_table(spark, folder, "documents"), shingle_words=4)
