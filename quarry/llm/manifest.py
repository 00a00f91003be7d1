"""Merkle manifest of a dataset: one root digest, and proofs for single rows.

Rows are the leaves of one tree per value of a column, such as a language.  The
trees' roots are the leaves of one more tree, whose root stands for the whole
dataset.  Every inner node is stored as a record under its digest, with the
digests of its children.  Whoever trusts the root can check any row with the
digests beside its path.

Trees are built and read in pages: a page is a node with the records of up to
``PAGE_LEVELS`` levels below it.  To prove rows, requests go down from the root.
In each page the digits of a leaf's rank choose a child per level, and the
children not chosen are collected.  Requests that share a page share the way to
it, so the upper pages are read once and not for every leaf.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored

#: Columns of a document that its digest covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels of a page; each halves the nodes, so a page has up to 1,024 leaves.
PAGE_LEVELS = 10

_RECORD = "tree string, page long, digest string, children array<string>, levels int, size long"
_PATH = "array<struct<before:string,after:string>>"


def row_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256 (hex) of a row: per field ``-`` if null, else the length of its
    text in UTF-8 bytes, ``:`` and the text."""
    texts = [F.col(name).cast("string") for name in fields]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _ranked(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their place in their tree (``rank``, from 0) and the
    tree's number of nodes (``size``).  Rows are range-partitioned, and only
    one count per tree and partition is summed up."""
    rows = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(rows.withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()))
    parts = rows.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    tree = Window.partitionBy("tree")
    parts = parts.select(
        F.col("tree").alias("of_tree"),
        F.col("part").alias("of_part"),
        (F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"),
        F.sum("rows").over(tree).alias("size"),
    )
    same = (F.col("part") == F.col("of_part")) & F.col("tree").eqNullSafe(F.col("of_tree"))
    ranked = rows.join(parts, same).withColumn("rank", F.col("place") + F.col("shift"))
    return ranked.select(*nodes.columns, "rank", "size")


def _page_records(page_levels: int):
    """Makes the records of one page from its leaves; the last one is the page's
    node."""

    def records_of(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("rank")
        tree, size = nodes["tree"][0].as_py(), nodes["size"][0].as_py()
        page = nodes["rank"][0].as_py() >> page_levels
        digests, records = nodes["digest"].to_pylist(), []
        levels = min(page_levels, (size - 1).bit_length())
        for _ in range(levels):
            runs = [digests[i : i + 2] for i in range(0, len(digests), 2)]
            digests = [_digest("".join(run)) for run in runs]
            records += zip(digests, runs)
        if not records:  # the only node of its tree
            records = [(digests[0], [])]
        top = [None] * (len(records) - 1)
        return pa.table(
            {
                "tree": pa.array([tree] * len(records), pa.string()),
                "page": pa.array([page] * len(records), pa.int64()),
                "digest": pa.array([digest for digest, _ in records], pa.string()),
                "children": pa.array([children for _, children in records], pa.list_(pa.string())),
                "levels": pa.array([*top, levels], pa.int32()),
                "size": pa.array([*top, -(-size >> page_levels)], pa.int64()),
            }
        )

    return records_of


def _tree_pages(nodes: DataFrame, page_levels: int) -> tuple[list[DataFrame], DataFrame]:
    """Records of the trees over ranked ``nodes``, a table per level of pages
    from the leaves up, and each ``tree`` with its root's ``digest``."""
    pages = []
    while True:
        page = F.shiftright("rank", page_levels)
        leaves = nodes.select("tree", "rank", "size", "digest").groupBy("tree", page)
        records = stored(leaves.applyInArrow(_page_records(page_levels), _RECORD))
        pages.append(records)
        nodes = records.where("levels is not null").withColumnRenamed("page", "rank")
        if nodes.where("size > 1").isEmpty():
            return pages, nodes.select("tree", "digest")


def _way_down(requests: pa.Table, records: pa.Table) -> pa.Table:
    """Each request of one page with its node there and the nodes beside its
    path, from that node up to the root."""
    children, levels, top, above, root = {}, 0, "", [], None
    for record in records.to_pylist():
        if record["path"] is not None:
            top, above, root = record["digest"], record["path"], record["root"]
            continue
        children[record["digest"]] = record["children"]
        levels = max(levels, record["levels"] or 0)
    reached, before, after, ends = [], [], [], [0]
    for rank in requests["rank"].to_pylist():
        node, beside = top, []
        for level in reversed(range(levels)):
            digit, run = rank >> level & 1, children[node]
            beside.append(("".join(run[:digit]), "".join(run[digit + 1 :])))
            node = run[digit]
        reached.append(node)
        before += [side for side, _ in reversed(beside)] + [step["before"] for step in above]
        after += [side for _, side in reversed(beside)] + [step["after"] for step in above]
        ends.append(len(before))
    steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
    found = requests.append_column("digest", pa.array(reached, pa.string()))
    found = found.append_column("root", pa.array([root] * len(reached), pa.string()))
    return found.append_column("path", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps))


def _descend(requests: DataFrame, roots: DataFrame, pages: list[DataFrame], page_levels: int) -> DataFrame:
    """``requests`` (``tree``, ``rank`` of a leaf, any others) with that leaf's
    ``digest``, its tree's ``root`` and ``path``.  ``roots`` has each tree's
    ``digest`` and the ``path`` above it."""
    reached = roots.select("tree", F.lit(0).cast("long").alias("page"), "digest", F.col("digest").alias("root"), "path")
    for level in reversed(range(len(pages))):
        wanted = requests
        if level:
            wanted = requests.select("tree", F.shiftright("rank", page_levels * level).alias("rank")).distinct()
        records = pages[level].drop("size").unionByName(reached, allowMissingColumns=True)
        fields = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in wanted.schema)
        found = (
            wanted.groupBy("tree", F.shiftright("rank", page_levels))
            .cogroup(records.groupBy("tree", "page"))
            .applyInArrow(_way_down, f"{fields}, digest string, root string, path {_PATH}")
        )
        reached = found.withColumnRenamed("rank", "page") if level else found
    return reached


@dataclass
class Manifest:
    """A dataset's ``root`` digest, its ``leaves`` (``tree``, ``rank``,
    ``doc_id``, ``digest``), its trees' ``subroots`` and the pages of both
    kinds of trees."""

    root: str | None
    leaves: DataFrame
    subroots: DataFrame
    pages: list[DataFrame]
    top_pages: list[DataFrame]
    page_levels: int


def build_manifest(
    docs: DataFrame, by: str = "lang", fields: tuple[str, ...] = FIELDS, page_levels: int = PAGE_LEVELS
) -> Manifest:
    """Manifest of ``docs`` with one tree per value of the string column ``by``.

    Leaves ascend by ``doc_id``, nulls first; rows that repeat an id follow
    each other by digest.  Trees ascend by ``by``, null first, bytewise.  While
    several nodes remain, every two neighbours, or the last one alone, become
    the SHA-256 of their digests.  Without rows the root is None.
    """
    leaves = docs.select(F.col(by).alias("tree"), "doc_id", row_digest(fields).alias("digest"))
    leaves = stored(_ranked(leaves, "doc_id", "digest"))
    pages, subroots = _tree_pages(leaves, page_levels)
    subroots = stored(_ranked(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest"), "of"))
    top_pages, roots = _tree_pages(subroots, page_levels)
    root = roots.first()
    return Manifest(root and root["digest"], leaves, subroots, pages, top_pages, page_levels)


def proofs(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """``requests`` (``tree`` and ``rank`` of a leaf, any others) with the
    leaf's ``digest``, its tree's ``subroot`` and ``path``: level by level from
    the leaf to the root, the digests to put before and after."""
    roots = manifest.subroots.sparkSession.range(1).select(
        F.lit("").alias("tree"), F.lit(manifest.root).alias("digest"), F.array().cast(_PATH).alias("path")
    )
    trees = stored(_descend(manifest.subroots.select("tree", "rank", "of"), roots, manifest.top_pages, manifest.page_levels))
    trees = trees.select(F.col("of").alias("tree"), "digest", "path")
    return _descend(requests, trees, manifest.pages, manifest.page_levels).withColumnRenamed("root", "subroot")


def folded(leaf: Column | str, path: Column | str) -> Column:
    """The root digest that follows from a leaf's digest and its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def verify(manifest: Manifest, received: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Check received rows against the manifest.

    Returns per row ``doc_id``, ``leaf`` (the manifest's digest for that id),
    ``subroot``, ``root``, ``path``, ``folded_root`` (recomputed from the row as
    received) and ``verified``.  Where several leaves have the row's id, null
    included, the one with its digest counts, else the first.  A row whose id
    the manifest doesn't have is not verified and has nulls.
    """
    place = F.struct("tree", "rank")
    leaves = manifest.leaves
    exact = leaves.groupBy(F.col("doc_id").alias("id"), "digest").agg(F.min(place).alias("exact"))
    first = leaves.groupBy(F.col("doc_id").alias("id")).agg(F.min(place).alias("first"))
    rows = stored(received.select("doc_id", row_digest(fields).alias("received")))
    same_id = F.col("doc_id").eqNullSafe(F.col("id"))
    rows = rows.join(exact, same_id & (F.col("received") == F.col("digest")), "left").drop("id", "digest")
    rows = stored(rows.join(first, same_id, "left").select("doc_id", "received", F.coalesce("exact", "first").alias("place")))
    known = rows.where("place is not null").select("place.tree", "place.rank", "doc_id", "received")
    checked = proofs(manifest, known).select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        F.lit(manifest.root).alias("root"),
        "path",
        folded("received", "path").alias("folded_root"),
    )
    unknown = rows.where("place is null").select("doc_id")
    checked = checked.unionByName(unknown, allowMissingColumns=True)
    return checked.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
