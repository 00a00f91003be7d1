"""Mixing documents so that each source's words meet a target.

Entropy balancing: among all document rates between 0 and ``MOST`` that give a
source its target of words, take those closest to 1 in entropy.  The convex
dual has one multiplier per source, found by Newton steps over all documents,
and the rate of a document is exponentially tilted by its size,
``MOST / (1 + exp(-multiplier * size))``.  Rates are then rounded into copies.

Texts are read once, for their sizes.  Newton steps and rounding run over
counts of documents of equal source and size, so a source that holds most
documents costs no more than its distinct sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.storage import free_name, stored
from quarry.sources.tables import load_table

WORD = r"[^\x20\x09-\x0D]+"
#: Most times that a document, and so a source, is repeated.
MOST = 2
#: Sources' weights in order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix as a share of all words.
SHARE = 1.5
#: Newton stops when every source is this close to its target, as a share.
TOLERANCE, STEPS = 1e-7, 40
#: Documents of one source and size are ranked in parts of about this many.
PART_ROWS = 100_000

SOURCE = ["named", "origin"]  # a null source is not the empty one


def source_targets(sources: DataFrame) -> DataFrame:
    """Adds each source's ``target`` to ``(named, origin, source_size)``.

    Sources share ``SHARE`` of all words by weight.  None gets more than
    ``MOST`` times what it has; the rest is shared again among the others.
    Sorted by how soon they fill up, the full sources come first, so one
    running total settles who is full.  Takes one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.desc("named"), "origin")) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int"))
    full = MOST * F.col("source_size")
    by_fill = Window.orderBy(full / F.col("weight"), F.desc("named"), "origin")
    earlier = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    later = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = SHARE * F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(earlier), F.lit(0))
    return (
        sources.withColumn("weight", weight)
        .withColumn("level", left / F.sum("weight").over(later))
        .withColumn("full", full <= F.col("level") * F.col("weight"))
        .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
        .withColumn("target", F.when(F.col("full"), full.cast("double")).otherwise(F.col("level") * F.col("weight")))
        .drop("weight", "level")
    )


def _rate() -> Column:
    return F.when(F.col("full"), F.lit(float(MOST))).otherwise(MOST / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("scale"))))


def _tilts(cells: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds to each source the multiplier ``tilt`` that meets its target.

    The Newton step is taken on the log-odds of the words taken, in which the
    sum is nearly linear, so it neither overshoots nor stalls near a bound."""
    tilted = stored(sources.withColumn("tilt", F.lit(0.0)))
    words, slope, whole = F.col("words"), F.col("slope"), MOST * F.col("source_size")
    for _ in range(STEPS):
        now = F.col("n") * F.col("size") * _rate()
        sums = cells.join(tilted, SOURCE).groupBy(*SOURCE).agg(
            F.sum(now).alias("words"), F.sum(now * (1 - _rate() / MOST) * F.col("size") / F.col("scale")).alias("slope")
        )
        miss = F.log(words / (whole - words)) - F.log(F.col("target") / (whole - F.col("target")))
        step = F.when(F.col("full") | (slope <= 0), 0.0).otherwise(miss * words * (whole - words) / (slope * whole))
        off = F.when(F.col("full"), 0.0).otherwise(F.abs(words - F.col("target")) / F.col("target"))
        tilted = stored(
            tilted.join(sums, SOURCE).select(*sources.columns, (F.col("tilt") - F.coalesce(step, F.lit(0.0))).alias("tilt"), off.alias("off"))
        )
        if (tilted.agg(F.max("off")).first()[0] or 0.0) <= TOLERANCE:
            break
    return tilted.withColumn("tilt", F.round("tilt", 9)).drop("off")


def _cell_copies(cells: DataFrame) -> DataFrame:
    """Adds ``taken_copies``: how many copies the ``n`` documents of one source
    and size get together.  Rounding the running total leaves a source within
    half its longest document; three more passes each close the gap with the
    largest size that fits it."""
    source = Window.partitionBy(*SOURCE)
    total = F.floor(F.sum(F.col("n") * _rate()).over(source.orderBy(F.desc("size"))) + 0.5)
    cells = cells.withColumn("total", total).withColumn(
        "taken_copies", F.col("total") - F.lag("total", 1, 0).over(source.orderBy(F.desc("size")))
    )
    for _ in range(3):
        gap, copies = F.col("gap"), F.col("taken_copies")
        room = F.when(gap > 0, MOST * F.col("n") - copies).otherwise(copies)
        fits = (F.col("size") > 0) & (F.col("size") <= F.abs(gap)) & (F.col("room") > 0)
        change = F.least(F.floor(F.abs(gap) / F.col("size")), F.col("room")) * F.signum(gap).cast("long")
        cells = (
            cells.withColumn("gap", F.col("target") - F.sum(copies * F.col("size")).over(source))
            .withColumn("room", room)
            .withColumn("best", F.max(F.when(fits, F.col("size"))).over(source))
            .withColumn("taken_copies", copies + F.when(F.col("size") == F.col("best"), change).otherwise(0))
        )
    return cells.select(*SOURCE, "size", "n", "source_size", "target", "taken_copies")


def mix_copies(docs: DataFrame) -> DataFrame:
    """``(doc_id, size, source_size, target, copies, taken)`` for every row.

    ``size`` counts the text's words (null: 0), ``copies`` (0 to ``MOST``) is
    how often the mix repeats the document, and ``taken`` is their product.
    Reads ``doc_id``, ``text`` and ``source``.  A null source is a source of
    its own, the last one.  Documents without words get what copies rounding
    leaves them.  Equal input gives equal copies.
    """
    sizes = stored(docs.select(
        "doc_id", F.col("source").isNotNull().alias("named"), F.coalesce("source", F.lit("")).alias("origin"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ))
    cells = stored(sizes.groupBy(*SOURCE, "size").agg(F.count("*").alias("n")))
    tokens = F.col("n") * F.col("size")
    sources = cells.groupBy(*SOURCE).agg(
        F.sum(tokens).alias("source_size"), F.greatest(F.sum(tokens * F.col("size")) / F.greatest(F.sum(tokens), F.lit(1)), F.lit(1.0)).alias("scale")
    )
    copies = _cell_copies(cells.join(_tilts(cells, source_targets(sources)), SOURCE))

    cell = [*SOURCE, "size"]
    parts = 1 + (sizes.count() // PART_ROWS)
    draw = F.xxhash64("doc_id", F.lit("mix"))
    spread = sizes.withColumn("part", F.pmod(draw, F.lit(parts)))
    running = F.sum("rows").over(Window.partitionBy(*cell).orderBy("part"))
    due = F.expr("(running * taken_copies) div n - ((running - rows) * taken_copies) div n")
    shares = (
        spread.groupBy(*cell, "part").agg(F.count("*").alias("rows")).join(copies, cell).withColumn("running", running)
        .select(*cell, "part", "rows", "source_size", "target", due.alias("due"))
    )
    place = F.row_number().over(Window.partitionBy(*cell, "part").orderBy(draw, "doc_id"))
    return (
        spread.join(shares, [*cell, "part"])
        .withColumn("copies", F.expr("due div rows") + (place <= F.col("due") % F.col("rows")).cast("long"))
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each repeated or left out as ``mix_copies`` says.
    Rows that share a ``doc_id`` get the largest of its copies; a null id
    stays once."""
    name = free_name(docs, "mix_copies")
    copies = mix_copies(docs).groupBy("doc_id").agg(F.max("copies").alias(name))
    times = F.coalesce(name, F.lit(1)).cast("int")
    return (
        docs.join(copies, "doc_id", "left").where(times > 0)
        .withColumn(name, F.explode(F.array_repeat(F.lit(0), times))).select(*docs.columns)
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix takes each document, and its source's target."""
    return mix_copies(load_table(spark, folder, "documents"))
