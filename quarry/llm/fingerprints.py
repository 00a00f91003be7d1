"""Winnowed fingerprints, and how much of them survives an edit.

Every run of ``GRAM`` characters has a rolling hash, and of every ``WINDOW``
neighbouring hashes the smallest is kept, of equal ones the rightmost, with its
position.  Two texts that share ``GRAM + WINDOW - 1`` characters in a row thus
share a kept hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.storage import stored
from quarry.llm.text import mix, multipliers, sliding_min
from quarry.sources.tables import load_table

#: Characters hashed together (a power of two), and hashes of which one stays.
GRAM, WINDOW = 16, 32
#: Characters fingerprinted at once; a longer text is taken alone.
BLOCK_CHARS = 1 << 18
#: Documents whose ids lie in one range are read in order by one task.
RANGE_ROWS = 2_000

SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, positions array<int>"
)


def _grams(points: np.ndarray) -> np.ndarray:
    """Rolling hash of every run of ``GRAM`` code points."""
    hashes, size, base = mix(points.astype(np.uint64) + np.uint64(1)), 1, multipliers(1, 41)
    while size < GRAM and len(hashes) > size:
        hashes = hashes[:-size] * base + hashes[size:]
        size, base = 2 * size, base * base
    return mix(hashes)


def _winnow_block(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(x) for x in texts])
    starts = np.concatenate(([0], ends[:-1]))
    hashes = _grams(points) if len(points) >= GRAM else np.zeros(0, np.uint64)
    bits = np.uint64(max(1, len(points).bit_length()))
    mask = (np.uint64(1) << bits) - np.uint64(1)
    ranked = hashes >> bits << bits | mask - np.arange(len(hashes), dtype=np.uint64)
    lows = sliding_min(ranked, WINDOW) if len(ranked) >= WINDOW else ranked[:0]
    found = []
    for start, end in zip(starts.tolist(), ends.tolist()):
        if end - start < GRAM:  # one hash of the whole text, none of the empty one
            whole, some = hashlib.blake2b(points[start:end].tobytes(), digest_size=8).digest(), int(end > start)
            found.append((np.frombuffer(whole, np.uint64)[:some], np.zeros(some, np.int32)))
            continue
        last = end - GRAM - WINDOW + 2
        kept = lows[start:last] if last > start else ranked[start : end - GRAM + 1].min(keepdims=True)
        kept = kept[np.concatenate(([True], kept[1:] != kept[:-1]))]  # a kept hash stays for neighbouring windows
        at = (mask - (kept & mask)).astype(np.int64)
        found.append((hashes[at], (at - start).astype(np.int32)))
    return found


def winnow(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Kept hashes of each text, in order, and their positions.  A text shorter
    than ``GRAM`` keeps one hash of all of it, an empty one none."""
    found, low = [], 0
    while low < len(texts):
        high, size = low + 1, len(texts[low])
        while high < len(texts) and size + len(texts[high]) <= BLOCK_CHARS:
            size += len(texts[high])
            high += 1
        found += _winnow_block(texts[low:high])
        low = high
    return found


def likeness(one: np.ndarray, two: np.ndarray) -> float:
    """Share of the distinct hashes of both that both have; 1 if neither has any."""
    one, two = np.unique(one), np.unique(two)
    common = len(np.intersect1d(one, two, assume_unique=True))
    return common / max(1, len(one) + len(two) - common) if len(one) or len(two) else 1.0


def _hex(hashes: np.ndarray) -> str:
    return (hashes >> np.uint64(32)).astype(">u4").tobytes().hex()


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in order within each range; the last of a range is only there
    as its neighbour's next one."""
    held: list[tuple] = []
    for batch in batches:
        for low in range(0, len(batch), 256):
            part = batch.slice(low, 256)
            rows = held + list(zip(*(part.column(c).to_pylist() for c in ("range", "borrowed", "doc_id", "text"))))
            texts = [row[3] for row in rows]
            prints = winnow(texts)
            pairs = [i for i in range(len(rows) - 1) if rows[i][0] == rows[i + 1][0] and not rows[i][1]]
            edited = [texts[i][: len(texts[i]) - len(texts[i]) // 3] + texts[i + 1][: len(texts[i]) // 3] for i in pairs]
            out = [
                (rows[i][2], len(texts[i]), hashlib.sha256(text.encode()).hexdigest(), _hex(prints[i][0]), _hex(new),
                 likeness(prints[i][0], new), likeness(prints[i][0], prints[i + 1][0]), prints[i][1])
                for i, text, (new, _) in zip(pairs, edited, winnow(edited))
            ]
            held = rows[-1:]
            if out:
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*out), kinds)],
                    names=[field.split()[0] for field in SCHEMA.split(", ")],
                )


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy of it.

    The copy's last third is replaced by as many first characters of the next
    document (or all, if it has fewer), in descending order of ``doc_id``; the
    first document follows the last.  ``near_edited`` and ``near_next`` tell how
    like the text's fingerprint is to the copy's and to the next document's.
    A null text counts as empty, a null id comes last.

    Texts move once, to tasks that each read ranges of ids in order; the first
    document of a range also goes to the range before it.
    """
    order = F.coalesce("doc_id", F.lit(-(1 << 63)))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), order.alias("place"))
    low, high, rows = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    ranges = max(1, rows // RANGE_ROWS)
    width = max(1, ((high or 0) - (low or 0) + ranges) // ranges)
    docs = docs.withColumn("range", F.coalesce(F.expr(f"(CAST(doc_id AS DECIMAL(20,0)) - ({low or 0}BD)) div {width}BD"), F.lit(-1)))
    by_range = Window.orderBy("range")
    heads = docs.groupBy("range").agg(F.max("place").alias("place"))
    heads = stored(heads.select("place", F.coalesce(F.lead("range").over(by_range), F.min("range").over(Window.partitionBy())).alias("before")))
    both = F.array(F.struct("range", F.lit(False).alias("borrowed")), F.struct(F.col("before").alias("range"), F.lit(True).alias("borrowed")))
    return (
        docs.join(F.broadcast(heads), "place", "left")  # one row per range
        .withColumn("to", F.explode(F.when(F.col("before").isNull(), F.slice(both, 1, 1)).otherwise(both)))
        .select("to.*", "doc_id", "place", "text")
        .repartition("range").sortWithinPartitions("range", "borrowed", F.desc("place"))
        .drop("place").mapInArrow(_compare, SCHEMA)
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and their edited copies."""
    return edited_fingerprints(load_table(spark, folder, "documents"))
