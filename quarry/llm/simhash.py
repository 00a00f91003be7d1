"""Groups of documents whose SimHash fingerprints differ in few bits.

A document's fingerprint has 64 bits.  Each run of three words votes with its
hash, and a bit is set where more than half of the votes set it.  Two
fingerprints within the radius differ in at most that many bytes, so they
agree on all others.  Every fingerprint therefore goes into one bucket for each
choice of bytes left out: no link can be missed, and a bucket holds at most
2**(8 * radius) different fingerprints, however many documents there are.

Buckets are compared bit-sliced: one 64-bit word holds one bit of 64
fingerprints.  Words are compared with the words ``d`` fingerprints further on,
for d = 1, 2, ..., and bitwise carry-save counters add up 64 distances at once.
A word drops out as soon as all of its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.graph import connected_components
from quarry.llm.storage import stored
from quarry.sources.tables import load_table

#: Fingerprints at most this many bits apart are linked.
RADIUS = 2
#: Words per vote.
WIDTH = 3
#: Seed of the votes' XXH64 hashes.
SEED = 42
#: Votes counted at once, whatever the length of the text.
VOTES = 1 << 14

_ALL = np.uint64(2**64 - 1)


def text_fingerprint(text: str | None, width: int = WIDTH) -> int:
    """SimHash of a text as a signed 64-bit number; 0 without words.

    Words are runs of characters other than ASCII white space, with A-Z as
    a-z.  Fewer than ``width`` words vote once, together.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = (np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1).tolist()
    starts = [0, *(end + 1 for end in ends)]
    last = ends[width - 1 :] or ends[-1:]
    votes = np.zeros(64, np.int64)
    for low in range(0, len(last), VOTES):
        spans = zip(starts[low : low + VOTES], last[low : low + VOTES])
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in spans])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(last)).tobytes(), "big", signed=True)


def _fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([text_fingerprint(text.as_py()) for text in batch["text"]], pa.int64())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], found], ["doc_id", "bits"])


def close_pairs(planes: np.ndarray, after: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions ``(i, j)`` of fingerprints at most ``radius`` bits apart.

    ``planes[b]`` holds bit b of all fingerprints, 64 to a word, and
    ``after[i]`` says how many fingerprints follow i in its bucket.
    """
    words = planes.shape[1]
    planes = np.pad(planes, ((0, len(planes) % 2), (0, int(after.max(initial=0)) // 64 + 2)))
    after = np.pad(after, (0, 64 * words - len(after))).reshape(-1, 64)
    longest = after.max(axis=1)
    size = radius.bit_length()
    for distance in range(1, int(longest.max(initial=0)) + 1):
        skip, shift = divmod(distance, 64)
        at = np.flatnonzero(longest >= distance)
        over = ~np.packbits(after[at] >= distance, axis=1, bitorder="little").view(np.uint64)[:, 0]
        # The counters start so that the first difference beyond the radius
        # carries out of the highest one.
        counters = [np.full(len(at), _ALL if (2**size - 1 - radius) >> bit & 1 else 0, np.uint64) for bit in range(size)]
        for pair in range(0, len(planes), 2):
            here = planes[pair : pair + 2, at]
            there = planes[pair : pair + 2, at + skip] >> np.uint64(shift)
            if shift:
                there |= planes[pair : pair + 2, at + skip + 1] << np.uint64(64 - shift)
            one, two = here ^ there
            low = counters[0] ^ one
            carry = counters[0] & one | low & two
            counters[0] = low ^ two
            for bit in range(1, size):
                counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
            over |= carry
            live = over != _ALL
            if not live.all():
                at, over, counters = at[live], over[live], [counter[live] for counter in counters]
                if not len(at):
                    break
        word, bit = np.nonzero(np.unpackbits(~over[:, None].view(np.uint8), axis=1, bitorder="little"))
        yield at[word] * 64 + bit, at[word] * 64 + bit + distance


def _smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` items the smallest one it is linked with, in steps."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def bucket_links(kept: np.ndarray, bits: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is close within whole buckets: fingerprints
    ``bits``, sorted by ``kept`` (the mask of the compared bytes) and by the
    bits under it.  At most one link per fingerprint."""
    found = []
    for mask in np.unique(kept):
        mine = bits[kept == mask]
        starts = np.flatnonzero(np.concatenate(([True], (mine[1:] ^ mine[:-1]) & mask != 0)))
        sizes = np.diff(np.append(starts, len(mine)))
        shared = np.repeat(sizes > 1, sizes)
        mine, sizes = mine[shared], sizes[sizes > 1]
        if not len(mine):
            continue
        after = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(mine)) - 1
        free = [np.uint64(bit) for bit in range(64) if not int(mask) >> bit & 1]
        padded = np.pad(mine, (0, -len(mine) % 64))
        planes = np.packbits([(padded >> bit & np.uint64(1)).astype(bool) for bit in free], axis=1, bitorder="little")
        pairs = list(close_pairs(planes.view(np.uint64), after, radius))
        a, b = (np.concatenate(side) for side in zip(*pairs))
        label = _smallest_linked(len(mine), a, b)
        linked = label != np.arange(len(mine))
        found.append((mine[linked], mine[label[linked]]))
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (bits[:0], bits[:0])


def _links(radius: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = bits = np.zeros(0, np.uint64)
        for batch in chain(batches, [None]):
            if batch is None:
                whole = len(bits)
            elif len(batch):
                kept = np.concatenate((kept, batch["kept"].to_numpy().view(np.uint64)))
                bits = np.concatenate((bits, batch["bits"].to_numpy().view(np.uint64)))
                # The last bucket may go on in the next batch.
                whole = int(((kept != kept[-1]) | ((bits ^ bits[-1]) & kept != 0)).sum())
            a, b = bucket_links(kept[:whole], bits[:whole], radius)
            kept, bits = kept[whole:], bits[whole:]
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return run


def fingerprint_links(bits: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints at most ``radius`` bits
    apart, from a table of distinct ``bits``."""
    masks = []
    for left_out in combinations(range(8), radius):
        mask = sum(0xFF << 8 * byte for byte in range(8) if byte not in left_out)
        masks.append(F.lit(mask - (mask >> 63 << 64)))
    buckets = bits.select(F.explode(F.array(*masks)).alias("kept"), "bits")
    key = F.col("bits").bitwiseAND(F.col("kept"))
    return buckets.repartition("kept", key).sortWithinPartitions("kept", key).mapInArrow(_links(radius), "a long, b long")


def simhash_groups(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``
    (``doc_id``, ``text``; other columns are ignored).

    Texts without words, or null, have fingerprint zero and are linked like any
    other.  ``component_id`` is the smallest ``doc_id`` reachable over links,
    the row's own included; null ids are passed over, so it is null only where
    the whole group has no id.  Repeated rows stay repeated.  No rows give no
    rows.
    """
    prints = stored(docs.select("doc_id", "text").mapInArrow(_fingerprints, "doc_id long, bits long"))
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first")))
    groups = connected_components(fingerprint_links(distinct.select("bits"), radius))
    groups = distinct.join(groups.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits")
    )
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = groups.join(smallest, "component").select("bits", "component_id")
    return prints.join(groups, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of alike documents in the table ``documents``."""
    return simhash_groups(load_table(spark, folder, "documents"))
