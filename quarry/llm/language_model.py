"""Stupid-backoff scores of documents under the corpus's own n-gram counts.

A word scores as often as its n-gram stands in the corpus, as a share of its
context; if it never does, a shorter n-gram counts, at ``BACKOFF`` times.  The
document's own n-grams are left out, so a text isn't expected because of itself.

Documents are gathered into blocks.  Each block explodes into its distinct
n-grams with their counts, dealt by hash to the parts of one count table; every
part adds up its n-grams and joins the totals back to the blocks that asked,
and blocks sum their documents' scores.  N-grams travel as packed columns, a
row for each block and part, and are counted before they move, so no n-gram is
too frequent for one task.  They are sorted, so only the steps between their
hashes are stored.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.source_mixing import WORD
from quarry.llm.text import mix, multipliers, word_blocks
from quarry.sources.tables import load_table

BACKOFF = 0.4
#: Bits of an n-gram's hash.  Among ten billion n-grams, one in seven million
#: shares its hash with another.
GRAM_BITS = 56
#: Words in a block of documents, and n-grams in a part of the count table.
BLOCK_WORDS, PART_GRAMS = 1_000_000, 4_000_000


def _grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams that end at each word, a row per length, and each
    text's first word.  An n-gram that would start before its text is 0."""
    words, first = [], [np.zeros(1, np.int64)]
    for _, _, some, begins in word_blocks(texts):
        first.append(begins[1:] + first[-1][-1])
        words.append(some)
    words, first = np.concatenate(words or [np.zeros(0, np.uint64)]), np.concatenate(first)
    place = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
    grams, factors = np.zeros((order, len(words)), np.uint64), multipliers(order, 51)
    total = np.zeros(len(words), np.uint64)
    for n in range(order):
        total[n:] += words[: len(words) - n] * factors[n]
        grams[n] = np.where(place >= n, mix(total + np.uint64(n)) >> np.uint64(64 - GRAM_BITS) | np.uint64(1), np.uint64(0))
    return grams, first


def _packed(values: np.ndarray) -> list[bytes]:
    """Whole numbers as planes, one of all lowest bytes, one of all second ones,
    and so on up to the highest that is used.  Planes are compressed alone, as
    the upper ones are mostly 0."""
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    planes = []
    for plane in values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]:
        packer = zlib.compressobj(1, strategy=zlib.Z_RLE)
        planes.append(packer.compress(plane.tobytes()) + packer.flush())
    return planes


def _unpacked(planes: list[bytes]) -> np.ndarray:
    """The numbers, as signed 64-bit ones."""
    bytes_of = [np.frombuffer(zlib.decompress(plane), np.uint8) for plane in planes]
    values = np.zeros((len(bytes_of[0]), 8), np.uint8)
    for i, plane in enumerate(bytes_of):
        values[:, i] = plane
    return values.view("<i8").ravel()


def _counted(order: int, parts: int):
    edges = np.array([i * (1 << GRAM_BITS) // parts for i in range(1, parts)], np.uint64)

    def run(block: pa.Table) -> pa.Table:
        grams, _ = _grams(block["text"].combine_chunks(), order)
        keys, counts = np.unique(grams[grams > 0], return_counts=True)
        cuts = np.searchsorted(keys, edges)
        number = block["block"][0].as_py()
        rows = [(i, number, _packed(np.diff(k, prepend=np.uint64(0))), _packed(c)) for i, (k, c) in enumerate(zip(np.split(keys, cuts), np.split(counts, cuts))) if len(k)]
        kinds = {"part": pa.int64(), "block": pa.int64(), "grams": pa.list_(pa.binary()), "counts": pa.list_(pa.binary())}
        return pa.table({name: pa.array([row[i] for row in rows], kind) for i, (name, kind) in enumerate(kinds.items())})

    return run


def _totals(part: pa.Table) -> pa.Table:
    """The corpus's count of each n-gram, in the order each block asked."""
    asked = [np.cumsum(_unpacked(x)) for x in part["grams"].to_pylist()]
    counts = np.concatenate([_unpacked(x) for x in part["counts"].to_pylist()])
    _, place = np.unique(np.concatenate(asked), return_inverse=True)
    totals = np.bincount(place, counts).astype(np.int64)[place]
    answers = np.split(totals, np.cumsum([len(x) for x in asked])[:-1])
    return pa.table({"part": part["part"], "block": part["block"], "totals": pa.array(map(_packed, answers), pa.list_(pa.binary()))})


def _scored(order: int, corpus_words: int):
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        grams, first = _grams(block["text"].combine_chunks(), order)
        words = np.diff(first)
        score = np.zeros(len(words))
        if len(answers):
            totals = np.concatenate([_unpacked(x) for x in answers.sort_by("part")["totals"].to_pylist()])
            text = np.repeat(np.arange(len(words)), words)
            others = np.zeros(grams.shape, np.int64)
            # sorted by n-gram and then by text, so both counts are lengths of runs
            real = np.flatnonzero(grams)
            ranked = real[np.argsort(grams.ravel()[real], kind="stable")]
            new = np.diff(grams.ravel()[ranked], prepend=np.uint64(0)) > 0
            starts = np.flatnonzero(new | (np.diff(text[ranked % len(text)], prepend=-1) != 0))
            times = np.diff(np.append(starts, len(ranked)))
            others.ravel()[ranked] = totals[np.cumsum(new) - 1] - np.repeat(times, times)
            rest = np.maximum(1, corpus_words - words[text])
            chance = BACKOFF**order / rest  # a word that stands nowhere else
            for n in range(order):
                context = rest if n == 0 else np.concatenate(([0], others[n - 1][:-1]))
                seen = (others[n] > 0) & (context > 0)
                longest = np.minimum(np.arange(len(text)) - first[text], order - 1)
                chance = np.where(seen, BACKOFF ** (longest - n) * others[n] / np.maximum(context, 1), chance)
            score = np.bincount(text, np.log(chance), minlength=len(words))
        return pa.table({"doc_id": block["doc_id"], "n_words": pa.array(words), "log_score": pa.array(score), "mean_log_score": pa.array(score / np.maximum(words, 1))})

    return run


def backoff_scores(docs: DataFrame, order: int = 2) -> DataFrame:
    """``(doc_id, n_words, log_score, mean_log_score)`` for every row.

    ``log_score`` sums the natural logarithms of the words' scores, from n-grams
    of up to ``order`` words, and is 0 without words.  A word that stands in no
    other document scores ``BACKOFF ** order`` of one occurrence.  All documents
    are counted and scored, whole; letter case of A-Z doesn't matter.
    """
    total = docs.agg(F.sum(F.regexp_count("text", F.lit(WORD)))).first()[0] or 0
    blocks, parts = 1 + total // BLOCK_WORDS, 1 + total * order // PART_GRAMS
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")
    gathered = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), block)
    counted = gathered.groupBy("block").applyInArrow(_counted(order, parts), "part long, block long, grams array<binary>, counts array<binary>")
    totals = counted.groupBy("part").applyInArrow(_totals, "part long, block long, totals array<binary>")
    return gathered.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        _scored(order, total), "doc_id long, n_words long, log_score double, mean_log_score double"
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents under the trigrams of all others."""
    return backoff_scores(load_table(spark, folder, "documents"), order=3)
