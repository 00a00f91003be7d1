"""Toxicity scores from subword-bag embeddings and a linear softmax.

A word is the bag of its character n-grams and itself, each a vector in a
hashed table, so a misspelling shares most vectors with the word it hides.  A
passage is the mean of its words' vectors, and a linear softmax over two
classes scores it; vectors and softmax are trained jointly.  A document is as
toxic as its most toxic passage, however long the rest.

The model is trained in numpy on a bounded sample of labelled documents.  For
scoring, each vector is multiplied by the softmax weights once: a bucket then
holds one number, and a text of any length is scored with a few sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import blocks, mix, multipliers, utf8, word_spans
from quarry.sources.tables import load_table

#: Most labelled documents that the model is fitted on, and bytes of text from
#: which no further one is added.
TRAINING_DOCUMENTS, TRAINING_BYTES = 4_000, 40_000_000
#: Lengths in bytes of the n-grams of a word, its end marks included.
GRAMS = (3, 4, 5)
BUCKETS, DIMENSIONS = 1 << 18, 8
PASSAGE_WORDS = 16
#: Step size of the training, scaled down by the past steps of each value.
RATE = 0.1
#: Score from which a document counts as toxic.
THRESHOLD = 0.7

_LETTERS = np.arange(256, dtype=np.uint64)
_LETTERS[65:91] += np.uint64(32)


@dataclass
class ToxicityModel:
    """Evidence for the toxic class by bucket of subwords, and its bias."""

    evidence: np.ndarray
    bias: float


def _subwords(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all subwords, the word each belongs to, and each text's first
    word (n + 1).  Words stand between two end marks."""
    starts, ends, first = word_spans(data, offsets)
    sizes = ends - starts + 2
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)
    letters = np.full(len(at), 32, np.uint64)
    inner = (at > 0) & (at < np.repeat(sizes - 1, sizes))
    letters[inner] = _LETTERS[data[np.repeat(starts - 1, sizes)[inner] + at[inner]]]
    word = np.repeat(np.arange(len(starts)), sizes)
    left = np.repeat(sizes, sizes) - at
    factors = multipliers(max(GRAMS), 31)
    buckets, words = [], []
    gram = np.zeros(len(at), np.uint64)
    for n in range(1, max(GRAMS) + 1):
        gram[: len(at) - n + 1] += letters[n - 1 :] * factors[n - 1]
        if n in GRAMS:
            whole = left >= n
            buckets.append(mix(gram[whole] + np.uint64(n)) % np.uint64(BUCKETS))
            words.append(word[whole])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(words), first


def _passages(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words of all texts' passages, and each text's first passage."""
    counts = -(-np.diff(first) // PASSAGE_WORDS)
    begin = np.concatenate(([0], np.cumsum(counts)))
    text = np.repeat(np.arange(len(counts)), counts)
    return first[:-1][text] + (np.arange(begin[-1]) - begin[:-1][text]) * PASSAGE_WORDS, begin


def score_texts(model: ToxicityModel, column: pa.Array) -> np.ndarray:
    """Toxicity of each text, 0 to 1; a text without words gets the bias."""
    data, offsets = utf8(column)
    logits = np.full(len(column), model.bias)
    for low, high in blocks(offsets, 1 << 19):
        buckets, words, first = _subwords(data, offsets[low : high + 1])
        passages, begin = _passages(first)
        if len(passages):
            count = np.bincount(words, minlength=first[-1])
            total = np.bincount(words, model.evidence[buckets], minlength=first[-1]) / count
            sizes = np.diff(np.append(passages, first[-1]))
            own = np.repeat(np.arange(high - low), np.diff(begin))
            sizes = np.minimum(sizes, first[1:][own] - passages)
            means = np.add.reduceat(total, passages) / sizes + model.bias
            full = np.flatnonzero(np.diff(begin))
            logits[low + full] = np.maximum.reduceat(means, begin[full])
    return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers from each start up to its end."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def fit_toxicity(texts: list[str | None], labels: list[int], seed: int = 1, epochs: int = 6) -> ToxicityModel:
    """Train vectors and softmax together on labelled texts.

    Only documents are labelled, so each epoch learns from a document's
    currently most toxic passage: a clean document has none that is toxic, a
    toxic one has at least one.  Subwords start from how much more often toxic
    documents have them, which tells the passages apart from the first epoch.
    """
    random = np.random.default_rng(seed)
    label = np.asarray(labels, float)
    if not len(label) or label.min() == label.max():
        return ToxicityModel(np.zeros(BUCKETS), 4.0 if len(label) and label[0] else -4.0)
    data, offsets = utf8(pa.array(texts, pa.string()))
    # room for all subwords, of which only what is filled takes memory
    bags, filled = np.empty(len(GRAMS) * 2 * (len(data) + len(label)), np.int32), 0
    word_sizes, passage_sizes, document = [], [], []
    often = np.zeros((2, BUCKETS))
    for low, high in blocks(offsets, 1 << 18):
        buckets, words, first = _subwords(data, offsets[low : high + 1])
        passages, begin = _passages(first)
        order = np.argsort(words, kind="stable")
        bags[filled : filled + len(buckets)] = buckets[order]
        filled += len(buckets)
        word_sizes.append(np.bincount(words, minlength=first[-1]))
        passage_sizes.append(np.diff(np.append(passages, first[-1])))
        document.append(low + np.repeat(np.arange(high - low), np.diff(begin)))
        having = np.unique((np.searchsorted(first, words, "right") - 1) * BUCKETS + buckets)
        for kind in (0, 1):
            often[kind] += np.bincount(having[label[low + having // BUCKETS] == kind] % BUCKETS, minlength=BUCKETS)
    word_sizes, passage_sizes, document = map(np.concatenate, (word_sizes, passage_sizes, document))
    if not filled:
        return ToxicityModel(np.zeros(BUCKETS), -4.0)
    word_edges, passage_edges = (np.concatenate(([0], np.cumsum(x))) for x in (word_sizes, passage_sizes))

    def means(evidence: np.ndarray) -> np.ndarray:
        """Mean evidence of every passage, some passages at a time."""
        found = []
        for low in range(0, len(passage_sizes), 5_000):
            cuts = passage_edges[low : low + 5_001]
            edges = word_edges[cuts[0] : cuts[-1] + 1]
            word = np.add.reduceat(evidence[bags[edges[0] : edges[-1]]], edges[:-1] - edges[0]) / np.diff(edges)
            found.append(np.add.reduceat(word, cuts[:-1] - cuts[0]) / np.diff(cuts))
        return np.concatenate(found)

    odds = np.log((often[1] + 1) / (often[0] * label.sum() / (1 - label).sum() + 1))
    texts_with_words, begins = np.unique(document, return_index=True)
    start, kind = np.maximum.reduceat(means(odds), begins), label[texts_with_words]
    if kind.min() == kind.max():
        return ToxicityModel(np.zeros(BUCKETS), -4.0)
    high, low = np.median(start[kind == 1]), np.median(start[kind == 0])
    gain = 8 / max(high - low, 0.05)

    direction = random.normal(0, 1, DIMENSIONS)
    direction /= np.linalg.norm(direction)
    vectors = odds[:, None] * direction
    softmax = np.stack([-direction, direction], 1) * gain / 2
    bias = np.array([1.0, -1.0]) * gain * (high + low) / 4
    moments = [np.zeros_like(x) for x in (vectors, softmax, bias)]
    for _ in range(epochs):
        logit = means(vectors @ (softmax[:, 1] - softmax[:, 0]))
        ranked = np.lexsort((-logit, document))
        chosen = random.permutation(ranked[np.unique(document[ranked], return_index=True)[1]])
        for rows in np.array_split(chosen, -(-len(chosen) // 128)):
            words = _ranges(passage_edges[rows], passage_edges[rows + 1])
            held = bags[_ranges(word_edges[words], word_edges[words + 1])]
            heft = np.repeat(1 / (word_sizes[words] * np.repeat(passage_sizes[rows], passage_sizes[rows])), word_sizes[words])[:, None]
            size = np.add.reduceat(word_sizes[words], np.cumsum(passage_sizes[rows]) - passage_sizes[rows])
            begins = np.cumsum(size) - size
            mean = np.add.reduceat(vectors[held] * heft, begins)
            scores = mean @ softmax + bias
            error = np.exp(scores - scores.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(rows)), label[document[rows]].astype(int)] -= 1
            error /= len(rows)
            used, place = np.unique(held, return_inverse=True)
            pull = np.repeat(error @ softmax.T, size, axis=0) * heft
            step = np.stack([np.bincount(place, column, len(used)) for column in pull.T], 1)
            for value, moment, at, change in (
                (vectors, moments[0], used, step), (softmax, moments[1], slice(None), mean.T @ error), (bias, moments[2], slice(None), error.sum(0))
            ):
                moment[at] += change**2
                value[at] -= RATE * change / np.sqrt(moment[at] + 1e-4)
    return ToxicityModel(vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the labelled documents whose ids hash lowest, so reruns agree: at
    most ``TRAINING_DOCUMENTS``, half of them of either label, and fewer if their
    texts reach ``TRAINING_BYTES``.  Texts are read whole, as a toxic passage may
    stand anywhere.  Rows with a null label or text teach nothing."""
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic", F.xxhash64("doc_id").alias("draw"))
    texts, answers = [], []
    for value in (1, 0):
        ids = known.where(F.col("toxic") == value).orderBy("draw", "doc_id").limit(TRAINING_DOCUMENTS // 2)
        rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(ids), "doc_id")
        taken, size = set(), 0
        for r in sorted(rows.select("draw", "doc_id", F.octet_length("text").alias("size")).collect()):
            if size >= TRAINING_BYTES // 2:
                break
            taken.add(r.doc_id)
            size += r.size
        found = sorted((r.doc_id, r.text) for r in rows.where(F.col("doc_id").isin(taken)).select("doc_id", "text").collect())
        texts += [text for _, text in found]
        answers += [value] * len(found)
    return fit_toxicity(texts, answers)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = score_texts(shared.value, batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32))], names=["doc_id", "score", "predicted"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")


def _held_out():
    """A third of all documents, by id, whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model learned from the labels that aren't held out."""
    return learn_toxicity(docs, labels.where(~_held_out()))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents; ``held_out`` marks those for evaluation."""
    docs = load_table(spark, folder, "documents")
    model = toxicity_model(docs, load_table(spark, folder, "labels"))
    return with_toxicity(docs, model).select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score", "predicted")
