"""SentencePiece encoding with the best few segmentations, and decoding.

All ways to cut a text into pieces form a lattice.  A forward Viterbi pass
finds the best score up to every place in it.  Searched backward from the end,
that score is exactly what remains, so A-star reaches complete segmentations in
order of their total and stops at the n-th.

No piece crosses from a word into the space after it, so the lattice falls
apart there.  The forward pass runs once for each distinct word, and also tells
how much its second best segmentation loses.  A text's n best segmentations
change no words but the n - 1 that lose least, so only those are searched.
"""

from __future__ import annotations

import heapq
import math
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import load_table

SPACE = "▁"
#: Where no piece spans: before a run of spaces, and around line breaks and tabs.
WORD = re.compile(r"[\n\t\r]| *[^ \n\t\r]+| +")
#: Words whose segmentations a worker remembers (130 MB), and characters of the
#: longest one; longer words are searched anew each time.
KNOWN_WORDS, KNOWN_LETTERS = 600_000, 2_000
CHANGE = "struct<at:int,removed:int,pieces:array<int>>"
SCHEMA = f"doc_id long, pieces array<int>, score double, others array<struct<score:double,changes:array<{CHANGE}>>>, exact boolean"


class Segmenter:
    """The pieces of a SentencePiece model file, and searches over them.

    A byte-pair model stores the order of its merges, not probabilities; by
    Zipf's law a piece's score is minus the logarithm of its place.  Characters
    without a piece, and the space mark itself, are spelt in bytes."""

    def __init__(self, path: str, n: int = 3, known_words: int = KNOWN_WORDS):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.n, self.known_words, self.known = n, known_words, {}
        self.bytes, self.pieces, self.text = {}, {}, [b""] * model.get_piece_size()
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.text[i] = bytes([int(piece[3:5], 16)])
            elif not model.is_control(i) and not model.is_unknown(i):
                piece = piece.replace(SPACE, " ")
                self.text[i] = piece.encode()
                self.pieces[piece] = (i, -math.log(i + 1))
        self.longest = max(map(len, self.pieces), default=0)
        self.byte_score = -math.log(len(self.text) + 1)
        #: Pieces, and as empty entries all that pieces start with.
        self.table = {piece[:k]: () for piece in self.pieces for k in range(1, len(piece))} | self.pieces
        self.ranked = lru_cache(maxsize=known_words // 4)(self.search)

    def _spelt(self, letter: str) -> tuple[tuple[int, ...], float]:
        ids = tuple(self.bytes[b] for b in letter.encode("utf-8", "replace"))
        return ids, self.byte_score * len(ids)

    def forward(self, word: str) -> tuple[list[float], list, float]:
        """Best score up to every place, the piece it ends with and where that
        starts, and what the second best segmentation of the word loses."""
        size, get = len(word), self.table.get
        best, second, last = [0.0] + [-math.inf] * size, [-math.inf] * (size + 1), [None] * (size + 1)
        for i in range(size):
            here = best[i]
            for end in range(i + 1, size + 1):
                found = get(word[i:end])
                if found is None:
                    break
                if found:
                    total = here + found[1]
                    if total > best[end]:
                        second[end], best[end], last[end] = best[end], total, (i, found[0])
                    elif total > second[end]:
                        second[end] = total
            if word[i] not in self.pieces:
                ids, score = self._spelt(word[i])
                if here + score > best[i + 1]:
                    second[i + 1], best[i + 1], last[i + 1] = best[i + 1], here + score, (i, ids)
                else:
                    second[i + 1] = max(second[i + 1], here + score)
        loss, place = math.inf, size
        while place:
            loss = min(loss, best[place] - second[place])
            place = last[place][0]
        return best, last, loss

    def search(self, word: str) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of a word, best first.

        A way through the lattice is a chain of steps, each the pieces it adds
        and the step after it.  No place is left more than ``n`` times, as the
        n best ways can't need more, so the search is linear in the word."""
        best, _, _ = self.forward(word)
        waiting, found = [(-best[-1], len(word), 0, 0.0, None)], []
        left, pushed = [0] * (len(word) + 1), 0
        while waiting and len(found) < self.n:
            total, place, _, done, step = heapq.heappop(waiting)
            if not place:
                ids = []
                while step:
                    ids += step[0]
                    step = step[1]
                found.append((-total, tuple(ids)))
                continue
            if left[place] == self.n:
                continue
            left[place] += 1
            ways = [(i, (piece[0],), piece[1]) for i in range(max(0, place - self.longest), place) if (piece := self.pieces.get(word[i:place]))]
            if word[place - 1] not in self.pieces:
                ways.append((place - 1, *self._spelt(word[place - 1])))
            for before, some, score in ways:
                pushed += 1
                heapq.heappush(waiting, (-(best[before] + done + score), before, pushed, done + score, (some, step)))
        return found

    def _learn(self, word: str) -> tuple[bytes, float, float]:
        """Best ids, their score, and what the second best loses."""
        best, last, loss = self.forward(word)
        ids, place = [], len(word)
        while place:
            place, some = last[place]
            ids += some[::-1] if isinstance(some, tuple) else (some,)
        ids.reverse()
        return struct.pack(f"<{len(ids)}i", *ids), best[-1], loss

    def encode(self, text: str) -> tuple[np.ndarray, float, list[dict]]:
        """Ids of the best segmentation, its score, and the next ``n - 1``, each
        as its score and the changes that turn the best one into it."""
        words = WORD.findall(text)
        if not words:
            return np.zeros(0, np.int32), 0.0, []
        if len(self.known) > self.known_words:
            self.known.clear()
        held = list(map(self.known.get, words))
        if None in held:
            for i, word in enumerate(words):
                if held[i] is None:
                    held[i] = self.known.get(word) or self._learn(word)
                    if len(word) <= KNOWN_LETTERS:
                        self.known[word] = held[i]
        parts, scores, losses = zip(*held)
        ids, losses = np.frombuffer(b"".join(parts), np.int32), np.array(losses)
        near = np.sort(np.argsort(losses, kind="stable")[: self.n - 1])
        ways = [(0.0, ())]
        for i in near[np.isfinite(losses[near])].tolist():
            own = struct.unpack(f"<{len(held[i][0]) // 4}i", held[i][0])
            other = [(held[i][1] - score, ((i, new),)) for score, new in (self.ranked if len(words[i]) <= KNOWN_LETTERS else self.search)(words[i]) if new != own]
            ways = heapq.nsmallest(self.n, [(a + b, x + y) for a, x in ways for b, y in [(0.0, ()), *other]])
        total = sum(scores)
        ends = np.cumsum([len(x) // 4 for x in parts]) if len(ways) > 1 else ()
        others = [
            {"score": total - loss, "changes": [
                {"at": int(ends[i]) - len(held[i][0]) // 4, "removed": len(held[i][0]) // 4, "pieces": list(new)} for i, new in changes
            ]}
            for loss, changes in ways[1:]
        ]
        return ids, total, others

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids spell."""
        return b"".join(map(self.text.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _segmenter(path: str, n: int, known_words: int) -> Segmenter:
    return Segmenter(path, n, known_words)


def encode_documents(docs: DataFrame, path: str, n: int = 3, known_words: int = KNOWN_WORDS) -> DataFrame:
    """``(doc_id, pieces, score, others, exact)`` for every row.

    ``pieces`` are the ids of the best segmentation under the model file at
    ``path``, ``others`` the next ``n - 1`` as changes to it, and ``exact``
    tells whether decoding ``pieces`` gives the text back.  A null or empty text
    has no pieces.

    Workers keep their ``known_words`` after the job.  Fewer take more time but
    leave memory to the jobs that follow.
    """
    kinds = [field.dataType for field in docs.sparkSession.createDataFrame([], SCHEMA).schema]
    from pyspark.sql.pandas.types import to_arrow_type

    change = [to_arrow_type(kind) for kind in kinds]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = _segmenter(path, n, known_words)
        for batch in batches:
            for low in range(0, len(batch), 500):
                some = batch.slice(low, 500)
                texts = [x or "" for x in some.column(1).to_pylist()]
                found = [segmenter.encode(text) for text in texts]
                ends = np.concatenate(([0], np.cumsum([len(x[0]) for x in found]))).astype(np.int32)
                exact = [segmenter.decode(x[0]) == text for x, text in zip(found, texts)]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([x[0] for x in found]))),
                     pa.array([x[1] for x in found], pa.float64()), pa.array([x[2] for x in found], change[3]), pa.array(exact)],
                    names=["doc_id", "pieces", "score", "others", "exact"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def model_file(tokenizers: str | None = None) -> str:
    """Path of the SentencePiece model in a folder of tokenizers."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The three best segmentations of every document."""
    encoded = encode_documents(load_table(spark, folder, "documents"), model_file(tokenizers))
    return encoded.withColumn("n_pieces", F.size("pieces"))
