"""Token ids stored as wavelet matrices, one shard a row of Parquet files.

A wavelet matrix holds a shard's ids as bit-planes, from the highest bit down;
after each plane the ids are dealt anew, those with a 0 first.  With a count of
ones every ``RANK_BITS`` bits, the compressed planes answer what the id at a
place is, how often an id occurs in a range, and where its n-th occurrence is.
Parquet compresses the planes, and Spark commits the files whole, to any store.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.storage import new_folder
from quarry.llm.text import blocks, utf8
from quarry.sources.tables import load_table

RANK_BITS = 512
#: Ids in a shard, unless its last document is longer.
SHARD_TOKENS = 1 << 20
#: Words whose ids a worker remembers before it starts afresh.
KNOWN_WORDS = 1_500_000
#: Bytes of text whose words are looked up together.
TEXT_BYTES = 1 << 22
#: A rare character that is put between words encoded together, and how many are.
MARK, JOINED_WORDS = "\x01", 100
SCHEMA = "part int, shard int, doc_ids array<long>, sizes array<int>, n_tokens long, zeros array<int>, planes array<binary>, ranks array<binary>"


@dataclass
class WaveletMatrix:
    """``planes``: packed bits from the highest; ``zeros``: 0 bits in each;
    ``ranks``: ones before every ``RANK_BITS``-th bit."""

    size: int
    zeros: list[int]
    planes: list[np.ndarray]
    ranks: list[np.ndarray]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        matrix = cls(len(ids), [], [], [])
        highest = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(highest))
        for level in reversed(range(highest.bit_length())):
            ones = (ids & ids.dtype.type(1 << level)) != 0
            plane = np.packbits(ones)
            each = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), RANK_BITS // 8), dtype=np.uint32) if len(plane) else []
            matrix.planes.append(plane)
            matrix.ranks.append(np.concatenate(([0], np.cumsum(each))).astype(np.uint32))
            low, high = np.flatnonzero(~ones), np.flatnonzero(ones)  # faster than masks
            matrix.zeros.append(len(low))
            ids = np.concatenate((ids[low], ids[high]))
        return matrix

    def ids(self) -> np.ndarray:
        """All ids, undoing the deals from the last plane up."""
        ids = np.zeros(self.size, np.uint32)
        for level, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.size).astype(bool)
            before = np.empty_like(ids)
            before[np.flatnonzero(~ones)] = ids[:zeros]
            before[np.flatnonzero(ones)] = ids[zeros:] | np.uint32(1 << level)
            ids = before
        return ids

    def _ones(self, level: int, end: int) -> int:
        whole = end // RANK_BITS
        rest = np.unpackbits(self.planes[level][whole * RANK_BITS // 8 : -(-end // 8)], count=end - whole * RANK_BITS)
        return int(self.ranks[level][whole]) + int(rest.sum())

    def _step(self, level: int, place: int, bit: int) -> int:
        ones = self._ones(level, place)
        return self.zeros[level] + ones if bit else place - ones

    def __getitem__(self, place: int) -> int:
        """The id at ``place``."""
        found = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[place >> 3] >> (7 - (place & 7)) & 1)
            place, found = self._step(level, place, bit), found << 1 | bit
        return found

    def count(self, token: int, start: int, end: int) -> int:
        """How often ``token`` occurs from ``start`` up to ``end``."""
        if token >> len(self.planes):
            return 0
        for level in range(len(self.planes)):
            bit = token >> (len(self.planes) - 1 - level) & 1
            start, end = self._step(level, start, bit), self._step(level, end, bit)
        return end - start

    def find(self, token: int, n: int) -> int:
        """Place of the ``n``-th occurrence (from 0) of ``token``, or -1."""
        if n >= self.count(token, 0, self.size):
            return -1
        low, high = 0, self.size - 1
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.count(token, 0, middle + 1) > n else (middle + 1, high)
        return low


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    """The tokenizer, the words it has encoded, and the id of ``MARK``."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    mark = tokenizer.encode(MARK, add_special_tokens=False).ids
    return tokenizer, {}, mark[0] if len(mark) == 1 else None


def _encode_words(tokenizer, words: list[str], mark: int | None) -> list[bytes]:
    """Ids of each word.  Words are encoded as one text with marks between them,
    which is faster; if the text has other marks too, each is encoded alone."""
    if mark is not None:
        ids = np.array(tokenizer.encode_batch_fast([f" {MARK} ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(ids == mark)
        if len(ends) == len(words) - 1:
            data, ends = ids.tobytes(), [*(4 * ends).tolist(), 4 * len(ids)]
            return [data[a:b] for a, b in zip([0, *(x + 4 for x in ends[:-1])], ends)]
    return [np.array(x.ids, "<u4").tobytes() for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)]


def encode_texts(texts: pa.Array, path: str) -> list[bytes]:
    """Ids of each text as little-endian 32-bit numbers, without special tokens.

    For tokenizers that drop white space and never join words across it: each
    distinct word is encoded once."""
    tokenizer, known, mark = _tokenizer(path)
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten().dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    new = [word for word in distinct if word not in known]
    if len(known) + len(new) > KNOWN_WORDS:
        known.clear()
        new = distinct
    for low in range(0, len(new), JOINED_WORDS):
        some = new[low : low + JOINED_WORDS]
        known.update(zip(some, _encode_words(tokenizer, some, mark)))
    held = list(map(known.__getitem__, distinct))
    sizes = np.fromiter(map(len, held), np.int64, len(held)) // 4
    ids, places = np.frombuffer(b"".join(held), "<u4"), words.indices.to_numpy()
    ends = np.concatenate(([0], np.cumsum(sizes[places])))
    shift = (np.cumsum(sizes) - sizes)[places] - ends[:-1]
    data = ids[np.arange(ends[-1]) + np.repeat(shift, sizes[places])].tobytes()
    cuts = (4 * ends[split.offsets.to_numpy() - split.offsets[0].as_py()]).tolist()
    return [data[a:b] for a, b in zip(cuts, cuts[1:])]


def _shards(path: str, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def pack(part: int, shard: int, ids: list, texts: list[bytes]) -> pa.RecordBatch:
        matrix = WaveletMatrix.build(np.frombuffer(b"".join(texts), "<u4"))
        row = (part, shard, ids, [len(x) // 4 for x in texts], matrix.size, matrix.zeros, [x.tobytes() for x in matrix.planes], [x.tobytes() for x in matrix.ranks])
        kinds = (pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.binary()), pa.list_(pa.binary()))
        return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds)], names=[x.split()[0] for x in SCHEMA.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = shard = size = 0
        ids, texts = [], []
        for batch in batches:
            for low, high in blocks(utf8(batch.column(1))[1], TEXT_BYTES):
                some = batch.slice(low, high - low)
                for doc_id, part, text in zip(some.column(0).to_pylist(), some.column(2).to_pylist(), encode_texts(some.column(1), path)):
                    ids.append(doc_id)
                    texts.append(text + end)
                    size += len(text) // 4 + 1
                    if size >= SHARD_TOKENS:
                        yield pack(part, shard, ids, texts)
                        ids, texts, size, shard = [], [], 0, shard + 1
        if ids:
            yield pack(part, shard, ids, texts)

    return run


def write_token_files(docs: DataFrame, folder: str, path: str, end_id: int = 1) -> None:
    """Encode every text with the tokenizer file at ``path``, close it with
    ``end_id``, and write shards to ``folder`` in order of ``doc_id`` (null
    first).  A null text is empty."""
    (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
        .withColumn("part", F.spark_partition_id()).mapInArrow(_shards(path, end_id), SCHEMA).write.parquet(folder)
    )


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            shard = {name: batch.column(name)[row].as_py() for name in ("part", "shard", "n_tokens", "zeros", "planes")}
            planes = [np.frombuffer(x, np.uint8) for x in shard["planes"]]
            data = memoryview(WaveletMatrix(shard["n_tokens"], shard["zeros"], planes, []).ids().astype("<u4").tobytes())
            sizes = batch.column("sizes")[row].values.to_numpy().astype(np.int64)
            ends = np.cumsum(sizes)
            sums = [zlib.crc32(data[4 * (b - n) : 4 * b]) for n, b in zip(sizes.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_ids")[row].values, pa.array([shard["part"]] * len(sizes), pa.int32()), pa.array([shard["shard"]] * len(sizes), pa.int32()),
                 pa.array(ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                names=["doc_id", "part", "shard", "start", "n_tokens", "ids_crc32"],
            )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every stored document, from
    its ids; ``start`` counts the ids of all documents before it."""
    files = spark.read.schema(SCHEMA).parquet(folder)

    def before(window):
        return F.coalesce(F.sum("tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    sizes = files.groupBy("part", "shard").agg(F.sum("n_tokens").alias("tokens"))
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("tokens")).select("part", before(Window.orderBy("part")).alias("part_start"))
    starts = sizes.withColumn("shard_start", before(Window.partitionBy("part").orderBy("shard"))).join(parts, "part")
    documents = files.select("part", "shard", "doc_ids", "sizes", "n_tokens", "zeros", "planes").mapInArrow(
        _documents, "doc_id long, part int, shard int, start long, n_tokens long, ids_crc32 long"
    )
    return documents.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("part_start") + F.col("shard_start") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Store all documents' ids in a new shared folder, and read them back."""
    files = new_folder(spark, "token-files")
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(load_table(spark, folder, "documents"), files, path)
    return read_token_files(spark, files)
