"""Exact token totals for every context length.

Documents are encoded once, for their lengths alone, and counted by length.
Running sums over that histogram then answer, for any context limit, how many
documents fit, how many tokens there are, and how many remain when longer
documents are truncated.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.storage import stored
from quarry.sources.tables import load_table

#: How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters encoded in one call; longer texts are cut before a space that
#: follows a letter, where the split never joins two sides.
PIECE = 200_000
#: Lengths per strip; strips are summed apart, then put together.
STRIP = 4096


@lru_cache(maxsize=1)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def count_tokens(text: str, path: str) -> int:
    """Number of tokens of ``text`` under the rank file at ``path``."""
    encode, total, start = _encoding(path).encode_ordinary, 0, 0
    while len(text) - start > PIECE:
        end = next((i for i in range(start + PIECE, len(text)) if text[i] == " " and text[i - 1].isalpha()), len(text))
        total += len(encode(text[start:end]))
        start = end
    return total + len(encode(text[start:]))


def token_counts(docs: DataFrame, path: str) -> DataFrame:
    """``(doc_id, n_tokens)`` for every row; a null text has 0 tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [count_tokens(x.as_py() or "", path) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(counts, np.int64))], names=["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long")


def context_limits(counts: DataFrame) -> DataFrame:
    """One row per length that occurs, as a context limit:

    ``n_tokens``, the limit; ``documents`` of just that length;
    ``fitting`` documents no longer than it, and ``quantile``, their share;
    ``longer`` documents; ``fitting_tokens`` and ``longer_tokens`` in both; and
    ``truncated_tokens``, the total with longer documents cut at the limit.
    Between two rows ``truncated_tokens`` grows by ``longer`` per token.

    Sums run within strips of lengths, and over the strips' totals, so no task
    sees more than a strip.
    """
    counted = counts.groupBy("n_tokens").agg(F.count("*").alias("documents"))
    counted = stored(counted.withColumn("strip", F.expr(f"n_tokens div {STRIP}")))
    tokens = F.col("documents") * F.col("n_tokens")
    above = Window.orderBy(F.desc("strip")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    strips = counted.groupBy("strip").agg(F.sum("documents").alias("docs"), F.sum(tokens).alias("tokens")).select(
        "strip", F.coalesce(F.sum("docs").over(above), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("tokens").over(above), F.lit(0)).alias("tokens_above"),
        F.sum("docs").over(everything).alias("all_docs"), F.sum("tokens").over(everything).alias("all_tokens"),
    )
    after = Window.partitionBy("strip").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        counted.join(strips, "strip")
        .withColumn("longer", F.col("docs_above") + F.coalesce(F.sum("documents").over(after), F.lit(0)))
        .withColumn("longer_tokens", F.col("tokens_above") + F.coalesce(F.sum(tokens).over(after), F.lit(0)))
        .select(
            "n_tokens", "documents", (F.col("all_docs") - F.col("longer")).alias("fitting"),
            ((F.col("all_docs") - F.col("longer")) / F.col("all_docs")).alias("quantile"), "longer",
            (F.col("all_tokens") - F.col("longer_tokens")).alias("fitting_tokens"), "longer_tokens",
            (F.col("all_tokens") - F.col("longer_tokens") + F.col("longer") * F.col("n_tokens")).alias("truncated_tokens"),
        )
    )


def document_context_limits(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token totals of all documents at every context limit."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return context_limits(token_counts(load_table(spark, folder, "documents"), path))
