"""From raw documents to encoded training data, in five stages.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage
before it kept and ``folder`` holds the source tables, and returns a DataFrame.
``run`` writes every stage's result as Parquet and hands it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.near_duplicates import near_duplicate_groups
from quarry.llm.repeated_passages import repeated_passages, without_passages
from quarry.llm.sentencepiece_nbest import encode_documents, model_file
from quarry.llm.source_mixing import mixed_documents
from quarry.llm.storage import new_folder, rows_with_ids, stored
from quarry.llm.toxicity import toxicity_model, with_toxicity
from quarry.sources.tables import load_table

#: Words that an encoding worker remembers; the other stages share its memory.
KNOWN_WORDS = 200_000


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    model = toxicity_model(docs, load_table(spark, folder, "labels"))
    toxic = stored(with_toxicity(docs, model).where("predicted = 1").select("doc_id").distinct())
    return rows_with_ids(docs, toxic, "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    copies = stored(near_duplicate_groups(docs).where("not kept").select("doc_id").distinct())
    return rows_with_ids(docs, copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document also has."""
    return without_passages(docs, repeated_passages(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their targets."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document, with the next best segmentations."""
    return encode_documents(docs, model_file(), known_words=KNOWN_WORDS).withColumn("n_pieces", F.size("pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = load_table(spark, folder, "documents")
    results = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{results}/{number}")
        docs = spark.read.parquet(f"{results}/{number}")
    return docs
