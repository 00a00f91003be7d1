"""The corpus pipeline, stage after stage, over a small made-up corpus whose
extra columns have names that the stages use themselves."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm.storage import free_name

EXTRA = ["passages", "mix_copies", "copies", "size", "component", "predicted", "kept"]


def test_free_name(spark):
    assert free_name(spark.createDataFrame([], "Size int, size_ int"), "size") == "size__"


def test_stages_keep_columns_with_clashing_names(spark, scratch):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(300)]
    shared = " ".join(rng.choices(words, k=70))
    texts = [" ".join(rng.choices(words, k=90)) for _ in range(60)]
    texts += [texts[0], f"{texts[1]} {shared}", f"{shared} {texts[2]}", None, ""]
    docs = spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.select("*", *(F.lit(1).alias(name) for name in EXTRA))
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 0, int(i % 9 == 0)) for i in range(0, 60, 3)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns, name
        kept.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
    assert 0 < docs.select("doc_id").distinct().count() < len(texts)
    final = corpus_pipeline.STAGES[-1][1](spark, docs, scratch)
    assert final.where("n_pieces > 0").count() > 0


def test_near_copies_of_a_variant_are_cut(spark, scratch):
    rng = random.Random(4)

    def some(n):
        return ["".join(rng.choices("abcdefgh", k=7)) for _ in range(n)]

    common = some(60)
    variant = [*common[:12], *some(1), *common[13:48], *some(1), *common[49:]]
    near = [*variant[:30], *some(1), *variant[31:]]
    passages = [common] * 40 + [variant] + [common] * 40 + [near]
    made = [(i, " ".join([*some(20), *words])) for i, words in enumerate(passages)]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    left = {r.doc_id: len(r.text.split()) for r in corpus_pipeline.cut_repeated_passages(spark, docs, scratch).collect()}
    assert left[40] == 80 and left[81] <= 30
