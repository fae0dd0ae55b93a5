import random

from pyspark.sql import functions as F

import corpus_pipeline
from tillpoint.llm.queries import table


def test_each_stage_takes_effect_and_keeps_the_columns(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = table(spark, folder, "documents")
    ids, before = docs.count(), docs.select("doc_id")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.written(stage(spark, docs, folder), name)
        assert out.columns == docs.columns, name
        assert out.select("doc_id").exceptAll(before).count() == 0, name
        assert out.count() > 0.7 * ids
        docs, ids, before = out, out.count(), out.select("doc_id")
    coded = corpus_pipeline.tokens(spark, docs, folder)
    assert coded.count() == ids
    assert coded.where("n_tokens > 0 and decoded = ''").count() == 0


def test_empty_and_odd_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    schema = table(spark, folder, "documents").schema
    for rows in ([], [(None, None, None, None, None), (1, "", "en", "s", 0), (1, "", "en", "s", 0), (2, "x" * 9, None, None, 9)]):
        docs = spark.createDataFrame(rows, schema)
        for name, stage in corpus_pipeline.STAGES:
            docs = corpus_pipeline.written(stage(spark, docs, folder), name)
        assert docs.count() <= len(rows)


def test_one_row_of_each_text_stays_whatever_the_ids(spark):
    # Made-up texts: copies under one id, under none, and under an id that another text has too.
    a, b, c, d = (" ".join(random.Random(i).choices("abcdefghijklmnopqrstuvwxyz", k=200)) for i in range(4))
    rows = [(5, a), (5, a), (None, b), (None, b), (1, c), (9, c), (9, d), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(5, a), (None, b), (1, c), (9, d)], key=str)


def test_columns_named_like_added_ones_keep_their_values(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    names = ["quality", "keep", "score", "n_words", "n_hit", "hit_items", "n_removed", "n_bytes", "component_id", "fingerprint"]
    docs = table(spark, folder, "documents").select("doc_id", "text", *(F.concat(F.lit(c), "doc_id").alias(c) for c in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.written(stage(spark, docs, folder), name)
        assert out.columns == docs.columns, name
        rows = out.drop("text").collect()
        assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in names), name
