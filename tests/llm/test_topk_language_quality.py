import numpy as np
import pytest

from tillpoint.llm import language, quality, topk


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    data = rng.integers(-9, 10, (300, 6)).tolist()
    # Made-up odd rows: repeats, ties, nulls, and vectors of another length.
    rows = [(i, v) for i, v in enumerate(data)] + [(5, data[5]), (900, data[7]), (None, data[1]), (901, None), (902, [1, None, 2, 3, 4, 5]), (903, [1, 2])]
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "id long, components array<int>, score int").repartition(3)
    got = topk.top_k(vectors, vectors.where("id % 20 = 0 or id = 903"), 4, block_vectors=64).collect()
    usable = {i: np.array(v) for i, v in rows if i is not None and v and None not in v and len(v) == 6}
    want = set()
    for q in [i for i in usable if i % 20 == 0]:
        order = sorted((int(-(usable[q] @ v)), i) for i, v in usable.items() if i != q)[:4]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(order, 1)}
    assert {tuple(r) for r in got} == want
    assert topk.top_k(vectors.limit(0), vectors, 4).count() == 0


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    content = language.learn(docs.where("doc_id % 2 = 0"))
    found = language.identify(docs.where("doc_id % 2 = 1"), content)
    right, n = found.selectExpr("sum(int(lang = lang_pred))", "count(*)").first()
    assert right > 0.95 * n
    odd = spark.createDataFrame([(None,), ("",), ("123 !?",), ("日本",)], "text string")
    assert [r["lang_pred"] for r in language.identify(odd, content).collect()][:3] == [language.UNKNOWN] * 3
    assert {r["lang_pred"] for r in language.identify(odd, {}).collect()} == {language.UNKNOWN}
    assert language.learn(docs.limit(0)) == {}


@pytest.mark.parametrize("table", ["sf0.01"])
def test_quality_agrees_with_unseen_labels(spark, data_dir, table):
    docs = spark.read.parquet(f"{data_dir}/{table}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/{table}/labels.parquet").withColumnRenamed("quality", "label")
    model = quality.learn(docs)
    judged = quality.classify(docs, model).join(labels, "doc_id")
    good = judged.where("label = 1").selectExpr("avg(int(keep))").first()[0]
    bad = judged.where("label = 0").selectExpr("avg(int(keep))").first()[0]
    assert good > 0.99
    assert bad < 0.15
    odd = spark.createDataFrame([(None,), ("",), ("  ",)], "text string")
    assert {r["quality"] for r in quality.classify(odd, model).collect()} == {0.0}
    assert quality.classify(odd.limit(0), quality.learn(odd.limit(0))).count() == 0


def test_null_blank_and_copied_texts_do_not_crowd_the_training_sample(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text")
    some = docs.where("trim(text) <> ''").distinct().limit(60)
    copies = some.union(some).union(some)
    assert quality.training_sample(copies, 20).distinct().count() == quality.training_sample(copies, 20).count() == 20
    assert quality.training_sample(copies, 100).count() == 60
    blank = spark.range(3000).selectExpr("if(id % 2 = 0, null, ' \\n') text")
    plain, mixed = quality.learn(docs), quality.learn(docs.union(blank))
    assert abs(plain.bias - mixed.bias) < 1e-6
    assert plain.posterior == pytest.approx(mixed.posterior)


def test_languages_are_learned_from_whole_texts_and_from_copies_once(spark):
    # Made-up texts: one header in front of all of them, and many copies of one.
    head = "copyright notice " * 20
    rows = [("aa", head + "lorem ipsum " * 50 + "finis")] + [("aa", head + "dolor sit")] * 300 + [("bb", "x"), (None, "y"), ("bb", None)]
    found = language.learn(spark.createDataFrame(rows, "lang string, text string").repartition(4), sample_pieces=50, piece_chars=100)
    assert set(found) == {"aa", "bb"} and found["bb"] == b"x"
    assert b"finis" in found["aa"] and found["aa"].count(b"dolor sit") == 1
