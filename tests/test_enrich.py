"""Review prompts, model calls with failures isolated, and review rows."""

import hashlib

from pyspark.sql import functions as F

from tests import stub_clients
from tillpoint.operators import enrich
from tillpoint.operators.reports import top_products
from tillpoint.plans import jobs
from tillpoint.sources import lake


def test_prompts_name_product_and_category(spark, tiny):
    prompts = enrich.review_prompts(top_products(tiny)).collect()
    assert len(prompts) == 5
    for r in prompts:
        assert f"«{r.producto}»" in r.prompt and f"«{r.categoria}»" in r.prompt
        assert "15 palabras" in r.prompt
    nulls = spark.createDataFrame([(None, None, 3)], "producto string, categoria string, total long")
    assert "«»" in enrich.review_prompts(nulls).first().prompt


def test_complete_text_isolates_failures(spark, tiny):
    prompts = enrich.review_prompts(top_products(tiny))
    out = enrich.complete_text(prompts, stub_clients.flaky, max_partitions=2).collect()
    assert len(out) == 5
    failed = [r for r in out if r.error is not None]
    assert [r.producto for r in failed] == ["Vino"] and failed[0].respuesta is None
    for r in out:
        if r.error is None:
            assert r.respuesta.strip() == hashlib.md5(r.prompt.encode()).hexdigest()


def test_review_records_trim_and_drop(spark):
    # Logged replies (made up for the test): padded, empty, failed and null.
    log = spark.createDataFrame(
        [("Vino", "Bebidas", "  Muy rico.\nRepetiré 　\r\n", None),
         ("Sal", "Despensa", " \t ", None),
         ("Pan", "Panadería", None, "HTTP 503"),
         ("Leche", "Lácteos", None, None)],
        "producto string, categoria string, respuesta string, error string")
    got = [tuple(r) for r in enrich.review_records(log, "2026-12-01 00:00:00").collect()]
    assert got == [("2026-12-01 00:00:00", "Vino", "Bebidas", "Muy rico.\nRepetiré", "AI_Generated"),
                   ("2026-12-01 00:00:00", "Sal", "Despensa", "", "AI_Generated")]


def test_refresh_reviews_writes_once_and_keeps_old_on_failure(spark, tiny_batches, lake_root):
    b1, b2 = tiny_batches
    lake.append_bronze(b1.unionByName(b2), lake_root)
    stored = jobs.refresh_reviews(spark, lake_root, stub_clients.echo, k=5, as_of="2026-12-01 00:00:00")
    first = sorted(tuple(r) for r in stored.collect())
    assert len(first) == 5 and all(r[4] == "AI_Generated" for r in first)
    kept = jobs.refresh_reviews(spark, lake_root, stub_clients.down, k=5)
    assert sorted(tuple(r) for r in kept.collect()) == first
    assert lake.scan_bronze(spark, lake_root).count() == 9
    steps = {r.paso: r.filas for r in jobs.refresh_all(spark, lake_root, b1, stub_clients.flaky).collect()}
    assert steps == {"ingest": 5, "reviews": 4, "gold": 5}


def test_refresh_counts_only_reviews_it_wrote(spark, tiny_batches, lake_root):
    assert jobs.refresh_reviews(spark, lake_root, stub_clients.echo) is None
    b1, b2 = tiny_batches
    assert {r.paso: r.filas for r in jobs.refresh_all(spark, lake_root, b1, stub_clients.echo).collect()}["reviews"] > 0
    assert {r.paso: r.filas for r in jobs.refresh_all(spark, lake_root, b2, stub_clients.down).collect()}["reviews"] == 0


def test_model_calls_use_several_tasks(spark):
    prompts = spark.range(40, numPartitions=1).selectExpr("cast(id as string) as prompt")
    out = enrich.complete_text(prompts, stub_clients.flaky)
    assert out.count() == 40
    assert out.select(F.spark_partition_id()).distinct().count() > 1
