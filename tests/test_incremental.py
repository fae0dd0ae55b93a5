"""Incremental report maintenance: batch merges and a restarted stream."""

import pytest
from pyspark.sql import functions as F

from tillpoint.operators.reports import gold_store_report, sales_by_hour
from tillpoint.plans import jobs
from tillpoint.schemas import SALES
from tillpoint.sources import lake, synth


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def sample_lines(spark, tiny):
    catalog = spark.createDataFrame(
        [("Leche", "Fresca"), ("Pan", "Fresca"), ("Vino", "Bebidas"), ("Sal", "Despensa")],
        "producto string, categoria string")
    gen = synth.generate_sales(spark, catalog, 300, seed=7, n_stores=4, id_low=1, id_high=200)
    odd = tiny.drop("archivo").unionByName(
        spark.createDataFrame([(None, None, None, None, None, None, None)], SALES))
    return gen.unionByName(odd)


def write_batches(spark, lines, root, parts):
    keyed = lines.withColumn("_b", F.pmod(F.xxhash64(*lines.columns), F.lit(parts)))
    for b in range(parts):
        lake.append_bronze(keyed.where(F.col("_b") == b).drop("_b"), root)


def listing_of(spark, root):
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(f"{root}/bronze")
             .select("path", "modificationTime", "length"))
    prefix = files.first().path.split("/bronze/")[0]
    return files.select(
        F.regexp_replace("path", "^.*?/(bronze/)", "$1").alias("clave"),
        F.col("length").alias("tamano_bytes"), F.col("modificationTime").alias("modificado")
    ), prefix


def test_merge_in_thirds_equals_full_report(spark, tiny, tmp_path):
    root, state = str(tmp_path / "lake"), str(tmp_path / "state")
    lines = sample_lines(spark, tiny)
    write_batches(spark, lines, root, 6)
    listing, _ = listing_of(spark, root)
    n = listing.count()
    per_run = -(-n // 3)
    for _ in range(3):
        jobs.incremental_gold_merge(spark, root, listing, state, max_files=per_run)
    full = rows(gold_store_report(lines))
    assert rows(lake.scan_gold(spark, root)) == full
    again = jobs.incremental_gold_merge(spark, root, listing, state, max_files=per_run)
    assert rows(again) == full


def test_merge_counts_a_receipt_once_across_files(spark, tiny_batches, tmp_path):
    root, state = str(tmp_path / "lake"), str(tmp_path / "state")
    b1, b2 = tiny_batches
    lake.append_bronze(b1, root)
    listing, _ = listing_of(spark, root)
    jobs.incremental_gold_merge(spark, root, listing, state)
    lake.append_bronze(b1, root)
    lake.append_bronze(b2, root)
    listing, _ = listing_of(spark, root)
    got = rows(jobs.incremental_gold_merge(spark, root, listing, state))
    assert got == rows(gold_store_report(b1.unionByName(b1).unionByName(b2)))


def test_rows_on_date(spark, tiny, dirty):
    from tillpoint.operators import audit

    assert [tuple(r) for r in audit.bronze_rows_on_date(tiny).collect()] == [(4,)]
    assert [tuple(r) for r in audit.bronze_rows_on_date(tiny, "2024-03-01").collect()] == [(5,)]
    assert [tuple(r) for r in audit.bronze_rows_on_date(tiny, "1999-01-01").collect()] == [(0,)]
    assert [tuple(r) for r in audit.bronze_rows_on_date(dirty.where("ticket_id is null")).collect()] == [(0,)]


def test_merge_reads_keys_with_glob_characters(spark, tiny_batches, tmp_path):
    import os

    root, state = str(tmp_path / "lake"), str(tmp_path / "state")
    b1, b2 = tiny_batches
    os.makedirs(f"{root}/bronze/nodo[1]", exist_ok=True)
    b1.toPandas().astype({"ticket_id": "Int64", "cantidad": "Int64"}).to_parquet(
        f"{root}/bronze/nodo[1]/lote*.parquet", index=False)
    lake.append_bronze(b2, root)
    listing, _ = listing_of(spark, root)
    got = rows(jobs.incremental_gold_merge(spark, root, listing, state))
    assert got == rows(gold_store_report(b1.unionByName(b2)))


def test_merge_stopped_before_publishing_is_published_by_the_next_call(spark, tiny_batches, tmp_path, monkeypatch):
    root, state = str(tmp_path / "lake"), str(tmp_path / "state")
    for batch in tiny_batches:
        lake.append_bronze(batch, root)
    listing, _ = listing_of(spark, root)
    jobs.incremental_gold_merge(spark, root, listing, state, max_files=1)

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(jobs, "write_gold", stopped)
        try:
            jobs.incremental_gold_merge(spark, root, listing, state)
        except KeyboardInterrupt:
            pass
    merged = jobs.incremental_gold_merge(spark, root, listing, state)
    assert rows(merged) == rows(gold_store_report(lake.scan_bronze(spark, root)))
