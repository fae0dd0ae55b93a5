"""Lake reads and writes on layouts built in fresh folders."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tillpoint.operators.reports import gold_store_report
from tillpoint.plans import jobs
from tillpoint.schemas import GOLD, SALES, SALES_COLUMNS
from tillpoint.sources import lake


def write_file(df, path):
    df.coalesce(1).write.parquet(path)


def test_scan_reads_nested_parquet_only(spark, tiny_batches, lake_root, tmp_path):
    b1, b2 = tiny_batches
    write_file(b1, f"{lake_root}/bronze/top.parquet")
    write_file(b2, f"{lake_root}/bronze/nodo_1/deep/nested.parquet")
    (tmp_path / "lake" / "bronze" / "LEEME.txt").write_text("not a batch")
    (tmp_path / "lake" / "bronze" / "x.parquet.tmp").write_text("partial upload")
    (tmp_path / "lake" / "bronze" / "X.PARQUET").write_text("wrong case")
    got = lake.scan_bronze(spark, lake_root)
    assert got.columns == SALES_COLUMNS + ["archivo"]
    assert got.count() == 9
    keys = {r.archivo.split("/part-")[0] for r in got.select("archivo").distinct().collect()}
    assert keys == {"bronze/top.parquet", "bronze/nodo_1/deep/nested.parquet"}


def test_scan_glob_top_level_files(spark, tiny_batches, lake_root):
    b1, b2 = tiny_batches
    os.makedirs(f"{lake_root}/bronze/sub", exist_ok=True)
    b1.toPandas().astype({"ticket_id": "Int64", "cantidad": "Int64"}).to_parquet(
        f"{lake_root}/bronze/ventas_super_20240301_100000.parquet", index=False)
    b2.toPandas().astype({"ticket_id": "Int64", "cantidad": "Int64"}).to_parquet(
        f"{lake_root}/bronze/sub/ventas_super_20240302_100000.parquet", index=False)
    top = lake.scan_glob(spark, lake_root)
    assert top.count() == 5
    assert {r.archivo for r in top.collect()} == {"bronze/ventas_super_20240301_100000.parquet"}
    assert lake.scan_glob(spark, lake_root, "bronze/none_*.parquet").count() == 0


def test_missing_and_empty_raw_layer(spark, lake_root, tmp_path):
    with pytest.raises(AnalysisException):
        lake.scan_bronze(spark, lake_root).collect()
    (tmp_path / "lake" / "bronze").mkdir(parents=True)
    assert lake.scan_bronze(spark, lake_root).count() == 0


def test_gold_publish_and_failed_write_keeps_old(spark, tiny, lake_root):
    assert lake.scan_gold(spark, lake_root) is None
    first = lake.write_gold(gold_store_report(tiny), lake_root)
    assert first.count() == 5
    failing = gold_store_report(tiny).withColumn(
        "total_tickets", F.raise_error(F.lit("boom")).cast("long"))
    with pytest.raises(Exception):
        lake.write_gold(failing, lake_root)
    kept = lake.scan_gold(spark, lake_root)
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, first.collect()))
    other = spark.createDataFrame([("T9", "C", 1.5, 2)], GOLD)
    assert [tuple(r) for r in lake.write_gold(other, lake_root).collect()] == [("T9", "C", 1.5, 2)]


def test_append_bronze_validates_and_never_collides(spark, tiny_batches, lake_root):
    b1, b2 = tiny_batches
    assert lake.append_bronze(b1, lake_root) == 5
    assert lake.append_bronze(b1, lake_root) == 5
    assert lake.append_bronze(b2.select(*reversed(SALES_COLUMNS)), lake_root) == 4
    with pytest.raises(lake.SchemaMismatchError):
        lake.append_bronze(b1.drop("cantidad"), lake_root)
    with pytest.raises(lake.SchemaMismatchError):
        lake.append_bronze(b1.withColumn("cantidad", F.col("cantidad").cast("int")), lake_root)
    got = lake.scan_bronze(spark, lake_root)
    assert got.count() == 14
    assert got.select(F.regexp_extract("archivo", "^(bronze/[^/]+)/", 1)).distinct().count() == 3
    assert got.where(~F.col("archivo").rlike(r"/ventas_super_[0-9]{8}_[0-9]{6}\.parquet$")).isEmpty()


def test_union_batches(spark, tiny_batches):
    b1, b2 = tiny_batches
    out = lake.union_batches(b1, b2.select(*reversed(SALES_COLUMNS)), b1)
    assert out.count() == 14 and out.columns == SALES_COLUMNS
    with pytest.raises(lake.SchemaMismatchError):
        lake.union_batches(b1, b2.withColumn("extra", F.lit(1)))
    with pytest.raises(lake.SchemaMismatchError):
        lake.union_batches(b1, b2.withColumn("ticket_id", F.col("ticket_id").cast("string")))


def test_refresh_gold_two_batches_equal_one(spark, tiny, tiny_batches, lake_root, tmp_path):
    b1, b2 = tiny_batches
    assert jobs.refresh_gold(spark, lake_root) is None
    lake.append_bronze(b1, lake_root)
    lake.append_bronze(b2, lake_root)
    once = sorted(map(tuple, jobs.refresh_gold(spark, lake_root).collect()))
    twice = sorted(map(tuple, jobs.refresh_gold(spark, lake_root).collect()))
    assert once == twice == sorted(map(tuple, gold_store_report(tiny).collect()))
    other = str(tmp_path / "other")
    lake.append_bronze(b1.unionByName(b2), other)
    assert sorted(map(tuple, jobs.refresh_gold(spark, other).collect())) == once


def test_refresh_gold_refuses_drifted_file(spark, tiny_batches, lake_root):
    b1, _ = tiny_batches
    lake.append_bronze(b1, lake_root)
    b1.withColumn("extra", F.lit(1)).write.parquet(f"{lake_root}/bronze/foreign")
    with pytest.raises(lake.SchemaMismatchError):
        jobs.refresh_gold(spark, lake_root)
    assert lake.scan_gold(spark, lake_root) is None


def test_refresh_gold_without_files_keeps_report(spark, tiny, lake_root, tmp_path):
    lake.write_gold(gold_store_report(tiny), lake_root)
    (tmp_path / "lake" / "bronze").mkdir()
    assert jobs.refresh_gold(spark, lake_root).count() == 5


def test_write_reviews_keeps_old_when_empty(spark, lake_root):
    from tillpoint.schemas import REVIEWS

    old = spark.createDataFrame([("2024-01-01 00:00:00", "Vino", "Bebidas", "rico", "AI_Generated")], REVIEWS)
    assert lake.write_reviews(old, lake_root).count() == 1
    kept = lake.write_reviews(old.limit(0), lake_root)
    assert [tuple(r) for r in kept.collect()] == [tuple(old.first())]
    new = old.unionByName(old).withColumn("review_cliente", F.lit("muy bueno"))
    assert lake.write_reviews(new, lake_root).count() == 2


def test_register_views(spark, tiny, tiny_batches, lake_root):
    b1, b2 = tiny_batches
    lake.append_bronze(b1, lake_root)
    counts = {r.vista: r.filas for r in lake.register_views(spark, lake_root).collect()}
    assert counts == {"v_bronze_ventas": 5, "ventas_raw": 5, "v_gold_reporte": 0}
    lake.append_bronze(b2, lake_root)
    jobs.refresh_gold(spark, lake_root)
    counts = {r.vista: r.filas for r in lake.register_views(spark, lake_root).collect()}
    assert counts == {"v_bronze_ventas": 9, "ventas_raw": 9, "v_gold_reporte": 5}
    assert spark.sql("SELECT count(DISTINCT ticket_id) FROM ventas_raw").first()[0] == 4


def test_refresh_all_steps(spark, tiny_batches, lake_root):
    b1, b2 = tiny_batches
    lake.append_bronze(b1, lake_root)
    steps = [tuple(r) for r in jobs.refresh_all(spark, lake_root, b2).collect()]
    assert steps == [("ingest", 4), ("reviews", 0), ("gold", 5)]
    with pytest.raises(lake.SchemaMismatchError):
        jobs.refresh_all(spark, lake_root, b2.drop("producto"))


def test_schema_is_applied_to_raw_files(spark, lake_root):
    df = spark.createDataFrame([(1, "2024-03-01 10:00:00")], "ticket_id long, timestamp string")
    df.write.parquet(f"{lake_root}/bronze/partial")
    got = lake.scan_bronze(spark, lake_root)
    assert got.schema.fieldNames() == SALES.fieldNames() + ["archivo"]
    assert got.first().cantidad is None


def test_refresh_re_registers_views(spark, tiny_batches, lake_root):
    b1, b2 = tiny_batches
    lake.append_bronze(b1, lake_root)
    lake.register_views(spark, lake_root)
    lake.append_bronze(b2, lake_root)
    jobs.refresh_gold(spark, lake_root)
    assert spark.sql("SELECT count(*) FROM v_bronze_ventas").first()[0] == 9
    assert spark.sql("SELECT count(*) FROM v_gold_reporte").first()[0] == 5


def test_keys_with_spaces_and_signs_are_exact(spark, tiny_batches, tmp_path):
    b1, _ = tiny_batches
    root = str(tmp_path / "my lake+1")
    os.makedirs(f"{root}/bronze/nodo a", exist_ok=True)
    b1.toPandas().astype({"ticket_id": "Int64", "cantidad": "Int64"}).to_parquet(
        f"{root}/bronze/nodo a/ventas 50%+x.parquet", index=False)
    keys = {r.archivo for r in lake.scan_bronze(spark, root).select("archivo").distinct().collect()}
    assert keys == {"bronze/nodo a/ventas 50%+x.parquet"}


def test_refresh_over_odd_key_names(spark, tiny_batches, tmp_path):
    b1, b2 = tiny_batches
    root = str(tmp_path / "lake 2+b%20c")
    lake.append_bronze(b1, root)
    lake.append_bronze(b2, root)
    assert jobs.refresh_gold(spark, root).count() == 5


def test_write_quarantine_split_and_replace(spark, tiny, dirty, lake_root):
    from tillpoint.operators.audit import quarantine_invalid_lines

    clean, held = jobs.write_quarantine(quarantine_invalid_lines(tiny), lake_root)
    assert clean.count() == 9 and held.count() == 0
    assert "motivo" not in clean.columns and "motivo" in held.columns
    clean, held = jobs.write_quarantine(quarantine_invalid_lines(dirty), lake_root)
    assert clean.count() == 0
    assert sorted(r.motivo for r in held.collect()) == [
        "cantidad_invalida", "cantidad_invalida", "precio_invalido", "precio_invalido",
        "precio_invalido", "ticket_nulo"]


def test_root_with_glob_characters(spark, tiny, tiny_batches, tmp_path):
    from tillpoint.operators.audit import quarantine_invalid_lines
    from tillpoint.schemas import REVIEWS

    b1, b2 = tiny_batches
    root = str(tmp_path / "lago[2024]")
    lake.append_bronze(b1, root)
    lake.append_bronze(b2, root)
    assert lake.scan_bronze(spark, root).count() == 9
    assert jobs.refresh_gold(spark, root).count() == 5
    assert {r.vista: r.filas for r in lake.register_views(spark, root).collect()}["v_gold_reporte"] == 5
    review = spark.createDataFrame([("2024-01-01 00:00:00", "Vino", "Bebidas", "rico", "AI_Generated")], REVIEWS)
    assert lake.write_reviews(review, root).count() == 1
    clean, held = jobs.write_quarantine(quarantine_invalid_lines(tiny), root)
    assert clean.count() == 9 and held.count() == 0


def test_a_stop_at_any_step_leaves_a_report(spark, tiny, lake_root, monkeypatch):
    old = spark.createDataFrame([("T9", "C", 1.5, 2)], GOLD)
    lake.write_gold(old, lake_root)

    def stopped(*_):
        raise KeyboardInterrupt

    for step in ("write_snapshot", "switch_to"):
        with monkeypatch.context() as m:
            m.setattr(lake, step, stopped)
            with pytest.raises(KeyboardInterrupt):
                lake.write_gold(gold_store_report(tiny), lake_root)
        assert [tuple(r) for r in lake.scan_gold(spark, lake_root).collect()] == [("T9", "C", 1.5, 2)]
    lake.write_gold(gold_store_report(tiny), lake_root)
    assert lake.scan_gold(spark, lake_root).count() == 5


def test_view_over_a_replaced_report_keeps_working(spark, tiny, tiny_batches, lake_root):
    lake.append_bronze(tiny_batches[0], lake_root)
    lake.write_gold(spark.createDataFrame([("T9", "C", 1.5, 2)], GOLD), lake_root)
    lake.register_views(spark, lake_root)
    lake.write_gold(gold_store_report(tiny), lake_root)
    assert spark.sql("SELECT * FROM v_gold_reporte").count() == 1
    lake.register_views(spark, lake_root)
    assert spark.sql("SELECT * FROM v_gold_reporte").count() == 5


def test_quarantine_switches_both_tables_together(spark, tiny, dirty, lake_root, monkeypatch):
    from tillpoint.operators.audit import quarantine_invalid_lines

    assert jobs.read_quarantine(spark, lake_root) is None
    jobs.write_quarantine(quarantine_invalid_lines(tiny), lake_root)

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(jobs, "switch_to", stopped)
        with pytest.raises(KeyboardInterrupt):
            jobs.write_quarantine(quarantine_invalid_lines(dirty), lake_root)
    assert [df.count() for df in jobs.read_quarantine(spark, lake_root)] == [9, 0]
    jobs.write_quarantine(quarantine_invalid_lines(dirty), lake_root)
    assert [df.count() for df in jobs.read_quarantine(spark, lake_root)] == [0, 6]


def test_all_tasks_compute_an_appended_batch(spark, tmp_path):
    def numbered(batches):
        from pyspark import TaskContext

        for ids in batches:
            yield ids.assign(id=TaskContext.get().partitionId())

    parts = spark.range(0, 8, numPartitions=4).mapInPandas(numbered, "id long")
    batch = parts.selectExpr(
        "id ticket_id", "'2024-03-01 10:00:00' timestamp", "'TIENDA_01' tienda_id", "'Bebidas' categoria",
        "'Vino' producto", "1.0D precio_unitario", "1L cantidad")
    root = str(tmp_path / "lake")
    assert lake.append_bronze(batch, root) == 8
    found = lake.scan_bronze(spark, root)
    assert len(found.inputFiles()) == 1
    assert {r.ticket_id for r in found.collect()} == {0, 1, 2, 3}
