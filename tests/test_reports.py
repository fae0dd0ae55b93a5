"""Golden values on the nine-line fixture and the dirty fixture."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tillpoint.operators import approx, audit, reports

FRESCA = "Alimentación Fresca"


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_gold_store_report(tiny):
    got = sorted(rows(reports.gold_store_report(tiny)))
    assert got == [
        ("TIENDA_01", FRESCA, 5.0, 1),
        ("TIENDA_01", "Bebidas", 55.0, 2),
        ("TIENDA_02", FRESCA, 5.0, 1),
        ("TIENDA_02", "Despensa", 5.0, 1),
        ("TIENDA_03", "Limpieza", 4.01, 1),
    ]


def test_line_revenue_keeps_rows_and_nulls(dirty):
    got = rows(reports.line_revenue(dirty).select("venta_total"))
    assert [r[0] for r in got] == [0.0, -2.0, None, None, 3.0, None]


def test_avg_line_by_category_rounds_half_away(tiny):
    assert rows(reports.avg_line_by_category(tiny)) == [
        ("Bebidas", 27.5), (FRESCA, 3.33), ("Despensa", 2.5), ("Limpieza", 2.01)]


def test_sales_by_hour(tiny, dirty):
    assert rows(reports.sales_by_hour(tiny)) == [(0, 4.01), (9, 60.0), (12, 2.0), (23, 8.0)]
    with pytest.raises(PySparkException):
        reports.sales_by_hour(dirty).collect()
    assert rows(reports.sales_by_hour(dirty, skip_bad=True)) == [(2, None), (10, -2.0)]


def test_category_summary(tiny):
    assert rows(reports.category_summary(tiny)) == [
        ("Bebidas", 55.0, 2, 2.0), (FRESCA, 10.0, 2, 2.33),
        ("Despensa", 5.0, 1, 4.0), ("Limpieza", 4.01, 1, 1.5)]


def test_ticket_basket_by_category(tiny):
    got = sorted(rows(reports.ticket_basket_by_category(tiny)))
    assert got == [("Alimentación Fresca", 2, 5.0, 3.5), ("Bebidas", 2, 27.5, 2.0),
                   ("Despensa", 1, 5.0, 8.0), ("Limpieza", 1, 4.01, 3.0)]


def test_dashboard_kpis_overcount_tickets(tiny):
    gold = reports.gold_store_report(tiny)
    assert rows(reports.dashboard_kpis(gold)) == [(74.01, 6, 3)]
    assert rows(reports.true_ticket_kpis(tiny)) == [(74.01, 4, 3)]
    assert rows(reports.dashboard_kpis_formatted(gold)) == [("74.01 €", "6", "3")]


def test_formatted_kpis_separators(spark):
    gold = spark.createDataFrame(
        [("A", "x", 1234567.891, 43000), ("B", "x", -2.0, 723)],
        "tienda_id string, categoria string, ingresos_totales double, total_tickets long")
    assert rows(reports.dashboard_kpis_formatted(gold)) == [("1,234,565.89 €", "43,723", "2")]


def test_store_views(tiny):
    gold = reports.gold_store_report(tiny)
    assert rows(reports.store_list(gold)) == [("TIENDA_01",), ("TIENDA_02",), ("TIENDA_03",)]
    assert rows(reports.store_ranking(gold)) == [
        ("TIENDA_01", 60.0), ("TIENDA_02", 10.0), ("TIENDA_03", 4.01)]
    assert len(rows(reports.store_detail(gold, "TIENDA_02"))) == 2
    assert rows(reports.store_detail(gold, " TIENDA_02")) == []
    assert rows(reports.store_detail(gold, None)) == []


def test_top_k(tiny):
    assert rows(reports.top_stores(tiny)) == [
        ("TIENDA_01", 60.0, 2), ("TIENDA_02", 10.0, 1), ("TIENDA_03", 4.01, 1)]
    assert rows(reports.top_stores_in_category(tiny, FRESCA)) == [
        ("TIENDA_01", 5.0), ("TIENDA_02", 5.0)]
    assert rows(reports.top_products(tiny)) == [
        ("Leche", FRESCA, 2), ("Vino", "Bebidas", 2), ("Arroz", "Despensa", 1),
        ("Detergente", "Limpieza", 1), ("Lejía", "Limpieza", 1)]


def test_category_filter_is_exact(spark, tiny):
    decomposed = "Alimentación Fresca"
    odd = tiny.withColumn("categoria", F.when(F.col("producto") == "Pan", F.lit(decomposed))
                          .otherwise(F.col("categoria")))
    assert rows(reports.top_stores_in_category(odd, FRESCA)) == [("TIENDA_01", 5.0)]


def test_below_average(tiny):
    gold = reports.gold_store_report(tiny)
    cells = rows(reports.below_average_cells(gold))
    assert cells[0] == ("TIENDA_03", 4.01, -10.79)
    assert sorted(cells) == sorted([
        ("TIENDA_03", 4.01, -10.79), ("TIENDA_01", 5.0, -9.8), ("TIENDA_02", 5.0, -9.8),
        ("TIENDA_02", 5.0, -9.8)])
    assert rows(reports.below_average_stores(gold)) == [
        ("TIENDA_03", 4.01, -20.66), ("TIENDA_02", 10.0, -14.67)]


def test_reconcile_legacy_merges_equal_cells(tiny):
    gold = reports.gold_store_report(tiny)
    got = sorted(rows(audit.reconcile_layers(tiny, gold, "legacy")))
    assert got == [("TIENDA_01", 60.0, 5.0, 55.0), ("TIENDA_01", 60.0, 55.0, 5.0),
                   ("TIENDA_02", 20.0, 5.0, 15.0), ("TIENDA_03", 4.01, 4.01, 0.0)]


def test_reconcile_cell_is_zero_after_refresh(tiny, spark):
    gold = reports.gold_store_report(tiny)
    got = rows(audit.reconcile_layers(tiny, gold, "cell"))
    assert len(got) == 5 and all(r[4] == 0.0 for r in got)
    extra = spark.createDataFrame([(None, None, 1.5, 1)], gold.schema)
    got = rows(audit.reconcile_layers(tiny.limit(0), gold.unionByName(extra), "cell"))
    assert (None, None, None, 1.5, -1.5) in got


def test_dirty_fixture(dirty):
    assert rows(audit.invalid_line_count(dirty)) == [(3,)]
    assert rows(audit.invalid_line_count(dirty, include_nulls=True)) == [(5,)]
    assert sorted(rows(reports.gold_store_report(dirty))) == [
        ("TIENDA_01", "Bebidas", 1.0, 5), ("TIENDA_02", "Despensa", 0.0, 1)]
    assert rows(reports.top_stores(dirty))[0] == ("TIENDA_01", 1.0, 4)
    assert rows(audit.bronze_row_count(dirty)) == [(6,)]


def test_money_is_exact_and_partition_independent(spark):
    lines = spark.createDataFrame(
        [(i, "2024-01-01 00:00:00", "T", "C", "P", 0.1 + (i % 7) * 0.005, 3) for i in range(3000)],
        "ticket_id long, timestamp string, tienda_id string, categoria string, producto string, "
        "precio_unitario double, cantidad long")
    exact = sum(round((0.1 + (i % 7) * 0.005) * 1000) * 3 for i in range(3000)) / 1000
    for n in (1, 7, 13):
        got = rows(reports.gold_store_report(lines.repartition(n)))
        assert got == [("T", "C", exact, 3000)]


def test_approx_counts_are_exact_when_small(tiny, dirty):
    exact = sorted(rows(reports.gold_store_report(tiny)))
    assert sorted(rows(approx.approx_gold_store_report(tiny))) == exact
    assert sorted(rows(approx.approx_gold_store_report(dirty))) == sorted(
        rows(reports.gold_store_report(dirty)))
    assert rows(approx.approx_distinct_tickets(tiny)) == [(4,)]


def test_approx_error_bounds(spark):
    lines = spark.range(0, 200_000).select(
        (F.col("id") % 3).cast("string").alias("tienda_id"), F.lit("C").alias("categoria"),
        (F.col("id") * 7919).alias("ticket_id"), F.lit(1.0).alias("precio_unitario"),
        F.lit(1).cast("long").alias("cantidad"))
    for r in approx.approx_gold_store_report(lines).collect():
        assert abs(r.total_tickets - 66_667) / 66_667 < 0.05
    est = approx.approx_distinct_tickets(lines).first()[0]
    assert abs(est - 200_000) / 200_000 < 0.02


def test_store_refund_rate_weeks(spark):
    lines = spark.createDataFrame(
        [(1, "2024-03-03 23:00:00", "T", "C", "P", 10.0, 1),    # Sunday -> week of 02-26
         (2, "2024-03-04 00:30:00", "T", "C", "P", 10.0, 3),    # Monday -> week of 03-04
         (3, "2024-03-06 12:00:00", "T", "C", "P", 5.0, -1),    # return
         (4, "2024-03-06 12:00:00", "T", "C", "P", -2.5, 2),    # refund
         (5, "2024-02-29 10:00:00", "T", "C", "P", None, 1),
         (6, "bad", "T", "C", "P", 100.0, 1)],
        "ticket_id long, timestamp string, tienda_id string, categoria string, producto string, "
        "precio_unitario double, cantidad long")
    got = sorted(map(tuple, reports.store_refund_rate(lines).collect()))
    assert got == [("T", "2024-02-26", 10.0, 0.0, 0.0), ("T", "2024-03-04", 30.0, 10.0, 0.3333)]


def test_small_and_unreadable_prices(spark):
    lines = spark.createDataFrame(
        [(1, None, "T", "C", "p", 0.0004, 1000, "f"), (2, None, "T", "C", "p", float("nan"), 1, "f"), (3, None, "T", "C", "p", float("inf"), 1, "f")],
        "ticket_id long, timestamp string, tienda_id string, categoria string, producto string, precio_unitario double, cantidad long, archivo string",
    )
    row = reports.gold_store_report(lines).first()
    assert (row.ingresos_totales, row.total_tickets) == (0.4, 3)


def test_dashboard_table_shows_plain_amounts_and_receipts(spark, tmp_path):
    from tillpoint.plans import jobs
    from tillpoint.sources import lake

    gold = spark.createDataFrame([("T1", "C", 25000000.5, 7), ("T2", "D", 100.0, 1)], "tienda_id string, categoria string, ingresos_totales double, total_tickets long")
    lake.write_gold(gold, str(tmp_path))
    shown = {tuple(r) for r in jobs.dashboard_read(spark, str(tmp_path), "T1").as_frame().collect()}
    assert ("detalle", "T1", "C", "25000000.5", 7) in shown
    assert {("ranking", "T1", None, "25000000.5", None), ("ranking", "T2", None, "100", None)} <= shown
