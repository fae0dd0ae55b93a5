"""Properties over the shared tables: conservation, bounds and grain relations."""

import pytest
from pyspark.sql import functions as F

from tillpoint.functions.money import PARTS_PER_EURO, line_parts
from tillpoint.operators import approx, audit, reports
from tillpoint.plans import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_report_conserves_revenue_and_lines(spark, folder):
    sales = tables.read_table(spark, folder, "ventas")
    gold = reports.gold_store_report(sales)
    total = sales.agg(F.coalesce(F.sum(line_parts()), F.lit(0))).first()[0] / PARTS_PER_EURO
    assert gold.agg(F.sum("ingresos_totales")).first()[0] == pytest.approx(total, rel=1e-12)
    kpis = reports.true_ticket_kpis(sales).first()
    assert kpis.tickets_procesados <= gold.agg(F.sum("total_tickets")).first()[0]
    n_clean = audit.invalid_line_count(sales).first()[0]
    assert n_clean <= audit.invalid_line_count(sales, include_nulls=True).first()[0]


def test_cell_reconciliation_is_zero_against_fresh_report(spark, folder):
    sales = tables.read_table(spark, folder, "ventas")
    diffs = audit.reconcile_layers(sales, reports.gold_store_report(sales), "cell")
    assert diffs.where(F.col("diferencia") != 0).count() == 0


def test_quarantine_partitions_the_input(spark, folder):
    sales = tables.read_table(spark, folder, "ventas")
    flagged = audit.quarantine_invalid_lines(sales)
    assert flagged.count() == sales.count()
    usable = flagged.where(F.col("motivo").isNull()).drop("motivo")
    held = flagged.where(F.col("motivo").isNotNull()).drop("motivo")
    assert usable.unionByName(held).exceptAll(sales).count() == 0


def test_approx_report_within_bounds(spark, folder):
    sales = tables.read_table(spark, folder, "ventas")
    exact = reports.gold_store_report(sales).withColumnRenamed("total_tickets", "e")
    est = approx.approx_gold_store_report(sales).withColumnRenamed("total_tickets", "a")
    j = exact.join(est, [exact.tienda_id.eqNullSafe(est.tienda_id),
                         exact.categoria.eqNullSafe(est.categoria)])
    rows = j.select("e", "a").collect()
    assert len(rows) == exact.count()
    assert all(r.a == r.e for r in rows if r.e <= 100)
    assert all(abs(r.a - r.e) <= 0.10 * r.e for r in rows)
    within5 = sum(abs(r.a - r.e) <= 0.05 * r.e for r in rows)
    assert within5 >= 0.95 * len(rows)


def test_skewed_store_gives_same_report(spark):
    lines = spark.range(0, 30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("TIENDA_07"))
        .otherwise(F.format_string("TIENDA_%02d", F.col("id") % 50)).alias("tienda_id"),
        F.lit("C").alias("categoria"),
        (F.col("id") % 9000).alias("ticket_id"),
        F.lit(1.25).alias("precio_unitario"),
        F.lit(2).cast("long").alias("cantidad"),
    )
    a = sorted(map(tuple, reports.gold_store_report(lines).collect()))
    b = sorted(map(tuple, reports.gold_store_report(lines.repartition(17, "tienda_id")).collect()))
    assert a == b
    hot = [r for r in a if r[0] == "TIENDA_07"][0]
    assert hot[2] == 10_000 * 2.5 + sum(2.5 for i in range(30_000) if i % 3 != 0 and i % 50 == 7)
