"""Reports and audits run straight over a folder of Parquet tables.

A folder holds one ``<name>.parquet`` per table: ``ventas`` (raw receipt
lines with their batch key ``archivo``), ``informe_tiendas`` (a stored gold
report), ``catalogo``, ``ficheros_bronze`` (the raw layer's object listing),
``respuestas_ia`` (the log of model calls) and, for order-derived sales,
``lineitem``, ``orders`` and ``part``. Each function takes a session and the
folder and returns the lazy result of one operator, so a scheduler or a
notebook can run any report by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpoint.operators import approx, assortment, audit, cleaning, enrich, refunds, reports, trends
from tillpoint.sources import listing, order_lines, synth


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ventas")


def _gold(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "informe_tiendas")


# Raw-line reports -----------------------------------------------------------


def gold_store_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.gold_store_report(_sales(spark, folder))


def line_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.line_revenue(_sales(spark, folder))


def top_stores(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_stores(_sales(spark, folder), k=10)


def top_stores_in_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_stores_in_category(_sales(spark, folder), reports.DEFAULT_CATEGORY, k=10)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products(_sales(spark, folder), k=5)


def avg_line_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_line_by_category(_sales(spark, folder))


def sales_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly revenue, leaving out malformed times (a strict run would fail on them)."""
    return reports.sales_by_hour(_sales(spark, folder), skip_bad=True)


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_summary(_sales(spark, folder))


def ticket_basket_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ticket_basket_by_category(_sales(spark, folder))


def daily_store_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_store_category_sales(_sales(spark, folder))


def store_hourly_baskets(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_hourly_baskets(_sales(spark, folder))


def store_refund_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_refund_rate(_sales(spark, folder))


def true_ticket_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.true_ticket_kpis(_sales(spark, folder))


def approx_gold_store_report(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_gold_store_report(_sales(spark, folder))


def approx_distinct_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_tickets(_sales(spark, folder))


# Gold-report reports ----------------------------------------------------------


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dashboard_kpis(_gold(spark, folder))


def dashboard_kpis_formatted(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dashboard_kpis_formatted(_gold(spark, folder))


def store_list(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_list(_gold(spark, folder))


def store_detail(spark: SparkSession, folder: str, store: str = "TIENDA_07") -> DataFrame:
    return reports.store_detail(_gold(spark, folder), store)


def store_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_ranking(_gold(spark, folder))


def category_mix_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_mix_by_store(_gold(spark, folder))


def below_average_cells(spark: SparkSession, folder: str) -> DataFrame:
    return reports.below_average_cells(_gold(spark, folder))


def below_average_stores(spark: SparkSession, folder: str) -> DataFrame:
    return reports.below_average_stores(_gold(spark, folder))


# Audits -------------------------------------------------------------------------


def bronze_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return audit.bronze_row_count(_sales(spark, folder))


def invalid_line_count(spark: SparkSession, folder: str) -> DataFrame:
    return audit.invalid_line_count(_sales(spark, folder))


def invalid_line_count_with_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return audit.invalid_line_count(_sales(spark, folder), include_nulls=True)


def bronze_rows_on_date(spark: SparkSession, folder: str) -> DataFrame:
    return audit.bronze_rows_on_date(_sales(spark, folder))


def batch_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return audit.batch_quality_report(_sales(spark, folder))


def malformed_timestamp_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audit.malformed_timestamp_lines(_sales(spark, folder))


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    return audit.quarantine_report(_sales(spark, folder))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return audit.price_outliers(_sales(spark, folder))


def ticket_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return audit.ticket_id_collisions(_sales(spark, folder))


def repeated_line_groups(spark: SparkSession, folder: str) -> DataFrame:
    return audit.repeated_line_groups(_sales(spark, folder))


def unknown_products(spark: SparkSession, folder: str) -> DataFrame:
    return audit.unknown_products(_sales(spark, folder), read_table(spark, folder, "catalogo"))


def late_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return audit.late_receipts(_sales(spark, folder))


def late_share_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return audit.late_share_by_store(_sales(spark, folder))


def reuploaded_batches(spark: SparkSession, folder: str) -> DataFrame:
    return audit.reuploaded_batches(
        _sales(spark, folder), read_table(spark, folder, "ficheros_bronze")
    )


def reconcile_layers_legacy(spark: SparkSession, folder: str) -> DataFrame:
    return audit.reconcile_layers(_sales(spark, folder), _gold(spark, folder), grain="legacy")


def reconcile_layers_cell(spark: SparkSession, folder: str) -> DataFrame:
    return audit.reconcile_layers(_sales(spark, folder), _gold(spark, folder), grain="cell")


def clean_gold_store_report(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned report, computed lazily (see ``plans.jobs.refresh_clean_gold`` to publish it)."""
    return cleaning.clean_gold_store_report(
        _sales(spark, folder),
        read_table(spark, folder, "catalogo"),
        read_table(spark, folder, "ficheros_bronze"),
    )


# Listings, derived sources, reviews ----------------------------------------------


def bronze_files_to_read(spark: SparkSession, folder: str) -> DataFrame:
    return listing.bronze_files_to_read(read_table(spark, folder, "ficheros_bronze"))


def glob_files_to_read(spark: SparkSession, folder: str) -> DataFrame:
    return listing.glob_files_to_read(read_table(spark, folder, "ficheros_bronze"))


def sales_from_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return order_lines.sales_from_order_lines(
        read_table(spark, folder, "lineitem"),
        read_table(spark, folder, "orders"),
        read_table(spark, folder, "part"),
    )


def generate_sales(spark: SparkSession, folder: str) -> DataFrame:
    """One default-size generated batch (1,000 receipts) over the folder's catalogue."""
    return synth.generate_sales(
        spark, read_table(spark, folder, "catalogo"), 1000, seed=42, as_of="2026-12-01 00:00:00"
    )


def review_prompts(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.review_prompts(reports.top_products(_sales(spark, folder), k=5))


def review_records(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.review_records(
        read_table(spark, folder, "respuestas_ia"), as_of="2026-12-01 00:00:00"
    )


def reviews_with_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Review rows made from the logged model replies, with their products' line counts."""
    reviews = enrich.review_records(
        read_table(spark, folder, "respuestas_ia"), as_of="2026-12-01 00:00:00"
    )
    return enrich.reviews_with_sales(reviews, _sales(spark, folder))


def quarantine_invalid_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line tagged with its quarantine reason (see ``plans.jobs.write_quarantine``)."""
    return audit.quarantine_invalid_lines(_sales(spark, folder))


# Reports over clean lines ---------------------------------------------------


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_lines(_sales(spark, folder), read_table(spark, folder, "catalogo"))


def store_abc_products(spark: SparkSession, folder: str) -> DataFrame:
    return assortment.store_abc_products(_clean(spark, folder))


def market_basket_rules(spark: SparkSession, folder: str) -> DataFrame:
    return assortment.market_basket_rules(_clean(spark, folder))


def shelf_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return assortment.shelf_gaps(_clean(spark, folder))


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return trends.revenue_bridge(_clean(spark, folder))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return trends.demand_forecast(_clean(spark, folder))


def gold_report_history(spark: SparkSession, folder: str) -> DataFrame:
    return trends.gold_report_history(_sales(spark, folder))


def unmatched_refunds(spark: SparkSession, folder: str) -> DataFrame:
    return refunds.unmatched_refunds(
        cleaning.distinct_uploads(_sales(spark, folder), read_table(spark, folder, "catalogo"))
    )
