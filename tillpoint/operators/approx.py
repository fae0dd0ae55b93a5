"""Approximate distinct receipt counts for very large raw layers.

Theta sketches are mergeable, so each task folds its lines into one small
sketch per group and only sketches cross the shuffle: there is no exchange
keyed on (group, ticket) as in the exact report. A theta sketch keeps every
hash while the group has fewer distinct values than its nominal size, so
counts are exact up to that size (4,096 for the report, 65,536 for the
global count) and have a relative standard error of about 1/sqrt(size)
beyond it (1.6% and 0.4%).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.money import line_parts, parts_to_euros

REPORT_LG_NOM_ENTRIES = 12
GLOBAL_LG_NOM_ENTRIES = 16


def approx_gold_store_report(sales: DataFrame, lg_nom_entries: int = REPORT_LG_NOM_ENTRIES) -> DataFrame:
    """The store-by-category report with sketched distinct receipt counts.

    Revenue is exact, as in the exact report. A null ticket id counts as one
    value, as there.
    """
    has_null = F.max(F.when(F.col("ticket_id").isNull(), 1).otherwise(0))
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg("ticket_id", lg_nom_entries))
    return sales.groupBy("tienda_id", "categoria").agg(
        parts_to_euros(F.coalesce(F.sum(line_parts()), F.lit(0))).alias("ingresos_totales"),
        (F.coalesce(estimate, F.lit(0)) + has_null).cast("long").alias("total_tickets"),
    )


def approx_distinct_tickets(sales: DataFrame, lg_nom_entries: int = GLOBAL_LG_NOM_ENTRIES) -> DataFrame:
    """Approximate number of distinct non-null receipt ids in the whole layer."""
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg("ticket_id", lg_nom_entries))
    return sales.agg(F.coalesce(estimate, F.lit(0)).cast("long").alias("tickets_aprox"))
