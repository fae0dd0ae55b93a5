"""Refunds that no earlier sale explains."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.labels import is_blank
from tillpoint.functions.times import is_valid_time
from tillpoint.sources.fs import broadcast_if_small, checkpointed

# Refunded goods (store, product and price) that are broadcast to the sales up to this many.
MAX_BROADCAST_GOODS = 1_000_000


def unmatched_refunds(uploads: DataFrame) -> DataFrame:
    """Refunds and returns of goods that the store had not sold at that price before.

    Takes the rows of ``cleaning.distinct_uploads``. A sale has a positive price
    and quantity; in a refund one of them is negative. Refunds use up, in time
    order, the units sold at the same store, product and price until then.

    With R and S the units refunded and sold so far, the units that no sale
    covers add up to the largest R - S met so far. A running maximum therefore
    gives the result in one ordered pass, without matching refunds to sales.
    Refunds are few, so sales are only ordered where there are any for them.
    """
    price, units = F.col("precio_unitario"), F.col("cantidad")
    is_sale, is_refund = (price > 0) & (units > 0), ((price > 0) & (units < 0)) | ((price < 0) & (units > 0))
    key = ["tienda_id", "producto", "precio"]
    usable = uploads.where(is_valid_time() & ~is_blank("tienda_id") & ~is_blank("producto"))
    usable = usable.withColumn("precio", F.abs(price))
    refunds = checkpointed(
        usable.where(is_refund)
        .groupBy(*key, "timestamp")
        .agg(F.sum(F.abs(units)).alias("unidades_devueltas"), F.sort_array(F.collect_set("ticket_id")).alias("tickets"))
    )
    refunded = broadcast_if_small(checkpointed(refunds.select(*key).distinct()), MAX_BROADCAST_GOODS)
    sales = usable.where(is_sale).join(refunded, key, "left_semi").groupBy(*key, "timestamp").agg(F.sum(units).alias("sold"))
    none = F.lit(0).cast("long")
    moves = (
        refunds.select(*key, "timestamp", "unidades_devueltas", none.alias("sold"), "tickets")
        .union(sales.select(*key, "timestamp", none, "sold", F.lit(None).cast("array<bigint>")))
        .groupBy(*key, "timestamp")
        .agg(F.sum("unidades_devueltas").alias("unidades_devueltas"), F.sum("sold").alias("sold"), F.first("tickets", ignorenulls=True).alias("tickets"))
    )
    order = Window.partitionBy(*key).orderBy("timestamp")
    ahead = moves.withColumn("ahead", F.sum(F.col("unidades_devueltas") - F.col("sold")).over(order))
    open_units = ahead.withColumn("open", F.greatest(F.max("ahead").over(order), F.lit(0)))
    uncovered = F.col("open") - F.lag("open", 1, 0).over(order)
    found = open_units.withColumn("unidades_sin_venta", uncovered).where("unidades_sin_venta > 0")
    return found.select(*key, "timestamp", "unidades_devueltas", "unidades_sin_venta", "tickets")
