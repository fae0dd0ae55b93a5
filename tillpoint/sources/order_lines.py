"""Receipt lines derived from order tables (lineitem, orders, part).

Lets every sales job run on the shared order tables at any scale factor:
an order is a receipt, its customer picks the store, the part gives the
category, product and unit price.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.schemas import TIME_FORMAT


def sales_from_order_lines(lineitem: DataFrame, orders: DataFrame, part: DataFrame) -> DataFrame:
    """One receipt line per joined lineitem row, duplicates kept.

    ticket_id = l_orderkey + 10,000,000; the sale time is o_orderdate plus
    (l_orderkey × 37 mod 1440) minutes of wall-clock time; the store is
    TIENDA_NN with NN = o_custkey mod 50 + 1 (null without a customer).
    """
    li = lineitem.select("l_orderkey", "l_partkey", "l_quantity")
    od = orders.select("o_orderkey", "o_custkey", "o_orderdate")
    pt = part.select("p_partkey", "p_type", "p_name", "p_retailprice")
    joined = li.join(od, li["l_orderkey"] == od["o_orderkey"]).join(
        pt, li["l_partkey"] == pt["p_partkey"]
    )
    minutes = (F.col("l_orderkey") * 37 % 1440).cast("int")
    sold_at = F.col("o_orderdate").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), minutes, F.lit(0)
    )
    return joined.select(
        (F.col("l_orderkey") + 10_000_000).alias("ticket_id"),
        F.date_format(sold_at, TIME_FORMAT).alias("timestamp"),
        F.when(
            F.col("o_custkey").isNotNull(),
            F.format_string("TIENDA_%02d", F.col("o_custkey") % 50 + 1),
        ).alias("tienda_id"),
        F.col("p_type").alias("categoria"),
        F.col("p_name").alias("producto"),
        F.col("p_retailprice").cast("double").alias("precio_unitario"),
        F.col("l_quantity").cast("long").alias("cantidad"),
    )


SALES_FROM_ORDER_LINES_SQL = """
SELECT l_orderkey + 10000000 AS ticket_id,
       strftime(CAST(o_orderdate AS TIMESTAMP) + to_minutes(CAST(l_orderkey * 37 % 1440 AS BIGINT)),
                '%Y-%m-%d %H:%M:%S') AS timestamp,
       printf('TIENDA_%02d', o_custkey % 50 + 1) AS tienda_id,
       p_type AS categoria, p_name AS producto,
       CAST(p_retailprice AS DOUBLE) AS precio_unitario,
       CAST(l_quantity AS BIGINT) AS cantidad
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
"""
