"""What each store's products do for it: their part in revenue, what is bought
together with them, and when they went missing from the shelf.

All operators take clean lines (see ``cleaning.clean_lines``). Lines are reduced
to one row per store and product, receipt, or day before anything is ordered, so
no task ever sorts a store's raw lines.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.money import PARTS_PER_EURO, line_parts, parts_to_euros
from tillpoint.functions.times import sale_date
from tillpoint.operators.cleaning import CLEAN_LINES_SQL
from tillpoint.sources.fs import checkpointed


def store_abc_products(lines: DataFrame, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Every store's products by revenue, with their class.

    A product is 'A' when the ones placed before it make less than
    ``a_percent`` of the store's revenue, else 'B' below ``b_percent``, else 'C'.
    Both limits are compared in whole numbers. Equal revenues are placed by name.
    """
    store = Window.partitionBy("tienda_id")
    order = store.orderBy(F.desc("parts"), "producto")
    sold = lines.groupBy("tienda_id", "producto").agg(F.sum(line_parts()).alias("parts"))
    placed = sold.select(
        "*",
        F.row_number().over(order).cast("long").alias("puesto"),
        F.sum("parts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("so_far"),
        F.sum("parts").over(store).alias("total"),
    )
    before = (F.col("so_far") - F.col("parts")) * 100
    return placed.select(
        "tienda_id",
        "producto",
        parts_to_euros("parts").alias("ingresos"),
        "puesto",
        (F.col("so_far").cast("double") / F.col("total").cast("double")).alias("cuota_acumulada"),
        F.when((F.col("puesto") == 1) | (before < F.col("total") * a_percent), "A")
        .when(before < F.col("total") * b_percent, "B")
        .otherwise("C")
        .alias("clase"),
    )


STORE_ABC_PRODUCTS_SQL = CLEAN_LINES_SQL + """
, sold AS (SELECT tienda_id, producto, sum(m) AS m FROM lines GROUP BY ALL)
, placed AS (
  SELECT *, sum(m) OVER (PARTITION BY tienda_id) AS total,
         coalesce(sum(m) OVER (PARTITION BY tienda_id ORDER BY m DESC, producto
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
         row_number() OVER (PARTITION BY tienda_id ORDER BY m DESC, producto) AS puesto
  FROM sold)
SELECT tienda_id, producto, CAST(m AS DOUBLE) / 100000 AS ingresos, puesto,
       CAST(before + m AS DOUBLE) / CAST(total AS DOUBLE) AS cuota_acumulada,
       CASE WHEN before * 5 < total * 4 THEN 'A' WHEN before * 20 < total * 19 THEN 'B' ELSE 'C' END AS clase
FROM placed
"""


def frequent_sets(receipts: DataFrame, least: int) -> DataFrame:
    """Sets of products, of any size, that at least ``least`` receipts hold: ``items`` (in order) and ``freq``.

    ``receipts`` has an array ``items`` per receipt, in ascending order and
    without repeats. Sets grow by one product at a time, and only frequent ones
    grow further. Receipts stay where they are: tasks count the sets within
    theirs, and exchange one row per set.
    """
    items = receipts.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("freq"))
    found = [checkpointed(items.where(F.col("freq") >= least).select(F.array("item").alias("items"), "freq"))]
    known = found[0].agg(F.collect_list(F.col("items")[0]).alias("known"))
    held = receipts.crossJoin(F.broadcast(known)).select(F.array_intersect("items", "known").alias("rest"))
    held = checkpointed(held.where(F.size("rest") > 1))
    sets = _one_more(held.select(F.slice("rest", 1, 0).alias("items"), "rest"))
    while not found[-1].isEmpty():
        sets = _one_more(sets)
        counted = sets.groupBy("items").agg(F.count(F.lit(1)).alias("freq")).where(F.col("freq") >= least)
        found.append(checkpointed(counted))
        sets = sets.join(found[-1].select("items"), "items", "left_semi")
    return reduce(DataFrame.union, found)


def _one_more(sets: DataFrame) -> DataFrame:
    """Each set with each product of ``rest`` added to it; ``rest`` keeps what comes after that product."""
    longer = sets.select("items", "rest", F.posexplode("rest").alias("place", "item"))
    return longer.select(
        F.concat("items", F.array("item")).alias("items"),
        F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
    )


def market_basket_rules(lines: DataFrame, min_support: str = "0.01", min_confidence: str = "0.3") -> DataFrame:
    """Products bought together: who buys ``antecedente`` often buys ``consecuente`` too.

    A receipt is all lines with one store, number and time, and holds a product
    or not. Sets of products of any size count (see :func:`frequent_sets`).
    Thresholds are decimal texts and are compared as whole numbers, so a rule
    that just reaches one is never lost to rounding.
    """
    # receipts hold numbers for products, which are shorter and faster to compare than names
    names = lines.select("producto").where("producto is not null").distinct()
    names = checkpointed(names.withColumn("item", F.row_number().over(Window.orderBy("producto"))))
    numbered = lines.join(names, "producto", "left").groupBy("tienda_id", "ticket_id", "timestamp")
    baskets = checkpointed(numbered.agg(F.sort_array(F.collect_set("item")).alias("items")).select("items"))
    total = baskets.count()
    least = max(1, math.ceil(Fraction(min_support) * total))
    sets = frequent_sets(baskets, least).withColumn("item", F.explode("items")).join(names, "item")
    sets = sets.groupBy(F.col("items").alias("set"), "freq").agg(F.sort_array(F.collect_list("producto")).alias("items"))
    sets = checkpointed(sets.select("items", "freq"))
    rules = (
        sets.where(F.size("items") > 1)
        .select("items", F.col("freq").alias("tickets"), F.explode("items").alias("consecuente"))
        .withColumn("antecedente", F.array_remove("items", F.col("consecuente")))
        .drop("items")
    )
    rules = rules.join(sets.select(F.col("items").alias("antecedente"), F.col("freq").alias("with_first")), "antecedente")
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consecuente"), F.col("freq").alias("with_second"))
    limit = Fraction(min_confidence)
    confidence = F.col("tickets") / F.col("with_first")
    return (
        rules.where(F.col("tickets") * limit.denominator >= F.col("with_first") * limit.numerator)
        .join(single, "consecuente")
        .select(
            "antecedente",
            "consecuente",
            "tickets",
            (F.col("tickets") / F.lit(total)).alias("soporte"),
            confidence.alias("confianza"),
            (confidence / (F.col("with_second") / F.lit(total))).alias("lift"),
        )
    )


def shelf_gaps(lines: DataFrame, min_expected_days: int = 3) -> DataFrame:
    """Runs of days on which a store sold none of a product that it usually sells.

    Only days on which the store sold anything count. A product's period goes
    from its first sale in the store to the store's last day. A gap is reported
    when, at the product's usual pace, it would have sold on at least
    ``min_expected_days`` of the gap's days.
    """
    day = F.to_date(sale_date(checked=True))
    daily = checkpointed(
        lines.groupBy("tienda_id", "producto", day.alias("fecha")).agg(F.sum(line_parts()).alias("parts"))
    )
    by_day = Window.partitionBy("tienda_id").orderBy("fecha")
    days = daily.select("tienda_id", "fecha").distinct().withColumn("n", F.row_number().over(by_day).cast("long"))
    days = checkpointed(days.withColumn("days", F.count(F.lit(1)).over(Window.partitionBy("tienda_id"))))
    product = Window.partitionBy("tienda_id", "producto")
    sold = daily.join(days, ["tienda_id", "fecha"]).select(
        "tienda_id",
        "producto",
        "n",
        F.coalesce(F.lead("n").over(product.orderBy("n")), F.col("days") + 1).alias("next"),
        "days",
        (F.col("days") - F.min("n").over(product) + 1).alias("period"),
        F.count(F.lit(1)).over(product).alias("selling"),
        F.sum("parts").over(product).alias("parts"),
    )
    gaps = sold.withColumn("dias", F.col("next") - F.col("n") - 1).where(
        (F.col("dias") > 0) & (F.col("dias") * F.col("selling") >= F.col("period") * min_expected_days)
    )
    first = days.select("tienda_id", F.col("fecha").alias("desde"), (F.col("n") - 1).alias("n"))
    last = days.select("tienda_id", F.col("fecha").alias("hasta"), (F.col("n") + 1).alias("next"))
    return gaps.join(first, ["tienda_id", "n"]).join(last, ["tienda_id", "next"]).select(
        "tienda_id",
        "producto",
        "desde",
        "hasta",
        "dias",
        (F.col("dias") * F.col("selling") / F.col("period")).alias("dias_venta_esperados"),
        (F.col("dias") * F.col("parts") / (F.col("period") * PARTS_PER_EURO)).alias("ingresos_perdidos"),
        (F.col("next") > F.col("days")).alias("abierto"),
    )


SHELF_GAPS_SQL = CLEAN_LINES_SQL + """
, firsts AS (
  SELECT tienda_id, producto, min(fecha) AS f, count(DISTINCT fecha) AS selling, sum(m) AS m FROM lines GROUP BY ALL)
, period AS (
  SELECT p.*, d.fecha, s.fecha IS NOT NULL AS sold
  FROM firsts p JOIN (SELECT DISTINCT tienda_id, fecha FROM lines) d ON d.tienda_id = p.tienda_id AND d.fecha >= p.f
  LEFT JOIN (SELECT DISTINCT tienda_id, producto, fecha FROM lines) s
    ON s.tienda_id = p.tienda_id AND s.producto = p.producto AND s.fecha = d.fecha)
, runs AS (
  SELECT *, count(*) FILTER (sold) OVER (PARTITION BY tienda_id, producto ORDER BY fecha) AS run,
         count(*) OVER (PARTITION BY tienda_id, producto) AS days,
         max(fecha) OVER (PARTITION BY tienda_id) AS last_day
  FROM period)
SELECT tienda_id, producto, min(fecha) AS desde, max(fecha) AS hasta, count(*) AS dias,
       count(*) * selling / days AS dias_venta_esperados,
       CAST(count(*) * m AS DOUBLE) / (CAST(days AS DOUBLE) * 100000) AS ingresos_perdidos,
       max(fecha) = last_day AS abierto
FROM runs WHERE NOT sold
GROUP BY tienda_id, producto, run, selling, days, m, last_day
HAVING count(*) * selling >= 3 * days
"""
