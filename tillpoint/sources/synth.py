"""Seeded, distributed stand-in receipt lines with the till simulator's distributions.

Every random draw is a hash of (seed, draw name, ticket number, line
number), so the same arguments give the same rows whatever the
partitioning, and tickets are generated in parallel from ``spark.range``.

Per ticket: a store uniform over TIENDA_01..TIENDA_nn, an id uniform over
[id_low, id_high] (ids may repeat), a time ``as_of`` minus 0-1440 whole
minutes, and 1-15 lines. Per line: a category uniform over the catalogue's
categories, then a product uniform within it, a unit price uniform over
0.50-25.00 in whole cents and a quantity uniform over 1-6.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillpoint.schemas import SALES_COLUMNS, TIME_FORMAT

# Largest catalogue that is broadcast to the line generator.
MAX_BROADCAST_CATALOG_ROWS = 1_000_000


def _draw(seed: int, name: str, modulus: Column | int, *keys: Column) -> Column:
    """Uniform integer in [0, modulus) from a hash of the seed, draw name and keys."""
    m = F.lit(modulus) if isinstance(modulus, int) else modulus
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(name), *keys), m.cast("long"))


def generate_sales(
    spark: SparkSession,
    catalog: DataFrame,
    n_tickets: int = 1000,
    *,
    seed: int = 0,
    as_of: str = "2026-12-01 00:00:00",
    n_stores: int = 50,
    id_low: int = 10_000_000,
    id_high: int = 99_999_999,
    num_partitions: int | None = None,
) -> DataFrame:
    """Generate the seven sales columns for ``n_tickets`` receipts.

    ``catalog`` has columns ``producto`` and ``categoria``. Widen
    [id_low, id_high] for very large runs, as eight-digit ids collide often
    beyond a few million receipts.
    """
    products = catalog.select("categoria", "producto").where(
        F.col("categoria").isNotNull() & F.col("producto").isNotNull()
    ).distinct()
    n_rows = products.count()
    by_cat = Window.partitionBy("categoria").orderBy("producto")
    products = products.select(
        "categoria",
        "producto",
        (F.row_number().over(by_cat) - 1).alias("_prod_idx"),
        F.count(F.lit(1)).over(Window.partitionBy("categoria")).alias("_n_prod"),
    )
    # One row per category; the ordering window sees only the distinct categories.
    categories = products.select("categoria", "_n_prod").distinct()
    categories = categories.select(
        "categoria", "_n_prod", (F.row_number().over(Window.orderBy("categoria")) - 1).alias("_cat_idx")
    )
    n_categories = categories.agg(F.count(F.lit(1))).scalar()
    if n_rows <= MAX_BROADCAST_CATALOG_ROWS:
        categories, products = F.broadcast(categories), F.broadcast(products)

    t = F.col("id")
    tickets = spark.range(0, n_tickets, numPartitions=num_partitions).select(
        t.alias("_ticket"),
        F.format_string("TIENDA_%02d", _draw(seed, "store", n_stores, t) + 1).alias("tienda_id"),
        (_draw(seed, "id", id_high - id_low + 1, t) + id_low).alias("ticket_id"),
        F.date_format(
            F.to_timestamp_ntz(F.lit(as_of), F.lit(TIME_FORMAT))
            - F.make_dt_interval(F.lit(0), F.lit(0), _draw(seed, "time", 1441, t).cast("int"), F.lit(0)),
            TIME_FORMAT,
        ).alias("timestamp"),
        (_draw(seed, "lines", 15, t) + 1).cast("int").alias("_n_lines"),
    )
    lines = tickets.withColumn("_line", F.explode(F.sequence(F.lit(1), F.col("_n_lines"))))
    k = (F.col("_ticket"), F.col("_line"))
    lines = lines.select(
        "_ticket",
        "_line",
        "ticket_id",
        "timestamp",
        "tienda_id",
        _draw(seed, "category", n_categories, *k).alias("_cat_idx"),
        F.xxhash64(F.lit(seed), F.lit("product"), *k).alias("_prod_hash"),
        ((_draw(seed, "price", 2451, *k) + 50).cast("double") / 100).alias("precio_unitario"),
        (_draw(seed, "quantity", 6, *k) + 1).alias("cantidad"),
    )
    with_cat = lines.join(categories, "_cat_idx").withColumn(
        "_prod_idx", F.pmod(F.col("_prod_hash"), F.col("_n_prod").cast("long"))
    )
    with_prod = with_cat.join(products.drop("_n_prod"), ["categoria", "_prod_idx"])
    return with_prod.select(*SALES_COLUMNS)
