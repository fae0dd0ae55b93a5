"""Business reports over raw receipt lines and over the stored gold report.

Every function takes DataFrames and returns a lazy DataFrame. Raw-line
reports group labels exactly as stored: case, surrounding spaces and
Unicode form make different groups, and null is a group of its own.

Distinct receipt counts are written as two aggregation levels, first per
(group, ticket) and then per group. Spark then shuffles on (group, ticket),
so a store that holds a large share of all lines is still spread over many
tasks, and map-side partial aggregation shrinks the data before each
shuffle. Money is summed in exact parts (see :mod:`tillpoint.functions.money`).

Each report has a DuckDB SQL statement beside it, written independently
over tables registered under their own names, which tests compare with.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillpoint.functions.money import (
    amount_ratio_rounded,
    as_amount_decimal,
    decimal_rounded,
    euros_rounded,
    line_parts,
    mean_parts_rounded,
    parts_to_euros,
    ratio_rounded,
    round_half_away,
)
from tillpoint.functions.times import hour_of_day, is_valid_time, sale_date

DEFAULT_CATEGORY = "Alimentación Fresca"


def line_revenue(sales: DataFrame) -> DataFrame:
    """Raw lines plus ``venta_total`` = precio_unitario × cantidad.

    Computed from the stored values with no rounding; null when either
    factor is null, negative for refunds and returns.
    """
    return sales.withColumn(
        "venta_total", F.col("precio_unitario") * F.col("cantidad").cast("double")
    )


LINE_REVENUE_SQL = """
SELECT *, precio_unitario * CAST(cantidad AS DOUBLE) AS venta_total FROM ventas
"""


def gold_store_report(sales: DataFrame) -> DataFrame:
    """Revenue and distinct receipts per (store, category), without cleaning.

    ``ingresos_totales`` is the sum of price × quantity over lines where both
    are present (0 when none), unrounded; ``total_tickets`` counts distinct
    ticket ids with null as one value. Repeated lines add revenue each time.
    """
    per_ticket = sales.groupBy("tienda_id", "categoria", "ticket_id").agg(
        F.sum(line_parts()).alias("_parts")
    )
    return per_ticket.groupBy("tienda_id", "categoria").agg(
        parts_to_euros(F.coalesce(F.sum("_parts"), F.lit(0))).alias("ingresos_totales"),
        F.count(F.lit(1)).alias("total_tickets"),
    )


GOLD_STORE_REPORT_SQL = """
SELECT tienda_id, categoria,
       CAST(coalesce(sum(CAST(round(precio_unitario * 1000) AS BIGINT) * cantidad), 0) AS DOUBLE)
           / 1000 AS ingresos_totales,
       CAST(count(DISTINCT ticket_id) + max(CASE WHEN ticket_id IS NULL THEN 1 ELSE 0 END)
            AS BIGINT) AS total_tickets
FROM ventas
GROUP BY tienda_id, categoria
"""


def top_stores(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k best stores by revenue from raw lines, with distinct receipt counts.

    ``total_ventas`` is rounded half away from zero to cents (null when the
    store has no priced line); ``tickets_emitidos`` counts distinct non-null
    ids. Ties break on fewer receipts, then store code.
    """
    per_ticket = sales.groupBy("tienda_id", "ticket_id").agg(F.sum(line_parts()).alias("_parts"))
    stores = per_ticket.groupBy("tienda_id").agg(
        euros_rounded(F.sum("_parts")).alias("total_ventas"),
        F.count("ticket_id").alias("tickets_emitidos"),
    )
    return stores.orderBy(
        F.desc_nulls_last("total_ventas"),
        F.asc("tickets_emitidos"),
        F.asc_nulls_last("tienda_id"),
    ).limit(k)


TOP_STORES_SQL = """
WITH s AS (
  SELECT tienda_id,
         sum(CAST(round(precio_unitario * 1000) AS BIGINT) * cantidad) AS m,
         count(DISTINCT ticket_id) AS t
  FROM ventas GROUP BY tienda_id
)
SELECT tienda_id,
       CAST(sign(m) * ((abs(m) + 5) // 10) AS DOUBLE) / 100 AS total_ventas,
       CAST(t AS BIGINT) AS tickets_emitidos
FROM s
ORDER BY total_ventas DESC NULLS LAST, tickets_emitidos ASC, tienda_id ASC NULLS LAST
LIMIT 10
"""


def top_stores_in_category(
    sales: DataFrame, category: str = DEFAULT_CATEGORY, k: int = 10
) -> DataFrame:
    """The k best stores by unrounded revenue within one category label.

    The label must match exactly (case, spaces and Unicode form matter);
    a null category never matches.
    """
    rows = sales.where(F.col("categoria") == F.lit(category))
    stores = rows.groupBy("tienda_id").agg(parts_to_euros(F.sum(line_parts())).alias("ventas_fresco"))
    return stores.orderBy(F.desc_nulls_last("ventas_fresco"), F.asc_nulls_last("tienda_id")).limit(k)


TOP_STORES_IN_CATEGORY_SQL = """
SELECT tienda_id,
       CAST(sum(CAST(round(precio_unitario * 1000) AS BIGINT) * cantidad) AS DOUBLE) / 1000
           AS ventas_fresco
FROM ventas
WHERE categoria = 'Alimentación Fresca'
GROUP BY tienda_id
ORDER BY ventas_fresco DESC NULLS LAST, tienda_id ASC NULLS LAST
LIMIT 10
"""


def top_products(sales: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent (product, category) pairs by number of lines."""
    counts = sales.groupBy("producto", "categoria").agg(F.count(F.lit(1)).alias("total"))
    return counts.orderBy(
        F.desc("total"), F.asc_nulls_last("producto"), F.asc_nulls_last("categoria")
    ).limit(k)


TOP_PRODUCTS_SQL = """
SELECT producto, categoria, CAST(count(*) AS BIGINT) AS total
FROM ventas
GROUP BY producto, categoria
ORDER BY total DESC, producto ASC NULLS LAST, categoria ASC NULLS LAST
LIMIT 5
"""


def avg_line_by_category(sales: DataFrame) -> DataFrame:
    """Mean line amount per category, rounded half away from zero to cents.

    A per-line mean (the chain calls it "ticket medio"); null for a category
    without priced lines. Highest first.
    """
    m = line_parts()
    cats = sales.groupBy("categoria").agg(
        mean_parts_rounded(F.sum(m), F.count(m)).alias("ticket_medio")
    )
    return cats.orderBy(F.desc_nulls_last("ticket_medio"), F.asc_nulls_last("categoria"))


AVG_LINE_BY_CATEGORY_SQL = """
WITH s AS (
  SELECT categoria,
         sum(CAST(round(precio_unitario * 1000) AS BIGINT) * cantidad) AS m,
         count(CAST(round(precio_unitario * 1000) AS BIGINT) * cantidad) AS n
  FROM ventas GROUP BY categoria
)
SELECT categoria,
       CASE WHEN n = 0 THEN NULL
            ELSE CAST(sign(m) * ((2 * abs(m) + 10 * n) // (20 * n)) AS DOUBLE) / 100 END
           AS ticket_medio
FROM s
"""


def sales_by_hour(sales: DataFrame, skip_bad: bool = False, ts_col: str = "timestamp") -> DataFrame:
    """Revenue per wall-clock hour of day (0-23), pooled over all dates.

    Null times form one row with a null hour. A non-null time that is not a
    valid 'yyyy-MM-dd HH:mm:ss' fails the query, or is left out when
    ``skip_bad`` is set. Revenue is unrounded, null for an hour without
    priced lines. ``ts_col`` names the column holding the sale time.
    """
    ts = F.col(ts_col)
    if skip_bad:
        rows = sales.where(ts.isNull() | is_valid_time(ts))
        hour = hour_of_day(ts, checked=True)
    else:
        rows = sales
        hour = (
            F.when(ts.isNull(), F.lit(None).cast("int"))
            .when(is_valid_time(ts), hour_of_day(ts, checked=True))
            .otherwise(F.raise_error(F.concat(F.lit("malformed sale time: "), ts)).cast("int"))
        )
    hours = rows.groupBy(hour.alias("hora_dia")).agg(
        parts_to_euros(F.sum(line_parts())).alias("ventas_totales")
    )
    return hours.orderBy(F.asc_nulls_last("hora_dia"))


SALES_BY_HOUR_SQL = """
SELECT CAST(hour(CAST(timestamp AS TIMESTAMP)) AS INTEGER) AS hora_dia,
       CAST(sum(CAST(round(precio_unitario * 1000) AS BIGINT) * cantidad) AS DOUBLE) / 1000
           AS ventas_totales
FROM ventas
WHERE timestamp IS NULL
   OR (regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       AND try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
GROUP BY 1
"""


def category_summary(sales: DataFrame) -> DataFrame:
    """Per category: revenue (rounded), distinct receipts, mean quantity per line.

    ``items_por_ticket`` is the mean of non-null quantities over lines,
    despite its name, rounded half away from zero to two decimals.
    """
    per_ticket = sales.groupBy("categoria", "ticket_id").agg(
        F.sum(line_parts()).alias("_parts"),
        F.sum("cantidad").alias("_units"),
        F.count("cantidad").alias("_lines"),
    )
    cats = per_ticket.groupBy("categoria").agg(
        euros_rounded(F.sum("_parts")).alias("total_ventas"),
        F.count("ticket_id").alias("num_tickets"),
        ratio_rounded(F.sum("_units"), F.sum("_lines")).alias("items_por_ticket"),
    )
    return cats.orderBy(F.desc_nulls_last("total_ventas"), F.asc_nulls_last("categoria"))


CATEGORY_SUMMARY_SQL = """
WITH s AS (
  SELECT categoria,
         sum(CAST(round(precio_unitario * 1000) AS BIGINT) * cantidad) AS m,
         count(DISTINCT ticket_id) AS t,
         sum(cantidad) AS q, count(cantidad) AS n
  FROM ventas GROUP BY categoria
)
SELECT categoria,
       CAST(sign(m) * ((abs(m) + 5) // 10) AS DOUBLE) / 100 AS total_ventas,
       CAST(t AS BIGINT) AS num_tickets,
       CASE WHEN n = 0 THEN NULL
            ELSE CAST(sign(q) * ((200 * abs(q) + n) // (2 * n)) AS DOUBLE) / 100 END
           AS items_por_ticket
FROM s
"""


def ticket_basket_by_category(sales: DataFrame) -> DataFrame:
    """Per category: receipts, mean amount per receipt and mean units per receipt.

    The per-receipt meaning of the chain's basket labels. Only lines with a
    ticket id count; both means are rounded half away from zero to cents.
    """
    per_ticket = (
        sales.where(F.col("ticket_id").isNotNull())
        .groupBy("categoria", "ticket_id")
        .agg(F.sum(line_parts()).alias("_parts"), F.sum("cantidad").alias("_units"))
    )
    tickets = F.count(F.lit(1))
    return per_ticket.groupBy("categoria").agg(
        tickets.alias("tickets"),
        mean_parts_rounded(F.sum("_parts"), tickets).alias("importe_medio_ticket"),
        ratio_rounded(F.sum("_units"), tickets).alias("unidades_medias_ticket"),
    )


TICKET_BASKET_BY_CATEGORY_SQL = """
WITH s AS (
  SELECT categoria,
         count(DISTINCT ticket_id) AS t,
         sum(CAST(round(precio_unitario * 1000) AS BIGINT) * cantidad) AS m,
         sum(cantidad) AS q
  FROM ventas WHERE ticket_id IS NOT NULL GROUP BY categoria
)
SELECT categoria, CAST(t AS BIGINT) AS tickets,
       CAST(sign(m) * ((2 * abs(m) + 10 * t) // (20 * t)) AS DOUBLE) / 100 AS importe_medio_ticket,
       CAST(sign(q) * ((200 * abs(q) + t) // (2 * t)) AS DOUBLE) / 100 AS unidades_medias_ticket
FROM s
"""


def daily_store_category_sales(sales: DataFrame) -> DataFrame:
    """Revenue and distinct receipts per store, category and sale date.

    ``fecha`` is the calendar date of a valid sale time ('yyyy-MM-dd');
    lines with a missing or malformed time are left out. Revenue is the
    exact sum over priced lines (0 when none); receipts are distinct
    non-null ids. Labels are grouped as stored.
    """
    dated = sales.where(is_valid_time("timestamp")).withColumn(
        "fecha", sale_date("timestamp", checked=True)
    )
    per_ticket = dated.groupBy("tienda_id", "categoria", "fecha", "ticket_id").agg(
        F.sum(line_parts()).alias("_parts")
    )
    return per_ticket.groupBy("tienda_id", "categoria", "fecha").agg(
        parts_to_euros(F.coalesce(F.sum("_parts"), F.lit(0))).alias("ingresos"),
        F.count("ticket_id").alias("tickets"),
    )


DAILY_STORE_CATEGORY_SALES_SQL = """
SELECT tienda_id, categoria, substr(timestamp, 1, 10) AS fecha,
       CAST(coalesce(sum(CAST(round(precio_unitario * 1000) AS BIGINT) * cantidad), 0) AS DOUBLE)
           / 1000 AS ingresos,
       CAST(count(DISTINCT ticket_id) AS BIGINT) AS tickets
FROM ventas
WHERE regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY ALL
"""


def store_hourly_baskets(sales: DataFrame) -> DataFrame:
    """Per store and wall-clock hour: receipts, revenue and mean receipt amount.

    Only lines with a ticket id and a valid sale time count. ``ingresos`` is
    the exact revenue over priced lines (0 when none), ``tickets`` the
    distinct receipts and ``importe_medio_ticket`` their ratio, rounded half
    away from zero to cents. The per-receipt view of the hourly report.
    """
    rows = sales.where(F.col("ticket_id").isNotNull() & is_valid_time("timestamp"))
    per_ticket = rows.groupBy(
        "tienda_id", hour_of_day("timestamp", checked=True).alias("hora_dia"), "ticket_id"
    ).agg(F.sum(line_parts()).alias("_parts"))
    cells = per_ticket.groupBy("tienda_id", "hora_dia").agg(
        F.coalesce(F.sum("_parts"), F.lit(0)).alias("_parts"), F.count(F.lit(1)).alias("tickets")
    )
    return cells.select(
        "tienda_id",
        "hora_dia",
        "tickets",
        parts_to_euros("_parts").alias("ingresos"),
        mean_parts_rounded(F.col("_parts"), F.col("tickets")).alias("importe_medio_ticket"),
    )


STORE_HOURLY_BASKETS_SQL = """
WITH s AS (
  SELECT tienda_id, CAST(substr(timestamp, 12, 2) AS INTEGER) AS hora_dia,
         count(DISTINCT ticket_id) AS t,
         coalesce(sum(CAST(round(precio_unitario * 1000) AS BIGINT) * cantidad), 0) AS m
  FROM ventas
  WHERE ticket_id IS NOT NULL
    AND regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  GROUP BY 1, 2
)
SELECT tienda_id, hora_dia, CAST(t AS BIGINT) AS tickets, CAST(m AS DOUBLE) / 1000 AS ingresos,
       CAST(sign(m) * ((2 * abs(m) + 10 * t) // (20 * t)) AS DOUBLE) / 100 AS importe_medio_ticket
FROM s
"""


def store_refund_rate(sales: DataFrame) -> DataFrame:
    """Per store and sale week: gross sales, refunds and the refund share.

    ``semana`` is the Monday ('yyyy-MM-dd') of the week of a valid sale
    time, found by date arithmetic alone. ``ventas_brutas`` adds the
    positive line amounts and ``devoluciones`` the negative ones, as a
    positive number (refunds and returns); both exact. ``cuota_devolucion``
    is their ratio, rounded half away from zero to four decimals, null when
    there are no positive sales.
    """
    day = F.to_date(sale_date("timestamp", checked=True), "yyyy-MM-dd")
    monday = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    m = line_parts()
    weeks = (
        sales.where(is_valid_time("timestamp"))
        .select("tienda_id", F.date_format(monday, "yyyy-MM-dd").alias("semana"), m.alias("_m"))
        .groupBy("tienda_id", "semana")
        .agg(
            F.coalesce(F.sum(F.when(F.col("_m") > 0, F.col("_m"))), F.lit(0)).alias("_gross"),
            F.coalesce(F.sum(F.when(F.col("_m") < 0, -F.col("_m"))), F.lit(0)).alias("_refund"),
        )
    )
    return weeks.select(
        "tienda_id",
        "semana",
        parts_to_euros("_gross").alias("ventas_brutas"),
        parts_to_euros("_refund").alias("devoluciones"),
        (round_half_away(F.col("_refund") * 10000, F.col("_gross")).cast("double") / 10000).alias(
            "cuota_devolucion"
        ),
    )


STORE_REFUND_RATE_SQL = """
WITH l AS (
  SELECT tienda_id,
         strftime(date_trunc('week', CAST(substr(timestamp, 1, 10) AS DATE)), '%Y-%m-%d') AS semana,
         CAST(round(precio_unitario * 1000) AS BIGINT) * cantidad AS m
  FROM ventas
  WHERE regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), w AS (
  SELECT tienda_id, semana,
         coalesce(sum(m) FILTER (WHERE m > 0), 0) AS g, coalesce(sum(-m) FILTER (WHERE m < 0), 0) AS r
  FROM l GROUP BY ALL
)
SELECT tienda_id, semana, CAST(g AS DOUBLE) / 1000 AS ventas_brutas, CAST(r AS DOUBLE) / 1000 AS devoluciones,
       CASE WHEN g = 0 THEN NULL ELSE CAST((2 * 10000 * r + g) // (2 * g) AS DOUBLE) / 10000 END
           AS cuota_devolucion
FROM w
"""


def true_ticket_kpis(sales: DataFrame) -> DataFrame:
    """Headline figures from raw lines, counting each receipt once.

    Revenue (0 when there is none), distinct non-null receipts and distinct
    non-null stores exactly as stored.
    """
    return sales.agg(
        parts_to_euros(F.coalesce(F.sum(line_parts()), F.lit(0))).alias("ingresos_totales"),
        F.count_distinct("ticket_id").alias("tickets_procesados"),
        F.count_distinct("tienda_id").alias("tiendas_activas"),
    )


TRUE_TICKET_KPIS_SQL = """
SELECT CAST(coalesce(sum(CAST(round(precio_unitario * 1000) AS BIGINT) * cantidad), 0) AS DOUBLE)
           / 1000 AS ingresos_totales,
       CAST(count(DISTINCT ticket_id) AS BIGINT) AS tickets_procesados,
       CAST(count(DISTINCT tienda_id) AS BIGINT) AS tiendas_activas
FROM ventas
"""


# ---------------------------------------------------------------------------
# Reports over the stored gold report (small: one row per store and category)
# ---------------------------------------------------------------------------


def dashboard_kpis(gold: DataFrame, formatted: bool = False) -> DataFrame:
    """The dashboard's three headline figures from the gold report.

    Total revenue (0 for an empty report), the sum of per-cell receipt
    counts (a receipt touching several categories counts once per category)
    and distinct stores exactly as stored, null counting as one.
    ``formatted`` gives the display strings instead (see
    :func:`dashboard_kpis_formatted`).
    """
    if formatted:
        return dashboard_kpis_formatted(gold)
    per_store = gold.groupBy("tienda_id").agg(
        F.sum(as_amount_decimal("ingresos_totales")).alias("_rev"),
        F.sum("total_tickets").alias("_tickets"),
    )
    return per_store.agg(
        F.coalesce(F.sum("_rev"), F.lit(0)).cast("double").alias("ingresos_totales"),
        F.coalesce(F.sum("_tickets"), F.lit(0)).cast("long").alias("tickets_procesados"),
        F.count(F.lit(1)).alias("tiendas_activas"),
    )


DASHBOARD_KPIS_SQL = """
SELECT CAST(coalesce(sum(CAST(ingresos_totales AS DECIMAL(30,12))), 0) AS DOUBLE) AS ingresos_totales,
       CAST(coalesce(sum(total_tickets), 0) AS BIGINT) AS tickets_procesados,
       CAST(count(DISTINCT tienda_id) + max(CASE WHEN tienda_id IS NULL THEN 1 ELSE 0 END)
            AS BIGINT) AS tiendas_activas
FROM informe_tiendas
"""


def dashboard_kpis_formatted(gold: DataFrame) -> DataFrame:
    """The headline figures as display strings: '1,234,567.89 €', '43,723', '50'."""
    per_store = gold.groupBy("tienda_id").agg(
        F.sum(as_amount_decimal("ingresos_totales")).alias("_rev"),
        F.sum("total_tickets").alias("_tickets"),
    )
    kpis = per_store.agg(
        F.coalesce(F.sum("_rev"), F.lit(0)).alias("_rev"),
        F.coalesce(F.sum("_tickets"), F.lit(0)).cast("long").alias("_tickets"),
        F.count(F.lit(1)).alias("_stores"),
    )
    return kpis.select(
        F.concat(F.format_number(F.round("_rev", 2), 2), F.lit(" €")).alias("ingresos_totales"),
        F.format_number("_tickets", 0).alias("tickets_procesados"),
        F.col("_stores").cast("string").alias("tiendas_activas"),
    )


DASHBOARD_KPIS_FORMATTED_SQL = """
WITH s AS (
  SELECT coalesce(sum(CAST(CAST(ingresos_totales AS VARCHAR) AS DECIMAL(30,12))), 0) AS r,
         coalesce(sum(total_tickets), 0) AS t,
         count(DISTINCT tienda_id) + max(CASE WHEN tienda_id IS NULL THEN 1 ELSE 0 END) AS n
  FROM informe_tiendas
)
SELECT format('{:,.2f}', CAST(round(r, 2) AS DECIMAL(38,2))) || ' €' AS ingresos_totales,
       format('{:,}', CAST(t AS BIGINT)) AS tickets_procesados,
       CAST(CAST(n AS BIGINT) AS VARCHAR) AS tiendas_activas
FROM s
"""


def store_list(gold: DataFrame) -> DataFrame:
    """Distinct stores in the gold report, ascending, null last."""
    return gold.select("tienda_id").distinct().orderBy(F.asc_nulls_last("tienda_id"))


STORE_LIST_SQL = """
SELECT DISTINCT tienda_id FROM informe_tiendas
"""


def store_detail(gold: DataFrame, store: str | None) -> DataFrame:
    """The gold rows of one store, matched exactly; a null store matches nothing."""
    return gold.where(F.col("tienda_id") == F.lit(store))


STORE_DETAIL_SQL = """
SELECT * FROM informe_tiendas WHERE tienda_id = 'TIENDA_07'
"""


def store_ranking(gold: DataFrame) -> DataFrame:
    """Every store with its revenue rolled up from the gold report, best first."""
    stores = gold.groupBy("tienda_id").agg(
        F.coalesce(F.sum(as_amount_decimal("ingresos_totales")), F.lit(0))
        .cast("double")
        .alias("ingresos_totales")
    )
    return stores.orderBy(F.desc("ingresos_totales"), F.asc_nulls_last("tienda_id"))


STORE_RANKING_SQL = """
SELECT tienda_id,
       CAST(coalesce(sum(CAST(ingresos_totales AS DECIMAL(30,12))), 0) AS DOUBLE) AS ingresos_totales
FROM informe_tiendas GROUP BY tienda_id
"""


def below_average_cells(gold: DataFrame) -> DataFrame:
    """Gold rows whose revenue is strictly below the mean over all gold rows.

    A store can appear once per category row; the signed gap to the mean is
    rounded half away from zero to cents. The mean is an uncorrelated scalar
    subquery, evaluated once and inlined, so no join is needed.
    """
    value = as_amount_decimal("ingresos_totales")
    mean = gold.agg(F.avg(value).cast("decimal(34,16)")).scalar()
    rows = gold.where(value < mean).select(
        "tienda_id",
        "ingresos_totales",
        decimal_rounded(value - mean).alias("diferencia_vs_media"),
    )
    return rows.orderBy("ingresos_totales")


BELOW_AVERAGE_CELLS_SQL = """
WITH m AS (SELECT avg(CAST(ingresos_totales AS DECIMAL(30,12))) AS mu FROM informe_tiendas)
SELECT tienda_id, ingresos_totales,
       CAST(round(CAST(ingresos_totales AS DECIMAL(30,12)) - mu, 2) AS DOUBLE) AS diferencia_vs_media
FROM informe_tiendas, m
WHERE CAST(ingresos_totales AS DECIMAL(30,12)) < mu
"""


def below_average_stores(gold: DataFrame) -> DataFrame:
    """Stores whose revenue, rolled up from gold, is below the mean store revenue."""
    stores = gold.groupBy("tienda_id").agg(
        F.sum(as_amount_decimal("ingresos_totales")).cast("decimal(30,12)").alias("_rev")
    )
    mean = stores.agg(F.avg("_rev").cast("decimal(34,16)")).scalar()
    rows = stores.where(F.col("_rev") < mean).select(
        "tienda_id",
        F.col("_rev").cast("double").alias("ingresos_totales"),
        decimal_rounded(F.col("_rev") - mean).alias("diferencia_vs_media"),
    )
    return rows.orderBy("ingresos_totales")


def category_mix_by_store(gold: DataFrame) -> DataFrame:
    """Each gold row's share of its store's revenue, for the store drill-down.

    ``cuota`` is the cell revenue over the store's total (stores grouped as
    stored, null as one), as a fraction rounded half away from zero to four
    decimals; null when the store total is 0. The store total comes from a
    window partitioned by store, so each window holds one store's few rows.
    """
    value = as_amount_decimal("ingresos_totales")
    store_total = F.sum(value).over(Window.partitionBy("tienda_id"))
    share = amount_ratio_rounded(value, store_total, 4)
    return gold.select("tienda_id", "categoria", "ingresos_totales", share.alias("cuota"))


CATEGORY_MIX_BY_STORE_SQL = """
WITH u AS (
  SELECT tienda_id, categoria, ingresos_totales,
         CAST(CAST(CAST(ingresos_totales AS VARCHAR) AS DECIMAL(30,12)) * 1000000000000 AS HUGEINT) AS n
  FROM informe_tiendas
), w AS (SELECT *, sum(n) OVER (PARTITION BY tienda_id) AS d FROM u)
SELECT tienda_id, categoria, ingresos_totales,
       CASE WHEN d = 0 THEN NULL
            ELSE sign(n) * sign(d) * CAST((2 * abs(n) * 10000 + abs(d)) // (2 * abs(d)) AS DOUBLE) / 10000
       END AS cuota
FROM w
"""


def below_average(gold: DataFrame, grain: str = "cell") -> DataFrame:
    """Below-mean rows of the gold report: per cell (the chain's original audit,
    stores repeat) or per store (rolled up first)."""
    if grain == "cell":
        return below_average_cells(gold)
    if grain == "store":
        return below_average_stores(gold)
    raise ValueError(f"unknown grain {grain!r}; use 'cell' or 'store'")


BELOW_AVERAGE_STORES_SQL = """
WITH s AS (
  SELECT tienda_id, sum(CAST(ingresos_totales AS DECIMAL(30,12))) AS r
  FROM informe_tiendas GROUP BY tienda_id
), m AS (SELECT avg(r) AS mu FROM s)
SELECT tienda_id, CAST(r AS DOUBLE) AS ingresos_totales,
       CAST(round(r - mu, 2) AS DOUBLE) AS diferencia_vs_media
FROM s, m WHERE r < mu
"""
