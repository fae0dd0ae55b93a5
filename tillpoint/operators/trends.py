"""How sales move: why weekly revenue changed, what next week will bring, and
what the published report said on earlier days."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.money import line_parts, parts_to_euros, round_half_away
from tillpoint.functions.times import sale_date
from tillpoint.operators.audit import upload_times
from tillpoint.operators.cleaning import CLEAN_LINES_SQL
from tillpoint.sources.fs import checkpointed

WEEK = 7


def revenue_bridge(lines: DataFrame) -> DataFrame:
    """Each store's weekly change in revenue per category, split into its causes.

    For products sold in both weeks, ``efecto_unidades`` is the change in units
    at the earlier mean price, and ``efecto_precio`` the rest. ``altas`` and
    ``bajas`` are products sold in only one of the weeks. The four add up to the
    change exactly: amounts are whole thousandths of a euro until the end.

    A week's totals are also counted as the "week before" of the next one, so
    both meet in one aggregation and no table is joined with itself.
    """
    week = F.to_date(F.date_trunc("week", F.to_date(sale_date(checked=True))))
    amount = F.round(F.col("precio_unitario") * 1000).cast("long") * F.col("cantidad")
    cell = ["tienda_id", "categoria", "semana"]
    weekly = checkpointed(
        lines.groupBy("tienda_id", "categoria", "producto", week.alias("semana")).agg(
            F.sum("cantidad").alias("u"), F.sum(amount).alias("r")
        )
    )
    first, last = weekly.agg(F.min("semana"), F.max("semana")).first()
    none = F.lit(0).cast("long")
    now = weekly.select(*cell, "producto", "u", "r", none.alias("u0"), none.alias("r0"))
    before = weekly.select(
        "tienda_id", "categoria", F.date_add("semana", WEEK).alias("semana"), "producto",
        none.alias("u"), none.alias("r"), F.col("u").alias("u0"), F.col("r").alias("r0"),
    )
    both = now.unionByName(before).where((F.col("semana") > F.lit(first)) & (F.col("semana") <= F.lit(last)))
    product = both.groupBy(*cell, "producto").agg(*(F.sum(c).alias(c) for c in ("u", "r", "u0", "r0")))
    u, r, u0, r0 = map(F.col, ("u", "r", "u0", "r0"))
    stays = (u > 0) & (u0 > 0)
    by_units = F.when(stays, round_half_away((u - u0) * r0, u0 * 10) * 10).otherwise(0)
    parts = product.select(
        *cell, "r", "r0", by_units.alias("units"), F.when(stays, r - r0 - by_units).otherwise(0).alias("price"),
        F.when(u0 == 0, r).otherwise(0).alias("added"), F.when(u == 0, -r0).otherwise(0).alias("dropped"),
    )
    names = {
        "r0": "ingresos_previos", "r": "ingresos", "units": "efecto_unidades", "price": "efecto_precio",
        "added": "altas", "dropped": "bajas",
    }
    return parts.groupBy(*cell).agg(*((F.sum(c).cast("double") / 1000).alias(name) for c, name in names.items()))


REVENUE_BRIDGE_SQL = CLEAN_LINES_SQL + """
, weekly AS (
  SELECT tienda_id, categoria, producto, CAST(date_trunc('week', fecha) AS DATE) AS w, sum(cantidad) AS u,
         sum(CAST(round(precio_unitario * 1000) AS BIGINT) * cantidad) AS r
  FROM lines GROUP BY ALL)
, b AS (
  SELECT coalesce(n.tienda_id, o.tienda_id) AS tienda_id, coalesce(n.categoria, o.categoria) AS categoria,
         coalesce(n.w, o.w + 7) AS semana, n.u, o.u AS u0, coalesce(n.r, 0) AS r, coalesce(o.r, 0) AS r0,
         CASE WHEN n.u > 0 AND o.u > 0
              THEN sign(n.u - o.u) * ((abs(n.u - o.u) * o.r * 2 + o.u * 10) // (o.u * 20)) * 10 END AS e
  FROM weekly n FULL JOIN weekly o
    ON n.tienda_id = o.tienda_id AND n.categoria IS NOT DISTINCT FROM o.categoria
   AND n.producto = o.producto AND n.w = o.w + 7)
SELECT tienda_id, categoria, CAST(semana AS DATE) AS semana,
       CAST(sum(r0) AS DOUBLE) / 1000 AS ingresos_previos, CAST(sum(r) AS DOUBLE) / 1000 AS ingresos,
       CAST(coalesce(sum(e), 0) AS DOUBLE) / 1000 AS efecto_unidades,
       CAST(coalesce(sum(r - r0 - e), 0) AS DOUBLE) / 1000 AS efecto_precio,
       CAST(coalesce(sum(r) FILTER (u0 IS NULL), 0) AS DOUBLE) / 1000 AS altas,
       CAST(-coalesce(sum(r0) FILTER (u IS NULL), 0) AS DOUBLE) / 1000 AS bajas
FROM b WHERE semana > (SELECT min(w) FROM weekly) AND semana <= (SELECT max(w) FROM weekly)
GROUP BY ALL
"""


def _weekly_pattern(daily: DataFrame, first: date, days: int) -> DataFrame:
    """Per category: mean daily units, units per day of the week, and how far to trust that pattern.

    The trust (0 to 1) compares how much the days of the week differ with what
    the spread within them would give by chance. A category without a steady
    weekly pattern gets 0, so noise is not carried into the forecast.
    """
    weekday = F.pmod(F.datediff("fecha", F.lit(first)), F.lit(WEEK))
    per_day = daily.where(F.datediff("fecha", F.lit(first)) < days).groupBy("categoria", "fecha").agg(
        F.sum("unidades").cast("double").alias("units")
    )
    # days[k]: how many days of the period fall on weekday k, counted from its first day
    share = F.floor((F.lit(days - 1 + WEEK) - F.col("k")) / WEEK)
    by_weekday = per_day.groupBy("categoria", weekday.alias("k")).agg(
        F.sum("units").alias("units"), F.sum(F.col("units") ** 2).alias("squares")
    ).withColumn("mean", F.col("units") / share)
    total = F.sum("units")
    explained = F.sum(F.col("units") * F.col("mean"))
    between = (explained - total * total / max(days, 1)) / (WEEK - 1)
    within = (F.sum("squares") - explained) / max(days - WEEK, 1)
    trust = F.when(between > within, 1 - within / between).otherwise(0.0) if days > 2 * WEEK else F.lit(0.0)
    return by_weekday.groupBy("categoria").agg(
        (total / max(days, 1)).alias("mean"),
        F.map_from_entries(F.collect_list(F.struct("k", "mean"))).alias("weekdays"),
        trust.alias("trust"),
    )


def demand_forecast(lines: DataFrame) -> DataFrame:
    """Units each store will sell per category and day over the coming week.

    The week up to the latest sale is forecast too, from the lines before it
    only, and stands beside the real sales to show how good the forecasts are.
    A forecast is the pair's mean daily units (days without sales count as 0)
    times the category's pattern over the week, as far as that can be trusted.
    """
    pair = ["tienda_id", "categoria"]
    day = F.to_date(sale_date(checked=True))
    daily = checkpointed(lines.groupBy(*pair, day.alias("fecha")).agg(F.sum("cantidad").alias("unidades")))
    first, last = daily.agg(F.min("fecha"), F.max("fecha")).first()
    first, last = first or date(1970, 1, 1), last or date(1970, 1, 1)  # an empty table has no pairs anyway
    days = (last - first).days + 1
    recent = F.col("fecha") > F.lit(last - timedelta(WEEK))
    # one row per pair, with the real units of the last week's days
    pairs = daily.groupBy(*pair).agg(
        F.sum(F.when(~recent, F.col("unidades"))).alias("earlier"),
        F.sum("unidades").alias("all"),
        F.map_from_entries(F.collect_list(F.when(recent, F.struct("fecha", "unidades")))).alias("real"),
    )

    def week(start: date, known_days: int, units: str, real: Column) -> DataFrame:
        pattern = _weekly_pattern(daily, first, known_days).withColumnRenamed("categoria", "_c")
        dates = F.sequence(F.lit(start), F.lit(start + timedelta(WEEK - 1)))
        rows = pairs.join(pattern, F.col("categoria").eqNullSafe(F.col("_c")), "left").withColumn("fecha", F.explode(dates))
        weekday = F.pmod(F.datediff("fecha", F.lit(first)), F.lit(WEEK))
        on_day = F.coalesce(F.try_element_at("weekdays", weekday), F.lit(0.0)) / F.col("mean")
        level = F.col(units) / max(known_days, 1)
        forecast = level * (1 + F.col("trust") * (on_day - 1))
        return rows.select(*pair, "fecha", real.alias("unidades_reales"), F.coalesce(forecast, F.lit(0.0)).alias("unidades_previstas"))

    sold = F.coalesce(F.try_element_at("real", F.col("fecha")), F.lit(0).cast("long"))
    past = week(last - timedelta(WEEK - 1), days - WEEK, "earlier", sold)
    return past.unionByName(week(last + timedelta(1), days, "all", F.lit(None).cast("long")))


def gold_report_history(sales: DataFrame) -> DataFrame:
    """The store-by-category report as it stood after each upload day.

    Takes raw lines with ``archivo``; lines whose key has no upload time are left
    out. A receipt counts from the first day on which one of its lines came in,
    so each day adds its new receipts and revenue to those of the days before.
    """
    pair = ["tienda_id", "categoria"]
    files = upload_times(sales).where("_up_secs is not null").select("archivo", F.to_date("fecha_subida").alias("fecha_carga"))
    lines = sales.join(files, "archivo")
    receipts = lines.groupBy(*pair, "ticket_id").agg(F.min("fecha_carga").alias("fecha_carga"))
    receipts = receipts.groupBy(*pair, "fecha_carga").agg(F.count(F.lit(1)).alias("new"), F.lit(0).cast("long").alias("parts"))
    revenue = lines.groupBy(*pair, "fecha_carga").agg(
        F.lit(0).cast("long").alias("new"), F.coalesce(F.sum(line_parts()), F.lit(0)).alias("parts")
    )
    added = receipts.unionByName(revenue).groupBy(*pair, "fecha_carga").agg(F.sum("new").alias("new"), F.sum("parts").alias("parts"))
    order = Window.partitionBy(*pair).orderBy("fecha_carga")
    last = files.agg(F.max("fecha_carga")).first()[0]
    until = F.coalesce(F.date_sub(F.lead("fecha_carga").over(order), 1), F.lit(last))
    stood = added.select(
        F.sequence("fecha_carga", until).alias("days"),
        *pair,
        parts_to_euros(F.sum("parts").over(order)).alias("ingresos_totales"),
        F.sum("new").over(order).alias("total_tickets"),
    )
    stood = stood.select(F.explode("days").alias("fecha_carga"), *pair, "ingresos_totales", "total_tickets")
    return stood.join(files.select("fecha_carga").distinct(), "fecha_carga", "left_semi")


GOLD_REPORT_HISTORY_SQL = r"""
WITH v AS (
  SELECT *, CAST(strptime(regexp_extract(archivo, '(^|/)ventas_super_([0-9]{8})_[0-9]{6}\.parquet$', 2), '%Y%m%d') AS DATE) AS d
  FROM ventas WHERE regexp_matches(archivo, '(^|/)ventas_super_[0-9]{8}_[0-9]{6}\.parquet$'))
SELECT days.d AS fecha_carga, tienda_id, categoria,
       CAST(coalesce(sum(CAST(round(precio_unitario * 100000) AS BIGINT) * cantidad), 0) AS DOUBLE) / 100000 AS ingresos_totales,
       count(DISTINCT ticket_id) + CAST(bool_or(ticket_id IS NULL) AS BIGINT) AS total_tickets
FROM (SELECT DISTINCT d FROM v) days JOIN v ON v.d <= days.d GROUP BY ALL
"""
