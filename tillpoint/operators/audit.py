"""Audits of the raw layer and of its consistency with the gold report.

These answer "can the report be trusted?": counts of bad lines, lines and
receipts with unreadable times, repeated lines, re-used receipt numbers,
re-uploaded batch files, labels missing from the catalogue, late receipts,
and the revenue check between the raw layer and the stored report.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.labels import is_blank
from tillpoint.functions.money import (
    as_amount_decimal,
    round_half_away,
    decimal_rounded,
    euros_rounded,
    PARTS_PER_EURO,
    line_parts,
    parts_to_cents_rounded,
)
from tillpoint.functions.times import is_bad_time, is_valid_time, sale_date, wall_clock_seconds
from tillpoint.schemas import SALES_COLUMNS, SALES_WITH_FILE_COLUMNS
from tillpoint.sources.fs import broadcast_if_small, checkpointed

# Largest per-file table (one row per batch file) broadcast to the raw lines.
MAX_BROADCAST_FILES = 1_000_000
# Largest per-label table (one row per distinct product label) broadcast to the raw lines.
MAX_BROADCAST_LABELS = 1_000_000
# Most line hashes (8 bytes each) broadcast to the raw lines.
MAX_BROADCAST_HASHES = 5_000_000


def bronze_row_count(sales: DataFrame) -> DataFrame:
    """Total number of raw lines, repeats and all-null rows included."""
    return sales.agg(F.count(F.lit(1)).alias("total_filas_bronze"))


BRONZE_ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_filas_bronze FROM ventas"


def invalid_line_count(sales: DataFrame, include_nulls: bool = False) -> DataFrame:
    """Lines with a non-positive unit price or quantity.

    By default this follows SQL three-valued logic, so a null price counts
    only when the quantity is <= 0 and vice versa. ``include_nulls`` also
    counts lines with a missing price or quantity.
    """
    p, q = F.col("precio_unitario"), F.col("cantidad")
    if include_nulls:
        bad = p.isNull() | (p <= 0) | q.isNull() | (q <= 0)
    else:
        bad = (p <= 0) | (q <= 0)
    return sales.agg(F.count_if(F.coalesce(bad, F.lit(False))).alias("errores"))


INVALID_LINE_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS errores FROM ventas WHERE precio_unitario <= 0 OR cantidad <= 0
"""

INVALID_LINE_COUNT_WITH_NULLS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS errores FROM ventas
WHERE precio_unitario IS NULL OR precio_unitario <= 0 OR cantidad IS NULL OR cantidad <= 0
"""


def bronze_rows_on_date(sales: DataFrame, fecha: str | None = None) -> DataFrame:
    """Lines sold on one calendar date ('yyyy-MM-dd').

    By default the date is the data's "today": the latest date among valid
    sale times. Lines are counted per date in one pass and the wanted date's
    count is picked from that small table. Null or malformed times never count.
    """
    per_day = (
        sales.where(is_valid_time("timestamp"))
        .select(sale_date("timestamp", checked=True).alias("_d"))
        .groupBy("_d")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    if fecha is not None:
        per_day = per_day.where(F.col("_d") == F.lit(fecha))
    return per_day.agg(F.coalesce(F.max_by("_n", "_d"), F.lit(0)).alias("total_filas"))


BRONZE_ROWS_ON_DATE_SQL = """
WITH v AS (
  SELECT substr(timestamp, 1, 10) AS d FROM ventas
  WHERE regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT CAST(count(*) AS BIGINT) AS total_filas FROM v WHERE d = (SELECT max(d) FROM v)
"""


def batch_quality_report(sales: DataFrame) -> DataFrame:
    """Per batch file: line count and the count of each kind of defect.

    Defects are counted per file directly, with partial sums before the
    shuffle; repeats come from :func:`repeated_line_groups`.
    """
    p, q = F.col("precio_unitario"), F.col("cantidad")
    files = sales.groupBy("archivo").agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_if(F.col("ticket_id").isNull()).alias("ticket_nulo"),
        F.count_if(is_bad_time("timestamp")).alias("fecha_invalida"),
        F.count_if(p.isNull()).alias("precio_nulo"),
        F.count_if(p <= 0).alias("precio_no_positivo"),
        F.count_if(q.isNull()).alias("cantidad_nula"),
        F.count_if(q <= 0).alias("cantidad_no_positiva"),
    )
    repeats = repeated_line_groups(sales).groupBy(F.col("archivo").alias("_file")).agg(
        F.sum(F.col("veces") - 1).alias("_repeats")
    )
    return files.join(repeats, F.col("archivo").eqNullSafe(F.col("_file")), "left").select(
        *files.columns, F.coalesce("_repeats", F.lit(0)).alias("filas_repetidas")
    )


_VALID_TIME_SQL = (
    "(regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "AND try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"
)

BATCH_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT archivo, count(*) AS n FROM (SELECT DISTINCT * FROM ventas) GROUP BY archivo)
SELECT v.archivo,
       CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE ticket_id IS NULL) AS BIGINT) AS ticket_nulo,
       CAST(count(*) FILTER (WHERE timestamp IS NULL OR NOT coalesce({_VALID_TIME_SQL}, false))
            AS BIGINT) AS fecha_invalida,
       CAST(count(*) FILTER (WHERE precio_unitario IS NULL) AS BIGINT) AS precio_nulo,
       CAST(count(*) FILTER (WHERE precio_unitario <= 0) AS BIGINT) AS precio_no_positivo,
       CAST(count(*) FILTER (WHERE cantidad IS NULL) AS BIGINT) AS cantidad_nula,
       CAST(count(*) FILTER (WHERE cantidad <= 0) AS BIGINT) AS cantidad_no_positiva,
       CAST(count(*) - any_value(d.n) AS BIGINT) AS filas_repetidas
FROM ventas v JOIN d ON v.archivo = d.archivo
GROUP BY v.archivo
"""


def malformed_timestamp_lines(sales: DataFrame) -> DataFrame:
    """Receipts whose sale time is missing or unreadable, with their line counts."""
    keys = ["archivo", "ticket_id", "tienda_id", "timestamp"]
    return (
        sales.where(is_bad_time("timestamp"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("lineas"))
    )


MALFORMED_TIMESTAMP_LINES_SQL = f"""
SELECT archivo, ticket_id, tienda_id, timestamp, CAST(count(*) AS BIGINT) AS lineas
FROM ventas
WHERE timestamp IS NULL OR NOT coalesce({_VALID_TIME_SQL}, false)
GROUP BY ALL
"""


# Quarantine rules in the order they are checked: reason, broken when.
QUARANTINE_RULES = [
    ("ticket_nulo", "ticket_id is null"),
    ("fecha_invalida", "timestamp is null or not a valid yyyy-MM-dd HH:mm:ss time"),
    ("tienda_nula", "tienda_id is null or only white space"),
    ("producto_nulo", "producto is null or only white space"),
    ("precio_invalido", "precio_unitario is null or <= 0"),
    ("cantidad_invalida", "cantidad is null or <= 0"),
]


def quarantine_reason() -> Column:
    """The first quarantine rule a raw line breaks, or null for a usable line."""
    p, q = F.col("precio_unitario"), F.col("cantidad")
    checks = [
        F.col("ticket_id").isNull(),
        is_bad_time("timestamp"),
        is_blank("tienda_id"),
        is_blank("producto"),
        p.isNull() | (p <= 0),
        q.isNull() | (q <= 0),
    ]
    reason = None
    for (name, _), broken in zip(QUARANTINE_RULES, checks):
        reason = F.when(broken, F.lit(name)) if reason is None else reason.when(broken, F.lit(name))
    return reason


def quarantine_invalid_lines(sales: DataFrame) -> DataFrame:
    """Every raw line with ``motivo``: the first rule it breaks, null if usable.

    Labels are not otherwise judged, so case and spacing variants are usable.
    """
    return sales.withColumn("motivo", quarantine_reason())


def quarantine_report(sales: DataFrame) -> DataFrame:
    """Per batch file and quarantine reason: how many lines break that rule first.

    Usable lines are left out, so a clean file has no rows; tracks upload
    quality file by file.
    """
    flagged = sales.select("archivo", quarantine_reason().alias("motivo"))
    return (
        flagged.where(F.col("motivo").isNotNull())
        .groupBy("archivo", "motivo")
        .agg(F.count(F.lit(1)).alias("lineas"))
    )


_QUARANTINE_REASON_SQL = r"""
CASE WHEN ticket_id IS NULL THEN 'ticket_nulo'
     WHEN NOT coalesce(""" + _VALID_TIME_SQL + r""", false) THEN 'fecha_invalida'
     WHEN tienda_id IS NULL OR regexp_full_match(tienda_id, '[\s\x{85}\x{1c}-\x{1f}\p{Z}]*')
         THEN 'tienda_nula'
     WHEN producto IS NULL OR regexp_full_match(producto, '[\s\x{85}\x{1c}-\x{1f}\p{Z}]*')
         THEN 'producto_nulo'
     WHEN precio_unitario IS NULL OR precio_unitario <= 0 THEN 'precio_invalido'
     WHEN cantidad IS NULL OR cantidad <= 0 THEN 'cantidad_invalida'
END"""

QUARANTINE_INVALID_LINES_SQL = f"SELECT *, {_QUARANTINE_REASON_SQL} AS motivo FROM ventas"

QUARANTINE_REPORT_SQL = rf"""
SELECT archivo,
       CASE WHEN ticket_id IS NULL THEN 'ticket_nulo'
            WHEN NOT coalesce({_VALID_TIME_SQL}, false) THEN 'fecha_invalida'
            WHEN tienda_id IS NULL OR regexp_full_match(tienda_id, '[\s\x{{85}}\x{{1c}}-\x{{1f}}\p{{Z}}]*')
                THEN 'tienda_nula'
            WHEN producto IS NULL OR regexp_full_match(producto, '[\s\x{{85}}\x{{1c}}-\x{{1f}}\p{{Z}}]*')
                THEN 'producto_nulo'
            WHEN precio_unitario IS NULL OR precio_unitario <= 0 THEN 'precio_invalido'
            WHEN cantidad IS NULL OR cantidad <= 0 THEN 'cantidad_invalida'
       END AS motivo,
       CAST(count(*) AS BIGINT) AS lineas
FROM ventas GROUP BY 1, 2 HAVING motivo IS NOT NULL
"""


def price_outliers(sales: DataFrame, factor: float = 10.0, accuracy: int = 10_000) -> DataFrame:
    """Lines whose unit price is more than ``factor`` times their product's median.

    Catches keying errors such as 9999.99. The median is taken per product
    label as stored, over its positive prices, with ``percentile_approx``: a
    mergeable sketch of bounded size per product (exact for products with
    fewer lines than ``accuracy``), so a product holding a large share of
    all lines is never gathered in one task. The per-product medians are
    written once and broadcast behind a size check, so lines are never
    shuffled by product. Lines without a product label are not judged.
    Output: the lines with ``mediana_producto``.
    """
    medians = (
        sales.where((F.col("precio_unitario") > 0) & F.col("producto").isNotNull())
        .groupBy("producto")
        .agg(F.percentile_approx("precio_unitario", 0.5, accuracy).alias("mediana_producto"))
    )
    medians = broadcast_if_small(checkpointed(medians), MAX_BROADCAST_LABELS)
    joined = sales.join(medians, "producto")
    return joined.where(
        F.col("precio_unitario") > F.col("mediana_producto") * F.lit(factor)
    ).select(*sales.columns, "mediana_producto")


def ticket_id_collisions(sales: DataFrame) -> DataFrame:
    """Receipt numbers seen with more than one (store, sale time) pair.

    ``variantes`` is the number of distinct pairs (nulls equal) and
    ``lineas`` the number of lines carrying the id.
    """
    pairs = (
        sales.where(F.col("ticket_id").isNotNull())
        .groupBy("ticket_id", "tienda_id", "timestamp")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    ids = pairs.groupBy("ticket_id").agg(
        F.count(F.lit(1)).alias("variantes"), F.sum("_n").alias("lineas")
    )
    return ids.where(F.col("variantes") >= 2)


TICKET_ID_COLLISIONS_SQL = """
SELECT ticket_id, CAST(count(*) AS BIGINT) AS variantes, CAST(sum(n) AS BIGINT) AS lineas
FROM (SELECT ticket_id, tienda_id, timestamp, count(*) AS n FROM ventas
      WHERE ticket_id IS NOT NULL GROUP BY ALL)
GROUP BY ticket_id HAVING count(*) >= 2
"""


def repeated_line_groups(sales: DataFrame) -> DataFrame:
    """Groups of identical lines (all eight columns, file included) stored more than once.

    Only a hash of each line is shuffled at first. The few lines whose hash
    occurs again are then grouped by their columns, so the result is exact.
    """
    hashed = sales.withColumn("_line", F.xxhash64(*_null_safe_row(SALES_WITH_FILE_COLUMNS)))
    again = hashed.groupBy("_line").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2").select("_line")
    again = broadcast_if_small(checkpointed(again), MAX_BROADCAST_HASHES)
    groups = hashed.join(again, "_line", "left_semi").groupBy(*SALES_WITH_FILE_COLUMNS)
    return groups.agg(F.count(F.lit(1)).alias("veces")).where(F.col("veces") >= 2)


REPEATED_LINE_GROUPS_SQL = """
SELECT *, CAST(count(*) AS BIGINT) AS veces FROM ventas GROUP BY ALL HAVING count(*) >= 2
"""


def unknown_products(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """(product, category) labels that do not exactly match a catalogue pair.

    The raw labels are aggregated first, so the anti-join only sees one row
    per distinct pair.
    """
    pairs = sales.groupBy("producto", "categoria").agg(F.count(F.lit(1)).alias("lineas"))
    known = catalog.select("producto", "categoria")
    return pairs.join(known, ["producto", "categoria"], "left_anti")


UNKNOWN_PRODUCTS_SQL = """
SELECT v.producto, v.categoria, CAST(count(*) AS BIGINT) AS lineas
FROM ventas v
WHERE NOT EXISTS (SELECT 1 FROM catalogo c
                  WHERE c.producto = v.producto AND c.categoria = v.categoria)
GROUP BY ALL
"""

# Batch files carry their upload time in their name.
BATCH_KEY_TIME = r"(?:^|/)ventas_super_([0-9]{8}_[0-9]{6})\.parquet\z"


def upload_time_text(archivo: Column | str = "archivo") -> Column:
    """A batch key's upload time as 'yyyy-MM-dd HH:mm:ss' text, null without the pattern."""
    key = F.col(archivo) if isinstance(archivo, str) else archivo
    stamp = F.regexp_extract(key, BATCH_KEY_TIME, 1)
    text = F.regexp_replace(
        stamp, r"^([0-9]{4})([0-9]{2})([0-9]{2})_([0-9]{2})([0-9]{2})([0-9]{2})$", "$1-$2-$3 $4:$5:$6"
    )
    return F.when(stamp != "", text)


def upload_times(sales: DataFrame) -> DataFrame:
    """One row per batch file: ``archivo``, ``_up_secs`` (upload wall-clock
    seconds, null without the key pattern) and ``fecha_subida`` (upload date).

    Written once (one row per file) and broadcast when small: the key
    patterns run once per file, and filters on these columns can never be
    pushed down into a scan of the raw lines.
    """
    files = (
        sales.select("archivo")
        .distinct()
        .select("archivo", upload_time_text("archivo").alias("_up"))
        .select(
            "archivo",
            wall_clock_seconds("_up").alias("_up_secs"),
            F.substring("_up", 1, 10).alias("fecha_subida"),
        )
    )
    return broadcast_if_small(checkpointed(files), MAX_BROADCAST_FILES)


def late_receipts(sales: DataFrame, max_delay_minutes: int = 1440) -> DataFrame:
    """Receipts that reached the raw layer more than a day after the sale.

    The upload time is read from the batch key, once per distinct file (see
    :func:`upload_times`); both times are store wall-clock readings, so the
    delay is plain clock arithmetic. ``retraso_minutos`` is the delay in whole minutes, rounded down.
    """
    receipts = (
        sales.where(F.col("ticket_id").isNotNull() & is_valid_time("timestamp"))
        .select("archivo", "ticket_id", "timestamp")
        .distinct()
    )
    files = upload_times(sales).select("archivo", "_up_secs")
    delay = F.col("_up_secs") - wall_clock_seconds("timestamp", checked=True)
    late = receipts.join(files, "archivo").withColumn("_delay", delay)
    return late.where(F.col("_delay") > max_delay_minutes * 60).select(
        "archivo",
        "ticket_id",
        "timestamp",
        F.floor(F.col("_delay") / 60).cast("long").alias("retraso_minutos"),
    )


def late_share_by_store(sales: DataFrame, max_delay_minutes: int = 1440) -> DataFrame:
    """Per store and upload day: receipts, late receipts and the late share.

    A receipt is a distinct (archivo, tienda_id, ticket_id, timestamp) with a
    ticket id, a valid sale time and an upload time in its batch key;
    ``fecha_subida`` is the upload date, and a receipt is late when it was
    uploaded more than a day after the sale. ``cuota_tardia`` is late over
    all receipts, rounded half away from zero to four decimals.
    """
    receipts = (
        sales.where(F.col("ticket_id").isNotNull() & is_valid_time("timestamp"))
        .select("archivo", "tienda_id", "ticket_id", "timestamp")
        .distinct()
    )
    files = upload_times(sales).where(F.col("_up_secs").isNotNull())
    delay = F.col("_up_secs") - wall_clock_seconds("timestamp", checked=True)
    dated = receipts.join(files, "archivo")
    late = F.coalesce(delay > max_delay_minutes * 60, F.lit(False))
    per_day = dated.groupBy("tienda_id", "fecha_subida").agg(
        F.count(F.lit(1)).alias("recibos"),
        F.count_if(late).alias("recibos_tardios"),
    )
    return per_day.withColumn(
        "cuota_tardia",
        round_half_away(F.col("recibos_tardios") * 10000, F.col("recibos")).cast("double") / 10000,
    )


LATE_SHARE_BY_STORE_SQL = f"""
WITH r AS (
  SELECT DISTINCT archivo, tienda_id, ticket_id, timestamp FROM ventas
  WHERE ticket_id IS NOT NULL AND coalesce({_VALID_TIME_SQL}, false)
), f AS (
  SELECT archivo,
         try_strptime(regexp_extract(archivo, '(?:^|/)ventas_super_([0-9]{{8}}_[0-9]{{6}})\\.parquet$', 1),
                      '%Y%m%d_%H%M%S') AS up
  FROM (SELECT DISTINCT archivo FROM ventas)
), d AS (
  SELECT r.tienda_id, strftime(f.up, '%Y-%m-%d') AS fecha_subida,
         date_diff('second', CAST(r.timestamp AS TIMESTAMP), f.up) > 86400 AS late
  FROM r JOIN f ON r.archivo = f.archivo WHERE f.up IS NOT NULL
)
SELECT tienda_id, fecha_subida, CAST(count(*) AS BIGINT) AS recibos,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS recibos_tardios,
       CAST((2 * 10000 * count(*) FILTER (WHERE late) + count(*)) // (2 * count(*)) AS DOUBLE) / 10000
           AS cuota_tardia
FROM d GROUP BY ALL
"""


LATE_RECEIPTS_SQL = f"""
WITH v AS (
  SELECT archivo, ticket_id, timestamp,
         try_strptime(regexp_extract(archivo, '(?:^|/)ventas_super_([0-9]{{8}}_[0-9]{{6}})\\.parquet$', 1),
                  '%Y%m%d_%H%M%S') AS up,
         CAST(timestamp AS TIMESTAMP) AS ts
  FROM ventas
  WHERE ticket_id IS NOT NULL AND coalesce({_VALID_TIME_SQL}, false)
    AND regexp_matches(archivo, '(?:^|/)ventas_super_[0-9]{{8}}_[0-9]{{6}}\\.parquet$')
)
SELECT DISTINCT archivo, ticket_id, timestamp,
       CAST(floor(date_diff('second', ts, up) / 60) AS BIGINT) AS retraso_minutos
FROM v WHERE up IS NOT NULL AND date_diff('second', ts, up) > 86400
"""


def reconcile_layers(sales: DataFrame, gold: DataFrame, grain: str = "legacy") -> DataFrame:
    """Revenue check between the raw layer and the stored gold report.

    ``grain="legacy"`` joins raw store totals to gold cells on the store
    alone, as the chain's original audit query does: a store's whole
    revenue is compared with each category cell. Gold cells of one store
    with equal revenue merge into one row whose raw total is multiplied by
    their number, so the raw side is aggregated before the join instead of
    fanning each line out to every cell.

    ``grain="cell"`` compares each (store, category) cell, nulls matching
    nulls, with a missing side counting as 0 in the difference.
    """
    if grain == "legacy":
        return _reconcile_legacy(sales, gold)
    if grain == "cell":
        return _reconcile_cell(sales, gold)
    raise ValueError(f"unknown grain {grain!r}; use 'legacy' or 'cell'")


def _reconcile_legacy(sales: DataFrame, gold: DataFrame) -> DataFrame:
    store = F.col("tienda_id")
    raw = sales.where(store.isNotNull()).groupBy("tienda_id").agg(
        F.sum(line_parts()).alias("_parts")
    )
    cells = (
        gold.where(store.isNotNull())
        .groupBy("tienda_id", "ingresos_totales")
        .agg(F.count(F.lit(1)).alias("_cells"))
    )
    joined = raw.join(cells, "tienda_id", "inner")
    cents = parts_to_cents_rounded(F.col("_parts") * F.col("_cells"))
    computed = cents.cast("decimal(20,0)") * F.lit(0.01).cast("decimal(2,2)")
    return joined.select(
        "tienda_id",
        (cents.cast("double") / 100).alias("calculado_desde_bronze"),
        F.col("ingresos_totales").alias("guardado_en_gold"),
        decimal_rounded(computed - as_amount_decimal("ingresos_totales")).alias("diferencia"),
    ).orderBy(F.desc_nulls_last("diferencia"))


def _reconcile_cell(sales: DataFrame, gold: DataFrame) -> DataFrame:
    # Both sides are stacked and grouped on (store, category): grouping
    # matches nulls with nulls, and the raw side is partially aggregated
    # before the single shuffle, so no separate join exchange is needed.
    raw = sales.select(
        "tienda_id",
        "categoria",
        line_parts().alias("_parts"),
        F.lit(1).alias("_raw"),
        F.lit(None).cast("double").alias("_gold"),
        F.lit(None).cast("decimal(30,12)").alias("_gold_dec"),
    )
    stored = gold.select(
        "tienda_id",
        "categoria",
        F.lit(None).cast("long").alias("_parts"),
        F.lit(0).alias("_raw"),
        F.col("ingresos_totales").alias("_gold"),
        as_amount_decimal("ingresos_totales").alias("_gold_dec"),
    )
    cells = raw.unionByName(stored).groupBy("tienda_id", "categoria").agg(
        F.coalesce(F.sum("_parts"), F.lit(0)).alias("_parts"),
        F.max("_raw").alias("_raw"),
        F.max("_gold").alias("guardado_en_gold"),
        F.sum("_gold_dec").alias("_gold_dec"),
    )
    raw_amount = F.col("_parts").cast("decimal(22,0)") * F.lit(1 / PARTS_PER_EURO).cast("decimal(5,5)")
    return cells.select(
        "tienda_id",
        "categoria",
        F.when(F.col("_raw") == 1, euros_rounded("_parts")).alias("calculado_desde_bronze"),
        "guardado_en_gold",
        decimal_rounded(raw_amount - F.coalesce(F.col("_gold_dec"), F.lit(0))).alias("diferencia"),
    )


RECONCILE_LAYERS_LEGACY_SQL = """
WITH b AS (
  SELECT tienda_id, sum(CAST(round(precio_unitario * 1000) AS BIGINT) * cantidad) AS m
  FROM ventas WHERE tienda_id IS NOT NULL GROUP BY tienda_id
), g AS (
  SELECT tienda_id, ingresos_totales, count(*) AS c
  FROM informe_tiendas WHERE tienda_id IS NOT NULL GROUP BY ALL
), j AS (
  SELECT b.tienda_id, sign(m * c) * ((abs(m * c) + 5) // 10) AS cents, ingresos_totales
  FROM b JOIN g ON b.tienda_id = g.tienda_id
)
SELECT tienda_id,
       CAST(cents AS DOUBLE) / 100 AS calculado_desde_bronze,
       ingresos_totales AS guardado_en_gold,
       CAST(round(CAST(cents AS DECIMAL(20,0)) * 0.01
                  - CAST(CAST(ingresos_totales AS VARCHAR) AS DECIMAL(30,12)), 2) AS DOUBLE)
           AS diferencia
FROM j
"""

RECONCILE_LAYERS_CELL_SQL = """
WITH b AS (
  SELECT tienda_id, categoria,
         coalesce(sum(CAST(round(precio_unitario * 1000) AS BIGINT) * cantidad), 0) AS m
  FROM ventas GROUP BY ALL
)
SELECT CASE WHEN b.m IS NOT NULL THEN b.tienda_id ELSE g.tienda_id END AS tienda_id,
       CASE WHEN b.m IS NOT NULL THEN b.categoria ELSE g.categoria END AS categoria,
       CAST(sign(b.m) * ((abs(b.m) + 5) // 10) AS DOUBLE) / 100 AS calculado_desde_bronze,
       g.ingresos_totales AS guardado_en_gold,
       CAST(round(CAST(coalesce(b.m, 0) AS DECIMAL(22,0)) * 0.001
                  - coalesce(CAST(CAST(g.ingresos_totales AS VARCHAR) AS DECIMAL(30,12)), 0), 2)
            AS DOUBLE) AS diferencia
FROM b FULL OUTER JOIN informe_tiendas g
  ON b.tienda_id IS NOT DISTINCT FROM g.tienda_id AND b.categoria IS NOT DISTINCT FROM g.categoria
"""


FINGERPRINT = ["filas", "_f0", "_f1", "_f2", "_f3"]


def file_fingerprints(sales: DataFrame) -> DataFrame:
    """A fingerprint of each batch file's multiset of rows: ``archivo`` and the columns of ``FINGERPRINT``."""
    row_hash_a = F.xxhash64(*_null_safe_row(SALES_COLUMNS))
    row_hash_b = F.xxhash64(F.lit("b"), *_null_safe_row(SALES_COLUMNS))
    # Sums of the 32-bit halves are exact in a long (no wrap-around), so the
    # fingerprint is an order-free multiset hash computed with plain long sums.
    halves = []
    for h in (row_hash_a, row_hash_b):
        halves += [F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF))), F.sum(F.shiftrightunsigned(h, 32))]
    return sales.groupBy("archivo").agg(
        F.count(F.lit(1)).alias("filas"),
        *[c.alias(f"_f{i}") for i, c in enumerate(halves)],
    )


def reuploaded_batches(sales: DataFrame, listing: DataFrame) -> DataFrame:
    """Batch files whose lines duplicate another batch file.

    Two files are copies when their multisets of rows over the seven sales
    columns are equal and not empty. Each file gets a multiset fingerprint
    (row count plus order-free sums of two independent 64-bit row hashes),
    computed by one aggregation per file; files with equal fingerprints form
    a candidate copy set, whose earliest member (by upload time in the
    listing, then key) is the original. The per-file table (one row per
    file) and the candidates are checkpointed, as several steps read them.
    The result (one row per copy) is checkpointed too, so callers can
    broadcast it. Every candidate is then verified
    exactly against its original only, row group by row group, so the
    result never rests on a hash and no pairs within a set are formed.
    """
    files = file_fingerprints(sales)
    files = checkpointed(
        files.join(listing.select(F.col("clave").alias("archivo"), "modificado"), "archivo", "left")
    )
    fp = FINGERPRINT
    originals = files.groupBy(*fp).agg(
        F.min(F.struct(F.col("modificado").isNull().alias("_nul"), "modificado", "archivo"))
        .getField("archivo")
        .alias("archivo_original"),
        F.count(F.lit(1)).alias("_members"),
    )
    candidates = checkpointed(
        files.join(originals.where(F.col("_members") > 1), fp, "inner")
        .where(F.col("archivo") != F.col("archivo_original"))
        .select(F.col("archivo").alias("archivo_repetido"), "archivo_original", "filas")
    )
    bad = unequal_copies(sales, candidates)
    return checkpointed(candidates.join(bad, "archivo_repetido", "left_anti"))


def _null_safe_row(columns: list[str]) -> list[Column]:
    """Columns plus their null flags, so that rows differing only in where a
    null sits hash differently."""
    out: list[Column] = []
    for c in columns:
        out += [F.col(c), F.col(c).isNull()]
    return out


def unequal_copies(sales: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidate copies whose rows differ from their original's (mismatches).

    The rows of all candidate files and their originals are read in one
    pass (a semi-join with the small key set) and reduced to one row per
    (file, distinct row); each copy's groups are then matched with its
    original's groups.
    """
    pairs = candidates.select("archivo_repetido", "archivo_original")
    keys = broadcast_if_small(
        checkpointed(
            pairs.select(F.col("archivo_repetido").alias("archivo"))
            .unionByName(pairs.select(F.col("archivo_original").alias("archivo")))
            .distinct()
        ),
        MAX_BROADCAST_FILES,
    )
    groups = checkpointed(
        sales.join(keys, "archivo", "left_semi")
        .groupBy("archivo", *SALES_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    copy_rows = groups.withColumnRenamed("archivo", "archivo_repetido").join(pairs, "archivo_repetido")
    orig_rows = groups.select(
        F.col("archivo").alias("_o_archivo"),
        *[F.col(c).alias(f"_o_{c}") for c in SALES_COLUMNS],
        F.col("_n").alias("_m"),
    )
    cond = [F.col("archivo_original") == F.col("_o_archivo")] + [
        F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in SALES_COLUMNS
    ]
    matched = copy_rows.join(orig_rows, cond, "left")
    bad = matched.where(F.col("_m").isNull() | (F.col("_n") != F.col("_m")))
    return bad.select("archivo_repetido").distinct()


REUPLOADED_BATCHES_SQL = """
WITH f AS (
  SELECT archivo, list(struct_pack(ticket_id, timestamp, tienda_id, categoria, producto,
                                   precio_unitario, cantidad)
                       ORDER BY ticket_id, timestamp, tienda_id, categoria, producto,
                                precio_unitario, cantidad) AS rs,
         count(*) AS filas
  FROM ventas GROUP BY archivo
), k AS (
  SELECT f.*, l.modificado,
         first_value(f.archivo) OVER (PARTITION BY rs ORDER BY l.modificado NULLS LAST, f.archivo)
             AS archivo_original
  FROM f LEFT JOIN ficheros_bronze l ON l.clave = f.archivo
)
SELECT archivo AS archivo_repetido, archivo_original, CAST(filas AS BIGINT) AS filas
FROM k WHERE archivo <> archivo_original
"""
