"""End-to-end jobs over a lake root: plain compositions of the operators.

Each job raises on failure; only "no data yet" and per-row model failures
are tolerated. Jobs never change the session's configuration.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillpoint.functions.money import plain_amount
from tillpoint.operators.cleaning import clean_report, flag_lines
from tillpoint.operators.enrich import ChatClient, complete_text, review_prompts, review_records
from tillpoint.operators.reports import (
    dashboard_kpis,
    dashboard_kpis_formatted,
    gold_store_report,
    store_detail,
    store_list,
    store_ranking,
    top_products,
)
from tillpoint.plans.incremental import GoldState, cells_to_gold
from tillpoint.schemas import (
    BRONZE_DIR,
    CHECKED_LINES_DIR,
    CLEAN_GOLD_DIR,
    GOLD_DIR,
)
from tillpoint.sources.fs import LakeFS, escape_glob, join_path
from tillpoint.sources.lake import (
    append_bronze,
    check_bronze_schemas,
    register_views,
    scan_bronze,
    scan_batches,
    scan_gold,
    withdrawn_batches,
    write_gold,
    views_registered,
    publish_reviews,
    scan_reviews,
    snapshot_path,
    switch_to,
    published_path,
    write_snapshot,
)
from tillpoint.sources.listing import bronze_files_to_read


def refresh_gold(spark: SparkSession, root: str, check_schemas: bool = True) -> DataFrame | None:
    """Rebuild the gold report from every raw batch file and publish it.

    Fails if a batch file's columns or types differ from the sales schema
    (``check_schemas=False`` skips reading every file's footer, for layers
    whose writers are trusted, such as ones fed only by ``append_bronze``).
    With no raw batch files the previous report stays as it was. When the
    lake's SQL views are registered in the session for this root, they are
    registered again so that they show the new files and report. Returns the published
    report read back (``None`` if there is none at all).
    """
    if not LakeFS(spark, root).has_file(join_path(root, BRONZE_DIR), ".parquet"):
        return scan_gold(spark, root)
    if check_schemas:
        check_bronze_schemas(spark, root)
    published = write_gold(gold_store_report(scan_bronze(spark, root)), root)
    if views_registered(spark, root):
        register_views(spark, root)
    return published


def refresh_reviews(
    spark: SparkSession,
    root: str,
    client_factory: Callable[[], ChatClient],
    k: int = 5,
    as_of: str | None = None,
    max_partitions: int | None = None,
) -> DataFrame | None:
    """Ask the model for a review of each of the k most frequent products.

    Stores the successful reviews in place of the older ones; with no sales
    or no successful call nothing is written. Returns the stored reviews.
    """
    _write_new_reviews(spark, root, client_factory, k, as_of, max_partitions)
    return scan_reviews(spark, root)


def _write_new_reviews(
    spark: SparkSession,
    root: str,
    client_factory: Callable[[], ChatClient],
    k: int,
    as_of: str | None = None,
    max_partitions: int | None = None,
) -> int:
    """Store the reviews of a refresh; returns how many were written."""
    if not LakeFS(spark, root).exists(join_path(root, BRONZE_DIR)):
        return 0
    prompts = review_prompts(top_products(scan_bronze(spark, root), k))
    replies = complete_text(prompts, client_factory, max_partitions=max_partitions)
    return publish_reviews(review_records(replies, as_of), root)


STEP_SCHEMA = StructType([StructField("paso", StringType()), StructField("filas", LongType())])


def refresh_all(
    spark: SparkSession,
    root: str,
    batch: DataFrame,
    client_factory: Callable[[], ChatClient] | None = None,
    k: int = 5,
) -> DataFrame:
    """Ingest a batch, refresh reviews when a client is given, rebuild gold.

    Returns one row per step (paso, filas) in run order: rows appended,
    reviews written (0 without a client) and rows of the rebuilt report.
    A failing step raises and later steps do not run.
    """
    appended = append_bronze(batch, root)
    reviews = _write_new_reviews(spark, root, client_factory, k) if client_factory is not None else 0
    gold = refresh_gold(spark, root)
    gold_rows = 0 if gold is None else gold.count()
    return spark.createDataFrame(
        [("ingest", appended), ("reviews", reviews), ("gold", gold_rows)], STEP_SCHEMA
    )


@dataclass
class Dashboard:
    """What the dashboard shows, each part a DataFrame over the published report."""

    kpis: DataFrame
    kpis_formatted: DataFrame
    ranking: DataFrame
    stores: DataFrame
    detail: DataFrame | None

    def as_frame(self) -> DataFrame:
        """All parts in one long table: seccion, tienda_id, categoria, valor, total_tickets.

        Amounts are plain decimal text; only the store detail has ``total_tickets``.
        """
        k = self.kpis_formatted.select(
            F.stack(
                F.lit(3),
                F.lit("ingresos_totales"), F.col("ingresos_totales"),
                F.lit("tickets_procesados"), F.col("tickets_procesados"),
                F.lit("tiendas_activas"), F.col("tiendas_activas"),
            ).alias("categoria", "valor")
        ).select(F.lit("kpi").alias("seccion"), F.lit(None).cast("string").alias("tienda_id"), "categoria", "valor")
        r = self.ranking.select(
            F.lit("ranking").alias("seccion"), "tienda_id", F.lit(None).cast("string").alias("categoria"),
            plain_amount("ingresos_totales").alias("valor"),
        )
        s = self.stores.select(
            F.lit("tiendas").alias("seccion"), "tienda_id", F.lit(None).cast("string").alias("categoria"),
            F.lit(None).cast("string").alias("valor"),
        )
        parts = [k, r, s]
        if self.detail is not None:
            parts.append(
                self.detail.select(
                    F.lit("detalle").alias("seccion"), "tienda_id", "categoria",
                    plain_amount("ingresos_totales").alias("valor"), "total_tickets",
                )
            )
        out = parts[0].withColumn("total_tickets", F.lit(None).cast("long"))
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return out


def dashboard_read(spark: SparkSession, root: str, store: str | None = None) -> Dashboard | None:
    """Read the published report and derive the dashboard's parts.

    ``None`` when no report has been published yet. Without ``store`` the
    detail shows the first store of the picker.
    """
    gold = scan_gold(spark, root)
    if gold is None:
        return None
    stores = store_list(gold)
    if store is None:
        first = stores.where(F.col("tienda_id").isNotNull()).limit(1).collect()
        store = first[0].tienda_id if first else None
    return Dashboard(
        kpis=dashboard_kpis(gold),
        kpis_formatted=dashboard_kpis_formatted(gold),
        ranking=store_ranking(gold),
        stores=stores,
        detail=store_detail(gold, store) if store is not None else None,
    )


def write_quarantine(flagged: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write usable lines and quarantined lines (with ``motivo``) as two tables.

    Both are parts of one snapshot, so readers get both tables of a run or
    neither. Returns them read back; together they hold every input line.
    """
    spark = flagged.sparkSession
    held = F.col("motivo").isNotNull()
    snapshot = write_snapshot(flagged, root, CHECKED_LINES_DIR, {"cuarentena=false": ~held, "cuarentena=true": held})
    switch_to(spark, root, CHECKED_LINES_DIR, snapshot)
    return read_quarantine(spark, root)


def _checked_parts(path: str) -> tuple[str, str]:
    return join_path(path, "cuarentena=false"), join_path(path, "cuarentena=true")


def read_quarantine(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame] | None:
    """The stored usable lines and quarantined lines, or ``None`` when there are none yet."""
    path = published_path(spark, root, CHECKED_LINES_DIR)
    if path is None:
        return None
    clean, held = (spark.read.parquet(escape_glob(part)) for part in _checked_parts(path))
    return clean.drop("motivo"), held


def refresh_clean_gold(
    spark: SparkSession, sales: DataFrame, catalog: DataFrame, listing: DataFrame, root: str
) -> DataFrame:
    """Clean raw lines, quarantine the rest, and publish the cleaned report.

    Lines of re-uploaded copies and lines breaking a quarantine rule go to
    the quarantine table with their reason; the usable lines are written as
    their own table and the cleaned report is computed from it and published
    as a separate gold table.
    """
    clean, _ = write_quarantine(flag_lines(sales, listing), root)
    return write_gold(clean_report(clean, catalog), root, CLEAN_GOLD_DIR)


def incremental_gold_merge(
    spark: SparkSession,
    root: str,
    listing: DataFrame,
    state_root: str,
    max_files: int | None = None,
) -> DataFrame | None:
    """Fold newly arrived raw batch files into the stored report.

    Takes the readable batch files of the listing not processed yet, oldest
    first (by modification time, then key), at most ``max_files`` of them,
    folds their lines into the incremental state (see
    :mod:`tillpoint.plans.incremental`) and publishes the report. A run
    interrupted after planning its files is finished with the same files on
    the next call, and one interrupted before publishing is published then; a
    call with nothing new changes nothing. SQL views of the lake that the
    session has are registered again. Returns the published report.
    """
    state = GoldState(spark, state_root)
    state.claim("batch-files")
    run = state.last_committed() + 1
    planned = state.planned_files(run)
    gone = withdrawn_batches(spark, root)
    if planned is None:
        todo = bronze_files_to_read(listing).join(
            listing.select("clave", "modificado"), "clave"
        ).join(state.processed_files(), "clave", "left_anti").join(gone, "clave", "left_anti")
        todo = todo.orderBy(F.asc_nulls_last("modificado"), "clave")
        if max_files is not None:
            todo = todo.limit(max_files)
        if todo.isEmpty():
            return scan_gold(spark, root) if state.is_published() else publish_cells(spark, root, state)
        state.plan_files(todo, run)
        planned = state.planned_files(run)
    state.fold(scan_batches(spark, root, planned), run)
    return publish_cells(spark, root, state)


def publish_cells(spark: SparkSession, root: str, state: GoldState) -> DataFrame:
    """Publish the report of the state's last committed step and note that it is out."""
    gold = write_gold(cells_to_gold(state.cells()), root, GOLD_DIR)
    state.mark_published()
    if views_registered(spark, root):
        register_views(spark, root)
    return gold
