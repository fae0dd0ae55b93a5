"""Jobs that reorganise the raw layer: packing small batches, and withdrawing batches uploaded by mistake.

Neither job rewrites or removes a batch file. Both write what they need beside
the raw layer and then publish, in one step, a new list of batches that are not
read from their own file any more. Readers follow that list, so a job that stops
at any point leaves the raw layer as it was before or as it is afterwards. The
files of the batches listed there can be removed by the lake's owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.operators.reports import gold_store_report
from tillpoint.plans.incremental import GoldState
from tillpoint.plans.jobs import publish_cells
from tillpoint.schemas import PACKED_DIR, SALES_WITH_FILE, SET_ASIDE, SET_ASIDE_DIR, WITHDRAWN_DIR
from tillpoint.sources.fs import LakeFS, escape_glob, join_path, run_id
from tillpoint.sources.lake import batch_files, publish_table, scan_batches, scan_bronze, scan_gold, set_aside, withdrawn_batches, write_gold

# Size that packed files aim at; batches of half that size or more stay as they are.
PACK_BYTES = 128 << 20


def compact_bronze(spark: SparkSession, root: str, pack_bytes: int = PACK_BYTES) -> DataFrame:
    """Gather the lines of small batch files in few larger files; returns the raw layer read back.

    Every line keeps its values and its ``archivo``, so no reader or report
    notices. Lines of one batch lie together in a file, which keeps reads of
    single batches short. Earlier packs that are still small are packed anew
    with the new batches. Incremental runs know batches by their keys and count
    none twice; streams follow the original files. With fewer than two small
    files nothing changes.
    """
    moved = set_aside(spark, root)
    known = spark.createDataFrame([], SET_ASIDE) if moved is None else moved
    small = batch_files(spark, root).join(known, "clave", "left_anti").where(F.col("tamano_bytes") < pack_bytes // 2)
    packs = {r.paquete: _folder_bytes(spark, root, r.paquete) for r in known.select("paquete").distinct().collect() if r.paquete}
    again = [p for p, size in packs.items() if size < pack_bytes // 2]
    files, size = small.agg(F.count(F.lit(1)), F.sum("tamano_bytes")).first()
    if files + len(again) < 2:
        return scan_bronze(spark, root)
    keys = small.select("clave").union(known.where(F.col("paquete").isin(again)).select("clave"))
    total = (size or 0) + sum(packs[p] for p in again)
    pack = join_path(PACKED_DIR, run_id())
    lines = scan_batches(spark, root, keys).coalesce(max(1, -(-total // pack_bytes)))  # whole files, so nothing is shuffled
    lines.write.parquet(join_path(root, pack))
    rest = known.join(keys, "clave", "left_anti")
    publish_table(rest.union(keys.select("clave", F.lit(pack))), root, SET_ASIDE_DIR, SET_ASIDE)
    return scan_bronze(spark, root)


def _folder_bytes(spark: SparkSession, root: str, folder: str) -> int:
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(escape_glob(join_path(root, folder)))
    return files.agg(F.sum("length")).first()[0] or 0


def retract_batches(spark: SparkSession, root: str, keys: list[str], state_root: str | None = None) -> DataFrame | None:
    """Withdraw batch files uploaded by mistake and correct the published gold report; returns the report.

    The lines of the withdrawn batches are kept, with their keys, in a folder
    beside the raw layer. With the state of an incrementally maintained report
    (``state_root``) their lines are subtracted from it, which reads what the
    state holds of these batches and no raw file; a receipt that other batches
    also hold still counts. Without it the report is computed anew. Keys that
    are unknown or withdrawn already change nothing, and a call that stopped
    midway is completed by the same call.
    """
    named = spark.createDataFrame([(k,) for k in sorted(set(keys))], "clave string")
    moved = set_aside(spark, root)
    known = spark.createDataFrame([], SET_ASIDE) if moved is None else moved
    there = batch_files(spark, root).select("clave").union(known.select("clave")).distinct()
    new = named.join(there, "clave", "left_semi").join(withdrawn_batches(spark, root), "clave", "left_anti")
    if not new.isEmpty():
        scan_batches(spark, root, new).write.parquet(join_path(root, WITHDRAWN_DIR, run_id()))
        rest = known.join(new, "clave", "left_anti")
        publish_table(rest.union(new.select("clave", F.lit(None).cast("string"))), root, SET_ASIDE_DIR, SET_ASIDE)
    if state_root is None:
        return write_gold(gold_store_report(scan_bronze(spark, root)), root)
    state = GoldState(spark, state_root)
    state.withdraw(withdrawn_batches(spark, root))
    return scan_gold(spark, root) if state.is_published() else publish_cells(spark, root, state)


def withdrawn_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of all withdrawn batches, with the keys that they had."""
    folders = LakeFS(spark, root).list_names(join_path(root, WITHDRAWN_DIR))
    if not folders:
        return spark.createDataFrame([], SALES_WITH_FILE)
    return spark.read.schema(SALES_WITH_FILE).parquet(*(escape_glob(join_path(root, WITHDRAWN_DIR, f)) for f in folders))
