"""The lake: an append-only raw layer and replace-on-refresh reporting tables.

Layout under one root URI (any Hadoop file system)::

    <root>/bronze/...                 raw batch files (*.parquet, any depth)
    <root>/bronze_packed/             lines of many small batches in few files
    <root>/bronze_withdrawn/          copies of withdrawn batch files
    <root>/bronze_set_aside/          which batches are packed or withdrawn
    <root>/gold/store_report/         published store-by-category report
    <root>/reviews/product_reviews/   stored product reviews
    <root>/_staging/                  batches being written

A published table is a folder of its own::

    snapshots/<id>/             one complete version of the table
    published/<number>_<id>     an empty file; the highest number is current

Raw batches are only ever added. A batch is one object, written outside the raw
prefix and put in place as the last step. Object stores copy an object whole or
not at all, so readers never see part of a batch there either; no folder is ever
renamed. A reporting table is replaced by writing a new snapshot and then
creating its empty file under ``published``. Snapshots never move, so a run that
stops anywhere leaves the old or the new table readable, and a DataFrame or view
over an older snapshot keeps working. Old snapshots stay until the lake's owner
removes them. One writer per table is assumed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.schemas import (
    BRONZE_DIR,
    GOLD,
    GOLD_DIR,
    REVIEWS,
    REVIEWS_DIR,
    SALES,
    SALES_COLUMNS,
    SALES_WITH_FILE,
    SET_ASIDE,
    SET_ASIDE_DIR,
    schema_mismatch,
)
from tillpoint.sources.fs import LakeFS, escape_glob, join_path, run_id


class SchemaMismatchError(ValueError):
    """A batch or file whose columns or types differ from the expected schema."""


# ---------------------------------------------------------------------------
# Reading
# ---------------------------------------------------------------------------


def file_key(spark: SparkSession, root: str):
    """Column with each row's file path relative to the lake root.

    Spark reports file paths percent-encoded; they are decoded exactly (a
    literal '+' is protected first, as URL decoding would turn it into a space).
    Paths without such codes, which most are, skip that, as this runs for every line.
    """
    raw = F.col("_metadata.file_path")
    path = F.when(raw.contains("%"), F.url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))).otherwise(raw)
    key = path
    for form in LakeFS(spark, root).qualified_forms(root):
        prefix = form.rstrip("/") + "/"
        key = F.when(path.startswith(prefix), path.substr(len(prefix) + 1, 1 << 30)).otherwise(key)
    return key


def scan_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Every raw line of every batch file under ``<root>/bronze``, at any depth.

    Only keys ending in '.parquet' (case-sensitive) are read; the fixed
    sales schema is applied and ``archivo`` gives the file's key relative
    to the root. Nothing is parsed, cleaned or de-duplicated. An empty raw
    layer gives zero rows; a missing one raises.

    Packed batches are read from the files that hold them now, under their old
    keys, and withdrawn ones are left out.
    """
    if set_aside(spark, root) is not None:
        return scan_batches(spark, root)
    path = join_path(root, BRONZE_DIR)
    df = (
        spark.read.schema(SALES)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(escape_glob(path))
    )
    return df.select(*SALES_COLUMNS, file_key(spark, root).alias("archivo"))


def set_aside(spark: SparkSession, root: str) -> DataFrame | None:
    """Batches not read from their own file any more (``clave``, ``paquete``), or ``None`` if there never were any."""
    return scan_table(spark, root, SET_ASIDE_DIR, SET_ASIDE)


def withdrawn_batches(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the batches that were withdrawn: ``clave``."""
    moved = set_aside(spark, root)
    moved = spark.createDataFrame([], SET_ASIDE) if moved is None else moved
    return moved.where("paquete is null").select("clave")


def without_withdrawn(lines: DataFrame, root: str) -> DataFrame:
    """Lines (with ``archivo``) of the batches that were not withdrawn."""
    spark = lines.sparkSession
    if set_aside(spark, root) is None:
        return lines
    return lines.join(withdrawn_batches(spark, root).withColumnRenamed("clave", "archivo"), "archivo", "left_anti")


def batch_files(spark: SparkSession, root: str) -> DataFrame:
    """Key and size of every batch file that lies under the raw prefix: ``clave``, ``tamano_bytes``, ``path``."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(escape_glob(join_path(root, BRONZE_DIR)))
    )
    key = F.regexp_extract("path", "/(" + BRONZE_DIR + "/.*)", 1)
    for form in LakeFS(spark, root).qualified_forms(root):
        prefix = form.rstrip("/") + "/"
        key = F.when(F.col("path").startswith(prefix), F.col("path").substr(len(prefix) + 1, 1 << 30)).otherwise(key)
    return files.select(key.alias("clave"), F.col("length").alias("tamano_bytes"), "path")


def scan_batches(spark: SparkSession, root: str, keys: DataFrame | None = None) -> DataFrame:
    """Lines of some batches (``clave``; all by default), wherever they are stored now, with their ``archivo``.

    Withdrawn batches have none. The driver lists the batches that still have a
    file of their own, as any reader of those files does.
    """
    moved = set_aside(spark, root)
    own = batch_files(spark, root) if keys is None else keys
    if moved is not None:
        own = own.join(moved, "clave", "left_anti")
    paths = [escape_glob(join_path(root, r.clave)) for r in own.select("clave").distinct().collect()]
    lines = spark.createDataFrame([], SALES_WITH_FILE)
    if paths:
        lines = spark.read.schema(SALES).parquet(*paths).select(*SALES_COLUMNS, file_key(spark, root).alias("archivo"))
    folders = set() if moved is None else {r.paquete for r in moved.select("paquete").distinct().collect()}
    if not (packs := sorted(folders - {None})):
        return lines
    packed = spark.read.schema(SALES_WITH_FILE).parquet(*(escape_glob(join_path(root, p)) for p in packs))
    if None in folders or keys is not None:
        wanted = moved.where("paquete is not null").select("clave")
        wanted = wanted if keys is None else wanted.join(keys, "clave", "left_semi")
        packed = packed.join(wanted.withColumnRenamed("clave", "archivo"), "archivo", "left_semi").select(*SALES_WITH_FILE.names)
    return packed.unionByName(lines) if paths else packed


def scan_glob(spark: SparkSession, root: str, pattern: str = "bronze/*.parquet") -> DataFrame:
    """Rows of the files matching a glob relative to the root, plus ``archivo``.

    '*' does not cross '/', so the default pattern reads top-level batch
    files only. No match gives zero rows with the sales schema.
    """
    try:
        df = spark.read.schema(SALES).parquet(escape_glob(root.rstrip("/")) + "/" + pattern.strip("/"))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SALES_WITH_FILE)
    return df.select(*SALES_COLUMNS, file_key(spark, root).alias("archivo"))


def _publications(spark: SparkSession, root: str, table: str) -> list[tuple[int, str]]:
    """Number and snapshot id of each publication of a table, in order."""
    names = LakeFS(spark, root).list_names(join_path(root, table, "published"))
    parts = (name.split("_", 1) for name in names if name[0].isdigit())
    return sorted((int(number), snapshot) for number, snapshot in parts)


def snapshot_path(root: str, table: str, snapshot: str) -> str:
    return join_path(root, table, "snapshots", snapshot)


def published_path(spark: SparkSession, root: str, table: str) -> str | None:
    """Folder of a table's current snapshot, or ``None`` when it has not been published yet."""
    found = _publications(spark, root, table)
    return snapshot_path(root, table, found[-1][1]) if found else None


def scan_table(spark: SparkSession, root: str, table: str, schema) -> DataFrame | None:
    """A published table, or ``None`` when it has not been published yet."""
    path = published_path(spark, root, table)
    return None if path is None else spark.read.schema(schema).parquet(escape_glob(path))


def scan_gold(spark: SparkSession, root: str, table: str = GOLD_DIR) -> DataFrame | None:
    """The published gold report, or ``None`` when none has been published yet.

    Any other read failure raises.
    """
    return scan_table(spark, root, table, GOLD)


def scan_reviews(spark: SparkSession, root: str) -> DataFrame | None:
    """The stored product reviews, or ``None`` when there are none yet."""
    return scan_table(spark, root, REVIEWS_DIR, REVIEWS)


def arrow_uri(uri: str) -> str:
    """A file URI as pyarrow's file systems expect it (file:///..., s3://...)."""
    if uri.startswith("file:/") and not uri.startswith("file:///"):
        uri = "file:///" + uri[len("file:/"):].lstrip("/")
    if uri.startswith("s3a://"):
        uri = "s3://" + uri[len("s3a://"):]
    return uri


def s3_arguments(setting: Callable[[str], str | None]) -> dict:
    """Arguments of pyarrow's S3 file system for a session's ``fs.s3a.*`` settings.

    ``setting`` gives the value of a setting by name. What is not set is left
    to pyarrow, which looks in the usual places for credentials.
    """
    names = {"access_key": "access.key", "secret_key": "secret.key", "session_token": "session.token", "region": "endpoint.region"}
    found = {k: setting(f"fs.s3a.{name}") for k, name in names.items()}
    found["anonymous"] = "Anonymous" in (setting("fs.s3a.aws.credentials.provider") or "")
    scheme, _, host = (setting("fs.s3a.endpoint") or "").rpartition("://")
    found["endpoint_override"] = host.rstrip("/")
    secure = (setting("fs.s3a.connection.ssl.enabled") or "true").lower() == "true"
    found["scheme"] = scheme or (None if secure else "http")
    virtual = (setting("fs.s3a.path.style.access") or "false").lower() != "true"
    found["force_virtual_addressing"] = virtual and bool(host)
    return {k: v for k, v in found.items() if v}


def _arrow_open(uri: str, s3: dict):
    """(pyarrow file system, path) for a raw (not percent-encoded) file URI,
    as Spark's binary file listing gives it."""
    from urllib.parse import quote

    import pyarrow.fs as pafs

    uri = arrow_uri(uri)
    if uri.startswith("file://"):
        return pafs.LocalFileSystem(), uri[len("file://"):]
    if uri.startswith("s3://"):
        return pafs.S3FileSystem(**s3), uri[len("s3://"):]
    return pafs.FileSystem.from_uri(quote(uri, safe=":/?#[]@!$&'()*+,;="))


def bronze_schema_audit(spark: SparkSession, root: str, keys: DataFrame | None = None) -> DataFrame:
    """Every way in which a raw batch file's own columns depart from the sales schema.

    One row per file and column: ``archivo``, ``columna``, ``problema`` ('falta'
    for a missing column, 'sobra' for one not expected, 'tipo' for another
    type), ``esperado`` and ``encontrado`` (types). Column order does not
    matter, names are case-sensitive. Footers are read inside Spark tasks, with
    the session's own ``fs.s3a.*`` settings on S3-compatible storage, so the
    check scales with the number of files and reaches what the session reads.
    ``keys`` (``clave``) limits it to some files.
    """
    want = {f.name: f.dataType.simpleString() for f in SALES.fields}
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    s3 = s3_arguments(hadoop.get)

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.parquet as pq
        from pyspark.sql.pandas.types import from_arrow_schema

        for pdf in batches:
            found = []
            for key, uri in zip(pdf["clave"], pdf["path"], strict=True):
                fs, path = _arrow_open(uri, s3)
                have = {f.name: f.dataType.simpleString() for f in from_arrow_schema(pq.read_schema(path, filesystem=fs)).fields}
                found += [(key, c, "falta", t, None) for c, t in want.items() if c not in have]
                found += [(key, c, "sobra", None, t) for c, t in have.items() if c not in want]
                found += [(key, c, "tipo", t, have[c]) for c, t in want.items() if have.get(c, t) != t]
            yield pd.DataFrame(found, columns=["archivo", "columna", "problema", "esperado", "encontrado"])

    schema = "archivo string, columna string, problema string, esperado string, encontrado string"
    files = batch_files(spark, root)
    files = files if keys is None else files.join(keys, "clave", "left_semi")
    return files.select("clave", "path").mapInPandas(check, schema)


def check_bronze_schemas(spark: SparkSession, root: str, keys: DataFrame | None = None) -> None:
    """Raise :class:`SchemaMismatchError` if any raw batch file (of ``keys``, if given) has other columns or types."""
    bad = bronze_schema_audit(spark, root, keys).limit(10).collect()
    if bad:
        said = {"falta": "missing column {0.columna}", "sobra": "extra column {0.columna}", "tipo": "column {0.columna} is {0.encontrado}, expected {0.esperado}"}
        detail = "; ".join(f"{r.archivo}: {said[r.problema].format(r)}" for r in bad)
        raise SchemaMismatchError(f"raw batch files differ from the sales schema: {detail}")


def union_batches(*batches: DataFrame) -> DataFrame:
    """All rows of several batches, duplicates kept, columns aligned by name.

    Raises :class:`SchemaMismatchError` before any work when a batch has a
    missing or extra column, or a column of another type, than the first.
    """
    if not batches:
        raise ValueError("union_batches needs at least one batch")
    first = batches[0].schema
    for i, batch in enumerate(batches[1:], start=1):
        problems = schema_mismatch(batch.schema, first)
        if problems:
            raise SchemaMismatchError(f"batch {i} differs from batch 0: {'; '.join(problems)}")
    parts = list(batches)
    while len(parts) > 1:
        parts = [
            reduce(lambda a, b: a.unionByName(b), parts[i:i + 2]) for i in range(0, len(parts), 2)
        ]
    return parts[0]


def union_stored_batches(spark: SparkSession, root: str, keys: DataFrame) -> DataFrame:
    """:func:`union_batches` for any number of stored batches (``clave``), with their ``archivo``.

    Tasks compare the files' own columns, and one scan reads them all, so the
    plan does not grow with the number of batches.
    """
    check_bronze_schemas(spark, root, keys)
    return union_batches(scan_batches(spark, root, keys))


# ---------------------------------------------------------------------------
# Writing
# ---------------------------------------------------------------------------


def append_bronze(batch: DataFrame, root: str, by: str | None = None) -> int:
    """Add one batch of receipt lines to the raw layer; returns its row count.

    The batch must have exactly the seven sales columns with their types
    (in any order), else it is refused before anything is written. It becomes
    one object, ``bronze/<yyyyMMdd_HHmmss>_<id>/ventas_super_<yyyyMMdd_HHmmss>.parquet``,
    as readers take the upload time from the file name; earlier batches are
    never touched. One task writes it, after all tasks have computed its lines.

    With ``by``, a further column, the lines are many batches, one per value.
    All tasks write them. They are then added one after another in the order of
    that column, each as an object of its own.
    """
    problems = schema_mismatch((batch.drop(by) if by else batch).schema, SALES)
    if problems:
        raise SchemaMismatchError(f"batch refused: {'; '.join(problems)}")
    spark = batch.sparkSession
    fs = LakeFS(spark, root)
    staging = join_path(root, "_staging", f"bronze-{run_id()}")
    rows = 0
    try:
        if by:
            parts = _staged(batch.select(*SALES_COLUMNS, by), staging, root, by)
        else:
            batch.select(*SALES_COLUMNS).repartition(1).write.option("maxRecordsPerFile", 0).parquet(staging)
            part = next(n for n in fs.list_names(staging) if n.endswith(".parquet"))
            parts = [(None, join_path("_staging", staging.rsplit("/", 1)[1], part), spark.read.schema(SALES).parquet(escape_glob(staging)).count())]
        for _, part, count in parts:
            rid = run_id()
            name = f"ventas_super_{rid.rsplit('_', 1)[0]}.parquet"
            fs.rename(join_path(root, part), join_path(root, BRONZE_DIR, rid, name))
            rows += count
    finally:
        if fs.exists(staging):
            fs.delete_own(staging)
    return rows


def _staged(lines: DataFrame, staging: str, root: str, by: str) -> list[tuple]:
    """Write one file per value of a column; returns each value, the file's path below ``root`` and its rows, in order."""
    lines.repartition(by).write.option("maxRecordsPerFile", 0).parquet(staging, partitionBy=by)
    written = lines.sparkSession.read.schema(lines.schema).parquet(escape_glob(staging))
    files = written.groupBy(by, file_key(lines.sparkSession, root).alias("parte")).agg(F.count(F.lit(1)).alias("filas"))
    return [tuple(f) for f in files.orderBy(by).collect()]


def store_batches(lines: DataFrame, root: str) -> int:
    """Store many batches at once, each whole or not at all; returns the rows stored.

    ``archivo`` gives the key of each line's batch, which becomes the one object
    with that key. A key that is stored already keeps what it has: a repeated
    upload adds nothing. Any number of writers may store batches at the same
    time. A stop at any point leaves some batches complete and the others
    unseen, for the next upload to store.
    """
    problems = schema_mismatch(lines.schema, SALES_WITH_FILE)
    if problems:
        raise SchemaMismatchError(f"batches refused: {'; '.join(problems)}")
    spark = lines.sparkSession
    fs = LakeFS(spark, root)
    staging = join_path(root, "_staging", f"bronze-{run_id()}")
    try:
        files = _staged(lines.select(*SALES_WITH_FILE.names), staging, root, "archivo")
        if any(key is None for key, _, _ in files):
            raise ValueError("batches refused: some lines have no batch key")
        rows = 0
        for key, part, count in files:
            target = join_path(root, key)
            if not fs.exists(target):
                fs.rename(join_path(root, part), target)
                rows += count
    finally:
        if fs.exists(staging):
            fs.delete_own(staging)
    return rows


def write_snapshot(df: DataFrame, root: str, table: str, parts: dict[str, Column] | None = None) -> str:
    """Write a new version of a table that readers don't see yet; returns its id.

    ``parts`` gives conditions by the name of a folder that gets the rows
    fulfilling them. Each is written by a pass of its own, as one pass for all
    would have to sort the rows first.
    """
    snapshot = run_id()
    path = snapshot_path(root, table, snapshot)
    try:
        for name, rows in (parts or {"": F.lit(True)}).items():
            df.where(rows).write.parquet(join_path(path, name).rstrip("/"))
    except Exception:
        fs = LakeFS(df.sparkSession, root)
        if fs.exists(path):
            fs.delete_own(path)
        raise
    return snapshot


def switch_to(spark: SparkSession, root: str, table: str, snapshot: str) -> None:
    """Make a completely written snapshot the table's current one."""
    earlier = _publications(spark, root, table)
    number = earlier[-1][0] + 1 if earlier else 1
    LakeFS(spark, root).create_empty(join_path(root, table, "published", f"{number:08d}_{snapshot}"))


def publish_table(df: DataFrame, root: str, table: str, schema) -> DataFrame:
    """Write a table completely, then make it the published one; returns it read back.

    If computing or writing fails, the previously published table stays.
    """
    spark = df.sparkSession
    snapshot = write_snapshot(df, root, table)
    switch_to(spark, root, table, snapshot)
    return spark.read.schema(schema).parquet(escape_glob(snapshot_path(root, table, snapshot)))


def write_gold(gold: DataFrame, root: str, table: str = GOLD_DIR) -> DataFrame:
    """Publish a gold report in place of the previous one; returns it read back."""
    return publish_table(gold.select(*[f.name for f in GOLD.fields]), root, table, GOLD)


def publish_reviews(reviews: DataFrame, root: str) -> int:
    """Replace the stored reviews with new rows, unless there are none; returns how many.

    The new rows are written once as a snapshot and counted there, so a
    model-calling plan behind ``reviews`` runs only once. With no new rows
    nothing is published and the older reviews stay.
    Reviews live outside the raw prefix, so raw reads never pick them up.
    """
    spark = reviews.sparkSession
    snapshot = write_snapshot(reviews.select(*[f.name for f in REVIEWS.fields]), root, REVIEWS_DIR)
    path = snapshot_path(root, REVIEWS_DIR, snapshot)
    rows = spark.read.schema(REVIEWS).parquet(escape_glob(path)).count()
    if rows:
        switch_to(spark, root, REVIEWS_DIR, snapshot)
    else:
        LakeFS(spark, root).delete_own(path)
    return rows


def write_reviews(reviews: DataFrame, root: str) -> DataFrame | None:
    """Publish new review rows, if any; returns the stored reviews (``None`` if there are none at all)."""
    publish_reviews(reviews, root)
    return scan_reviews(reviews.sparkSession, root)


# ---------------------------------------------------------------------------
# Ad-hoc SQL
# ---------------------------------------------------------------------------

VIEW_NAMES = ("v_bronze_ventas", "ventas_raw", "v_gold_reporte")


# Lake root each session's views were last registered for.
_VIEW_ROOTS: dict[int, str] = {}


def views_registered(spark: SparkSession, root: str) -> bool:
    """True when this session's lake views are registered for ``root``."""
    return _VIEW_ROOTS.get(id(spark)) == root and all(
        spark.catalog.tableExists(v) for v in VIEW_NAMES
    )


def register_views(spark: SparkSession, root: str) -> DataFrame:
    """Register v_bronze_ventas, its alias ventas_raw, and v_gold_reporte.

    The raw views show every raw line (the file listing is fixed when the
    views are registered, so register again after each refresh). Returns
    one row per view with the row count a SQL count(*) over it gives.
    """
    sales = scan_bronze(spark, root)
    sales.createOrReplaceTempView("v_bronze_ventas")
    sales.createOrReplaceTempView("ventas_raw")
    gold = scan_gold(spark, root)
    if gold is None:
        gold = spark.createDataFrame([], GOLD)
    gold.createOrReplaceTempView("v_gold_reporte")
    _VIEW_ROOTS[id(spark)] = root
    return spark.sql(
        " UNION ALL ".join(
            f"SELECT '{v}' AS vista, count(*) AS filas FROM {v}" for v in VIEW_NAMES
        )
    )
