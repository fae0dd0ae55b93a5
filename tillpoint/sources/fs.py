"""Small file-system operations on a lake root, through Hadoop's FileSystem.

Works for any Hadoop URI the session can reach (local, HDFS, S3A, ...).
Only the driver calls these, for directory-level steps such as publishing a
staged table; data never passes through here.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import SparkSession


class LakeFS:
    """Hadoop FileSystem handle for paths under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._root = self._jvm.org.apache.hadoop.fs.Path(root)
        self._fs = self._root.getFileSystem(conf)

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def qualified(self, path: str) -> str:
        """Fully qualified URI of a path (e.g. file:///data/lake, s3a://bucket/lake)."""
        return self._fs.makeQualified(self._path(path)).toUri().toString()

    def qualified_forms(self, path: str) -> list[str]:
        """The spellings a qualified path can take in file listings."""
        q = self._fs.makeQualified(self._path(path))
        plain = q.toString()
        forms = {plain}
        if plain.startswith("file:/") and not plain.startswith("file:///"):
            forms.add("file:///" + plain[len("file:/"):].lstrip("/"))
        return sorted(forms, key=len, reverse=True)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def rename(self, src: str, dst: str) -> None:
        """Move a file or directory; raises if the file system refuses."""
        parent = self._path(dst).getParent()
        if parent is not None:
            self._fs.mkdirs(parent)
        if not self._fs.rename(self._path(src), self._path(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def delete_own(self, path: str) -> None:
        """Remove a directory that the calling job created itself in this run."""
        self._fs.delete(self._path(path), True)

    def create_empty(self, path: str) -> None:
        """Create an empty file in one step; raises if it exists."""
        if not self._fs.createNewFile(self._path(path)):
            raise OSError(f"{path} exists already")

    def has_file(self, path: str, suffix: str) -> bool:
        """True if a visible file with the suffix lies at any depth; stops listing at the first."""
        p = self._path(path)
        if not self._fs.exists(p):
            return False
        files = self._fs.listFiles(p, True)
        while files.hasNext():
            name = files.next().getPath().getName()
            if name.endswith(suffix) and name[0] not in "._":
                return True
        return False

    def list_names(self, path: str) -> list[str]:
        """Names of the entries directly under a directory ([] if it is missing)."""
        p = self._path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p)]

    def names_starting(self, path: str, start: str) -> list[str]:
        """Like :meth:`list_names`, for the entries whose name begins with ``start``, however many others there are."""
        found = self._fs.globStatus(self._path(join_path(escape_glob(path), escape_glob(start) + "*")))
        return [s.getPath().getName() for s in found or []]


def checkpointed(df):
    """``df`` written once as a Parquet table and read back, cutting its lineage.

    Used for small intermediate tables that several later steps read, so
    they are computed once (one job) and carry file-size statistics for
    join planning. The table goes to a new folder inside the session's
    checkpoint folder (``spark.checkpoint.dir``); without one, ``df`` is
    returned unchanged and is simply recomputed where it is used.
    """
    spark = df.sparkSession
    base = spark.sparkContext.getCheckpointDir()
    if base is None:
        return df
    path = join_path(base, "tables", run_id())
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def broadcast_if_small(df, max_rows: int):
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The count is an action, so use this on small, materialised tables (for
    example checkpointed ones); beyond the limit the table joins by shuffle.
    """
    from pyspark.sql import functions as F

    return F.broadcast(df) if df.count() <= max_rows else df


def run_id() -> str:
    """Unique, sortable id for one run: local wall-clock time plus random suffix."""
    return f"{datetime.now().strftime('%Y%m%d_%H%M%S')}_{uuid.uuid4().hex[:8]}"


def escape_glob(path: str) -> str:
    """A path with Hadoop glob characters escaped, so readers take it literally."""
    return "".join("\\" + c if c in "{}[]*?\\" else c for c in path)


def join_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])
