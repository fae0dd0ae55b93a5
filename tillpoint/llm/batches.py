"""Shared plumbing of operators that work on Arrow batches inside tasks."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``limit`` bytes of a column (one row at least)."""
    values = batch.column(column)
    if not (pa.types.is_string(values.type) or pa.types.is_binary(values.type)):
        step = max(1, batch.num_rows * limit // max(values.nbytes, 1))
        yield from (batch.slice(i, step) for i in range(0, batch.num_rows, step))
        return
    start, held = 0, 0
    for i, n in enumerate(pc.binary_length(values).to_pylist()):
        if held and held + (n or 0) > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def map_slices(
    df: DataFrame, column: str | Column, added: str, make: Callable[[], Callable[[list], list]], limit: int = SLICE_BYTES
) -> DataFrame:
    """Add columns computed from one column (a name or an expression), a slice of rows at a time.

    ``make`` runs once in each task and returns a function from the column's
    values to one list per column of ``added`` (a DDL schema). An input column
    with the name of an added one is replaced.
    """
    new = StructType.fromDDL(added)
    kept = [f for f in df.schema.fields if f.name not in new.names]
    schema = StructType([*kept, *new.fields])
    names = [f.name for f in kept]
    source = "__source__"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target, work = to_arrow_schema(schema), None
        for batch in batches:
            for part in slices(batch, source, limit):
                work = work or make()
                made = work(part.column(source).to_pylist())
                arrays = [part.column(n) for n in names]
                arrays += [pa.array(v, target.field(f.name).type) for f, v in zip(new.fields, made, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    value = F.col(f"`{column}`") if isinstance(column, str) else column
    return df.select(*(F.col(f"`{n}`") for n in names), value.alias(source)).mapInArrow(run, schema)


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the session's checkpoint folder, which every executor reaches.

    A session that runs in a single process gets a temporary checkpoint folder
    if it has none; a cluster must name a shared one.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and context.master.split("[")[0] == "local":
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
        root = context.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{root.rstrip('/')}/{name}-{spark.sparkContext._jvm.java.util.UUID.randomUUID()}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the shared folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = work_folder(spark, name)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
