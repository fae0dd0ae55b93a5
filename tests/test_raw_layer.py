"""Packing and withdrawing raw batches, and the incremental report that follows them."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tillpoint.operators.audit import quarantine_invalid_lines
from tillpoint.operators.reports import gold_store_report
from tillpoint.plans import jobs, raw_layer
from tillpoint.schemas import SALES_COLUMNS
from tillpoint.sources import lake
from tillpoint.sources.fs import LakeFS


class Stopped(BaseException):
    """Stands for a job that is killed."""


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def numbered(tiny, n=5):
    """The sample lines over ``n`` batches, so that receipts span several of them."""
    key = F.concat(F.lit("bronze/nodo_1/ventas_super_2024030"), (F.col("precio_unitario") * 4 % n + 1).cast("int"), F.lit("_120000.parquet"))
    return tiny.withColumn("archivo", key)


def listing(spark, root):
    return lake.batch_files(spark, root).withColumn("modificado", F.lit("2024-03-05 00:00:00").cast("timestamp"))


def test_batches_are_stored_whole_and_once(spark, tiny, lake_root, monkeypatch):
    lines = numbered(tiny)
    want = rows(lines)
    moves, rename = [], LakeFS.rename

    def stop_after_two(self, src, dst):
        if len(moves) == 2:
            raise Stopped
        moves.append(dst)
        rename(self, src, dst)

    with monkeypatch.context() as m:
        m.setattr(LakeFS, "rename", stop_after_two)
        with pytest.raises(Stopped):
            lake.store_batches(lines, lake_root)
    seen = lake.scan_bronze(spark, lake_root)
    there = {r.archivo for r in seen.select("archivo").distinct().collect()}
    assert len(there) == 2
    assert rows(seen) == [r for r in want if r[-1] in there]
    assert lake.store_batches(lines, lake_root) == len(want) - seen.count()
    assert lake.store_batches(lines, lake_root) == 0
    assert rows(lake.scan_bronze(spark, lake_root)) == want
    lake.check_bronze_schemas(spark, lake_root)


def test_packing_changes_no_line_and_opens_fewer_files(spark, tiny, tiny_batches, lake_root, monkeypatch):
    lines = numbered(tiny).unionByName(numbered(tiny).limit(1))
    lake.store_batches(lines, lake_root)
    want = rows(lines)
    with monkeypatch.context() as m:
        m.setattr(raw_layer, "publish_table", lambda *_: (_ for _ in ()).throw(Stopped()))
        with pytest.raises(Stopped):
            raw_layer.compact_bronze(spark, lake_root)
    assert rows(lake.scan_bronze(spark, lake_root)) == want
    packed = raw_layer.compact_bronze(spark, lake_root)
    assert rows(packed) == want
    assert len(packed.inputFiles()) == 1
    lake.append_bronze(tiny_batches[0], lake_root)
    both = rows(lake.scan_bronze(spark, lake_root))
    assert len(both) == len(want) + 5
    again = raw_layer.compact_bronze(spark, lake_root)
    assert rows(again) == both
    assert len(again.inputFiles()) == 1
    assert rows(raw_layer.compact_bronze(spark, lake_root)) == both


@pytest.mark.parametrize("incremental_report", [True, False])
def test_withdrawn_batches_leave_the_report(spark, tiny, tmp_path, incremental_report):
    root, state = str(tmp_path / "lake"), str(tmp_path / "state")
    lines = numbered(tiny).unionByName(numbered(tiny.limit(3)).withColumn("archivo", F.lit("bronze/a.parquet")))
    lake.store_batches(lines, root)
    keys = sorted(r.archivo for r in lines.select("archivo").distinct().collect())
    state = state if incremental_report else None
    if state:
        jobs.incremental_gold_merge(spark, root, listing(spark, root), state, max_files=3)
        jobs.incremental_gold_merge(spark, root, listing(spark, root), state, max_files=1)
    raw_layer.compact_bronze(spark, root)
    gone = [keys[0], keys[-1]]
    rest = lines.where(~F.col("archivo").isin(gone))
    for _ in range(2):
        report = raw_layer.retract_batches(spark, root, [*gone, "bronze/unknown.parquet"], state)
        if state:
            report = jobs.incremental_gold_merge(spark, root, listing(spark, root), state)
        assert rows(report) == rows(gold_store_report(rest))
    assert rows(lake.scan_bronze(spark, root)) == rows(rest)
    assert rows(raw_layer.withdrawn_lines(spark, root)) == rows(lines.where(F.col("archivo").isin(gone)))
    assert rows(raw_layer.retract_batches(spark, root, keys, state)) == []


def test_many_batches_are_joined_by_one_scan(spark, tiny, lake_root):
    lake.store_batches(numbered(tiny), lake_root)
    stored = lake.scan_bronze(spark, lake_root)
    keys = stored.select(F.col("archivo").alias("clave")).distinct()
    joined = lake.union_stored_batches(spark, lake_root, keys)
    assert rows(joined) == rows(stored)
    assert joined._jdf.queryExecution().analyzed().collectLeaves().size() == 1
    spark.range(1).write.parquet(f"{lake_root}/bronze/other")
    with pytest.raises(lake.SchemaMismatchError):
        lake.union_stored_batches(spark, lake_root, lake.batch_files(spark, lake_root).select("clave"))


def test_many_batches_are_appended_at_once(spark, tiny, lake_root, monkeypatch):
    lines = numbered(tiny)
    writes, write = [], DataFrameWriter.parquet
    with monkeypatch.context() as m:
        m.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **o: writes.append(path) or write(self, path, *a, **o))
        assert lake.append_bronze(lines, lake_root, by="archivo") == lines.count()
    assert len(writes) == 1
    stored = lake.scan_bronze(spark, lake_root)
    assert rows(stored.select(*SALES_COLUMNS)) == rows(lines.select(*SALES_COLUMNS))

    def batches(df):
        """The lines of each batch, in the order of their keys."""
        held = df.collect()
        return [sorted((tuple(r)[:-1] for r in held if r.archivo == key), key=str) for key in sorted({r.archivo for r in held})]

    assert sorted(batches(stored), key=str) == sorted(batches(lines), key=str)
    with pytest.raises(lake.SchemaMismatchError):
        lake.append_bronze(lines.drop("cantidad"), lake_root, by="archivo")


def written_plans(monkeypatch):
    """Path, plan and options of every Parquet table that is written from now on."""
    plans, write = [], DataFrameWriter.parquet

    def seen(self, path, *args, **options):
        plans.append((path, self._df._jdf.queryExecution().executedPlan().toString(), options))
        return write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", seen)
    return plans


def test_packing_moves_no_lines_between_tasks(spark, tiny, lake_root, monkeypatch):
    lake.store_batches(numbered(tiny), lake_root)
    plans = written_plans(monkeypatch)
    raw_layer.compact_bronze(spark, lake_root)
    (plan,) = (plan for path, plan, _ in plans if "bronze_packed/" in path)
    assert "Exchange range" not in plan and "Sort" not in plan


def test_splitting_lines_sorts_none(spark, tiny, lake_root, monkeypatch):
    plans = written_plans(monkeypatch)
    jobs.write_quarantine(quarantine_invalid_lines(tiny), lake_root)
    assert plans and not any("Sort" in plan or options.get("partitionBy") for _, plan, options in plans)
