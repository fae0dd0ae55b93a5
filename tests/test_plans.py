"""Physical plans: filters reach the scan, top-k avoids a global sort, no Python in hot paths."""


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_category_filter_is_pushed_to_the_scan(spark, data_dir):
    from tillpoint.plans import tables

    text = plan(tables.top_stores_in_category(spark, f"{data_dir}/sf0.01"))
    assert "PushedFilters: [IsNotNull(categoria), EqualTo(categoria," in text
    assert "TakeOrderedAndProject" in text


def test_reports_read_only_needed_columns(spark, data_dir):
    from tillpoint.plans import tables

    text = plan(tables.gold_store_report(spark, f"{data_dir}/sf0.01"))
    assert "ReadSchema: struct<ticket_id:bigint,tienda_id:string,categoria:string,precio_unitario:double,cantidad:bigint>" in text
    for name in ("gold_store_report", "batch_quality_report", "late_receipts", "sales_by_hour",
                 "reconcile_layers_cell", "approx_gold_store_report"):
        text = plan(getattr(tables, name)(spark, f"{data_dir}/sf0.01"))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_approx_report_shuffles_sketches_only(spark, data_dir):
    from tillpoint.plans import tables

    text = plan(tables.approx_gold_store_report(spark, f"{data_dir}/sf0.01"))
    assert text.count("Exchange hashpartitioning") == 1
    exact = plan(tables.gold_store_report(spark, f"{data_dir}/sf0.01"))
    assert exact.count("Exchange hashpartitioning") == 2


def test_repeated_lines_shuffle_hashes_before_rows(spark, tmp_path, monkeypatch):
    from tillpoint.operators import audit
    from tillpoint.schemas import SALES_WITH_FILE

    rows = [(1, "t", "T", "C", "P", price, 1, "f") for price in (0.0, -0.0, float("nan"), float("nan"), None, 2.0)]
    spark.createDataFrame(rows, SALES_WITH_FILE).write.parquet(str(tmp_path / "lines"))
    stored, keep = [], audit.checkpointed
    monkeypatch.setattr(audit, "checkpointed", lambda df: stored.append(df) or keep(df))
    found = audit.repeated_line_groups(spark.read.parquet(str(tmp_path / "lines")))
    assert sorted((str(abs(r.precio_unitario)), r.veces) for r in found.collect()) == [("0.0", 2), ("nan", 2)]
    assert stored[0].columns == ["_line"] and "Exchange hashpartitioning(_line" in plan(stored[0])
    assert "BroadcastHashJoin" in plan(found)
