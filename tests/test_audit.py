"""Data-quality audits on small hand-made rows, odd rows included."""

from pyspark.sql import functions as F
from tillpoint.functions.times import hour_of_day, is_valid_time
from tillpoint.operators import audit

COLS = ("ticket_id long, timestamp string, tienda_id string, categoria string, producto string, "
        "precio_unitario double, cantidad long, archivo string")


def frame(spark, data):
    return spark.createDataFrame(data, COLS)


def test_time_validation(spark):
    cases = {
        "2024-02-29 10:00:00": True, "2023-02-29 10:00:00": False, "2026-11-31 10:00:00": False,
        "2026-10-05 25:61:00": False, "20261005 101500": False, "2026-10-05T09:12:44": False,
        "2026-10-05 9:12": False, "": False, "not a date": False, "31/10/2026 18:22": False,
        "2026-10-05 10:15:00\n": False, "2026-03-29 02:30:00": True, None: False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ok for r in df.select("t", is_valid_time("t").alias("ok")).collect()}
    assert got == cases
    hours = df.select(hour_of_day("t").alias("h")).where("h is not null").collect()
    assert sorted(r.h for r in hours) == [2, 10]


def test_batch_quality_report(spark):
    f = "bronze/ventas_super_20240301_100000.parquet"
    data = [
        (1, "2024-03-01 09:00:00", "T1", "C", "P", 1.0, 1, f),
        (1, "2024-03-01 09:00:00", "T1", "C", "P", 1.0, 1, f),
        (None, "bad", "T1", "C", "P", None, 0, f),
        (None, "bad", "T1", "C", "P", None, 0, f),
        (2, None, None, None, None, -1.0, None, f),
    ]
    got = audit.batch_quality_report(frame(spark, data)).collect()
    assert [tuple(r) for r in got] == [(f, 5, 2, 3, 2, 1, 1, 2, 2)]


def test_quarantine_order_and_totals(spark):
    f = "bronze/x.parquet"
    data = [
        (None, "bad", None, None, None, None, None, f),
        (1, "bad", None, None, None, None, None, f),
        (1, "2024-03-01 09:00:00", " 　", "C", "P", 1.0, 1, f),
        (1, "2024-03-01 09:00:00", "T", "C", "\t", 1.0, 1, f),
        (1, "2024-03-01 09:00:00", "T", "C", "P", 0.0, 1, f),
        (1, "2024-03-01 09:00:00", "T", "C", "P", 1.0, -1, f),
        (1, "2024-03-01 09:00:00", " t ", "c", "P", 1.0, 1, f),
    ]
    got = [r.motivo for r in audit.quarantine_invalid_lines(frame(spark, data)).collect()]
    assert got == ["ticket_nulo", "fecha_invalida", "tienda_nula", "producto_nulo",
                   "precio_invalido", "cantidad_invalida", None]


def test_collisions_repeats_and_malformed(spark):
    f, g = "bronze/a.parquet", "bronze/b.parquet"
    data = [
        (7, "2024-03-01 09:00:00", "T1", "C", "P", 1.0, 1, f),
        (7, "2024-03-01 09:00:00", "T1", "C", "P", 1.0, 1, f),
        (7, "2024-03-05 11:00:00", "T2", "C", "P", 1.0, 1, g),
        (8, None, "T1", "C", "P", 1.0, 1, g),
        (8, None, "T1", "C", "P", 1.0, 1, g),
        (None, "x", "T1", "C", "P", 1.0, 1, g),
        (None, "y", "T2", "C", "P", 1.0, 1, g),
    ]
    df = frame(spark, data)
    assert [tuple(r) for r in audit.ticket_id_collisions(df).collect()] == [(7, 2, 3)]
    rep = sorted((r.ticket_id, r.archivo, r.veces) for r in audit.repeated_line_groups(df).collect())
    assert rep == [(7, f, 2), (8, g, 2)]
    bad = sorted((str(r.ticket_id), str(r.timestamp), r.lineas)
                 for r in audit.malformed_timestamp_lines(df).collect())
    assert bad == [("8", "None", 2), ("None", "x", 1), ("None", "y", 1)]


def test_late_receipts(spark):
    data = [
        (1, "2024-03-01 09:00:00", "T", "C", "P", 1.0, 1, "bronze/ventas_super_20240302_090001.parquet"),
        (2, "2024-03-01 09:00:00", "T", "C", "P", 1.0, 1, "bronze/ventas_super_20240302_090000.parquet"),
        (3, "2024-02-20 08:30:30", "T", "C", "P", 1.0, 1, "bronze/n/ventas_super_20240302_090000.parquet"),
        (4, "2024-02-20 08:30:30", "T", "C", "P", 1.0, 1, "bronze/other_20240302_090000.parquet"),
        (None, "2024-02-20 08:30:30", "T", "C", "P", 1.0, 1, "bronze/ventas_super_20240302_090000.parquet"),
        (5, "2024-02-20 08:30:30", "T", "C", "P", 1.0, 1, "bronze/ventas_super_20240302_090000_ab12cd34/part-0.parquet"),
    ]
    got = sorted((r.ticket_id, r.retraso_minutos) for r in audit.late_receipts(frame(spark, data)).collect())
    assert got == [(1, 1440), (3, 15869)]


def test_unknown_products(spark):
    cat = spark.createDataFrame([("Leche", "Fresca"), ("Sal", "Despensa")], "producto string, categoria string")
    data = [
        (1, "2024-03-01 09:00:00", "T", "Fresca", "Leche", 1.0, 1, "f"),
        (1, "2024-03-01 09:00:00", "T", "Fresca", "leche", 1.0, 1, "f"),
        (1, "2024-03-01 09:00:00", "T", "Fresca", "leche", 1.0, 1, "f"),
        (1, "2024-03-01 09:00:00", "T", None, "Sal", 1.0, 1, "f"),
    ]
    got = sorted(tuple(r) for r in audit.unknown_products(frame(spark, data), cat).collect())
    assert got == [("Sal", None, 1), ("leche", "Fresca", 2)]


def test_reuploaded_batches_exact(spark):
    a = [(i, "2024-03-01 09:00:00", "T", "C", "P", float(i), 1) for i in range(5)]
    b = [(i, "2024-03-01 09:00:00", "T", "C", "P", float(i), 1) for i in range(4)] + [(9, None, None, None, None, None, None)]
    data = ([r + ("bronze/a.parquet",) for r in a] + [r + ("bronze/x/a2.parquet",) for r in reversed(a)]
            + [r + ("bronze/a3.parquet",) for r in a] + [r + ("bronze/b.parquet",) for r in b])
    listing = spark.createDataFrame(
        [("bronze/a.parquet", 1, "2024-03-01 10:00:00"), ("bronze/x/a2.parquet", 1, "2024-03-01 10:05:00"),
         ("bronze/a3.parquet", 1, "2024-03-01 09:55:00"), ("bronze/b.parquet", 1, "2024-03-01 11:00:00")],
        "clave string, tamano_bytes long, modificado string",
    ).withColumn("modificado", F.to_timestamp("modificado"))
    got = sorted(tuple(r) for r in audit.reuploaded_batches(frame(spark, data), listing).collect())
    assert got == [("bronze/a.parquet", "bronze/a3.parquet", 5), ("bronze/x/a2.parquet", "bronze/a3.parquet", 5)]


def test_price_outliers_against_brute_force(spark):
    import statistics

    data = [(i, "2024-03-01 09:00:00", "T", "C", p, price, 1, "f")
            for i, (p, price) in enumerate(
                [("Leche", 1.0), ("Leche", 1.2), ("Leche", 0.9), ("Leche", 9999.99), ("Leche", 1.1),
                 ("Pan", 2.0), ("Pan", 25.0), ("Pan", 2.1), ("Pan", -3.0), ("Pan", 19.0),
                 ("Vino", None), ("Vino", 8.0), (None, 1.0), (None, 50.0), (None, 2.0)])]
    df = frame(spark, data)
    got = sorted((r.producto or "", r.precio_unitario, r.mediana_producto)
                 for r in audit.price_outliers(df).collect())
    by_product = {}
    for r in data:
        if r[5] is not None and r[5] > 0 and r[4] is not None:
            by_product.setdefault(r[4], []).append(r[5])
    medians = {k: statistics.median_low(sorted(v)) for k, v in by_product.items()}
    want = sorted((r[4], r[5], medians[r[4]]) for r in data
                  if r[4] in medians and r[5] is not None and r[5] > 10 * medians[r[4]])
    assert got == want == [("Leche", 9999.99, 1.1), ("Pan", 25.0, 2.1)]
