"""Generator laws, order-derived sales and listing filters."""

from pyspark.sql import functions as F

from tillpoint.sources import order_lines, synth


def test_generator_laws_and_partition_independence(spark):
    catalog = spark.createDataFrame(
        [("A1", "A"), ("A2", "A"), ("B1", "B"), ("B2", "B"), ("B3", "B")],
        "producto string, categoria string")
    a = synth.generate_sales(spark, catalog, 2000, seed=3, as_of="2026-12-01 00:00:00", num_partitions=1)
    b = synth.generate_sales(spark, catalog, 2000, seed=3, as_of="2026-12-01 00:00:00", num_partitions=7)
    ra, rb = sorted(map(tuple, a.collect())), sorted(map(tuple, b.collect()))
    assert ra == rb
    assert 2000 <= len(ra) <= 30000
    s = a.agg(F.min("precio_unitario"), F.max("precio_unitario"), F.min("cantidad"),
              F.max("cantidad"), F.min("ticket_id"), F.max("ticket_id"),
              F.min("timestamp"), F.max("timestamp"), F.countDistinct("tienda_id")).first()
    assert 0.5 <= s[0] and s[1] <= 25.0 and s[2] >= 1 and s[3] <= 6
    assert 10_000_000 <= s[4] and s[5] <= 99_999_999
    assert "2026-11-30 00:00:00" <= s[6] and s[7] <= "2026-12-01 00:00:00" and s[8] == 50
    pairs = {(r.producto, r.categoria) for r in a.select("producto", "categoria").distinct().collect()}
    assert pairs == {(r.producto, r.categoria) for r in catalog.collect()}
    per_ticket = a.groupBy("ticket_id").agg(F.countDistinct("tienda_id", "timestamp").alias("n"))
    share_a = a.where(F.col("categoria") == "A").count() / a.count()
    assert 0.45 < share_a < 0.55
    assert per_ticket.where("n > 1").count() <= a.select("ticket_id").distinct().count() * 0.01
    c = synth.generate_sales(spark, catalog, 2000, seed=4, as_of="2026-12-01 00:00:00")
    assert sorted(map(tuple, c.collect())) != ra


def test_sales_from_order_lines(spark):
    li = spark.createDataFrame([(1, 10, 3.0), (1, 10, 3.0), (2, 11, 1.0), (9, 10, 1.0)],
                               "l_orderkey long, l_partkey long, l_quantity double")
    od = spark.createDataFrame([(1, 49, "2024-01-01"), (2, 50, "2024-01-02")],
                               "o_orderkey long, o_custkey long, o_orderdate string"
                               ).withColumn("o_orderdate", F.to_timestamp_ntz("o_orderdate"))
    pt = spark.createDataFrame([(10, "SMALL", "widget", 2.5), (11, "LARGE", "gadget", 4.0)],
                               "p_partkey long, p_type string, p_name string, p_retailprice double")
    got = sorted(map(tuple, order_lines.sales_from_order_lines(li, od, pt).collect()))
    assert got == [
        (10000001, "2024-01-01 00:37:00", "TIENDA_50", "SMALL", "widget", 2.5, 3),
        (10000001, "2024-01-01 00:37:00", "TIENDA_50", "SMALL", "widget", 2.5, 3),
        (10000002, "2024-01-02 01:14:00", "TIENDA_01", "LARGE", "gadget", 4.0, 1),
    ]


def test_generator_draws_from_the_whole_catalogue(spark):
    products = {("Leche", "Frescos"), ("Pan", "Frescos"), ("Agua", "Bebidas")}
    catalog = spark.createDataFrame(sorted(products), "producto string, categoria string")
    df = synth.generate_sales(spark, catalog, n_tickets=500, seed=1)
    assert {tuple(r) for r in df.select("producto", "categoria").distinct().collect()} == products


def _spark_xxhash64(values, seed=42):
    """Spark's xxhash64 over a row of values: each column's hash seeds the next."""
    import struct

    import xxhash

    h = seed
    for v in values:
        if isinstance(v, tuple):
            kind, x = v
            data = struct.pack("<i", x) if kind == "int" else struct.pack("<q", x)
        else:
            data = v.encode("utf-8")
        h = xxhash.xxh64_intdigest(data, seed=h % (1 << 64))
    return h - (1 << 64) if h >= 1 << 63 else h


def _brute_force_sales(catalog_rows, n_tickets, seed, as_of, n_stores, id_low, id_high):
    """Row-by-row version of the generator's draws, written independently."""
    from datetime import datetime, timedelta

    by_cat = {}
    for p, c in catalog_rows:
        by_cat.setdefault(c, set()).add(p)
    cats = sorted(by_cat)
    prods = {c: sorted(by_cat[c]) for c in cats}

    def draw(name, m, *keys):
        return _spark_xxhash64([("int", seed), name, *keys]) % m

    now = datetime.strptime(as_of, "%Y-%m-%d %H:%M:%S")
    rows = []
    for t in range(n_tickets):
        k = ("long", t)
        store = f"TIENDA_{draw('store', n_stores, k) + 1:02d}"
        ticket = draw("id", id_high - id_low + 1, k) + id_low
        when = (now - timedelta(minutes=draw("time", 1441, k))).strftime("%Y-%m-%d %H:%M:%S")
        for line in range(1, draw("lines", 15, k) + 2):
            lk = (k, ("int", line))
            cat = cats[draw("category", len(cats), *lk)]
            prod = prods[cat][_spark_xxhash64([("int", seed), "product", *lk]) % len(prods[cat])]
            price = (draw("price", 2451, *lk) + 50) / 100
            qty = draw("quantity", 6, *lk) + 1
            rows.append((ticket, when, store, cat, prod, price, qty))
    return rows


def test_generator_matches_brute_force(spark):
    catalog_rows = [("A1", "A"), ("A2", "A"), ("B1", "B"), ("B2", "B"), ("B3", "B"), ("Ñu", "Ü")]
    catalog = spark.createDataFrame(catalog_rows, "producto string, categoria string")
    got = synth.generate_sales(spark, catalog, 300, seed=5, as_of="2026-03-29 01:30:00",
                               n_stores=12, id_low=100, id_high=999, num_partitions=3)
    want = _brute_force_sales(catalog_rows, 300, 5, "2026-03-29 01:30:00", 12, 100, 999)
    assert sorted(map(tuple, got.collect())) == sorted(want)
