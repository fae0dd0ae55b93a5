"""Product classes, joint purchases, shelf gaps, refunds and forecasts against plain Python."""

import random
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations

import pytest

from tillpoint.operators import assortment, refunds, trends
from tillpoint.plans import tables
from tillpoint.schemas import SALES


def lines(spark, rows):
    """Sales rows from (ticket, time, store, product, price, units)."""
    return spark.createDataFrame([(t, at, s, "Bebidas", p, price, n) for t, at, s, p, price, n in rows], SALES)


def test_product_classes_with_ties_and_exact_limits(spark):
    rows = [(1, "2024-03-01 10:00:00", "A", p, price, 1) for p, price in [("x", 80.0), ("c", 5.0), ("b", 5.0), ("a", 5.0), ("d", 5.0)]]
    rows += [(2, "2024-03-01 10:00:00", "B", "solo", 0.01, 1)]
    got = assortment.store_abc_products(lines(spark, rows)).collect()
    assert {(r.tienda_id, r.producto, r.puesto, r.clase) for r in got} == {
        ("A", "x", 1, "A"), ("A", "a", 2, "B"), ("A", "b", 3, "B"), ("A", "c", 4, "B"), ("A", "d", 5, "C"), ("B", "solo", 1, "A"),
    }
    assert {r.cuota_acumulada for r in got if r.puesto == 5 or r.tienda_id == "B"} == {1.0}


@pytest.mark.parametrize("receipts", [100, 700])
def test_rules_equal_all_subsets(spark, receipts):
    draw = random.Random(receipts)
    # Made-up receipts; a, b and c often come together, and "rare" is on exactly 1% of them.
    baskets = [
        {p for p in "defgh" if draw.random() < 0.2} | ({"a", "b", "c"} if draw.random() < 0.3 else {"a"}) | ({"rare"} if i < receipts // 100 else set())
        for i in range(receipts)
    ]
    rows = [(i, "2024-03-01 10:00:00", "A", p, 1.0, 1) for i, b in enumerate(baskets) for p in b]
    counts = {}
    for b in baskets:
        for size in range(1, len(b) + 1):
            for s in combinations(sorted(b), size):
                counts[s] = counts.get(s, 0) + 1
    want = {}
    for s, n in counts.items():
        for c in s if len(s) > 1 and n * 100 >= receipts else ():
            rest = tuple(x for x in s if x != c)
            if n * 10 >= counts[rest] * 3:
                want[rest, c] = (n, n / receipts, n / counts[rest], Fraction(n * receipts, counts[rest] * counts[(c,)]))
    got = assortment.market_basket_rules(lines(spark, rows + rows[:50])).collect()
    assert len(got) == len(want) and any("rare" in r.antecedente for r in got)
    for r in got:
        n, support, confidence, lift = want[tuple(r.antecedente), r.consecuente]
        assert (r.tickets, r.soporte, r.confianza) == (n, support, confidence)
        assert r.lift == pytest.approx(float(lift))


def test_frequent_sets_grow_only_from_frequent_ones(spark):
    held = [["a", "b", "c", "d"]] * 3 + [["a", "b", "e"]] * 2 + [["b", "é"], []]
    receipts = spark.createDataFrame([(b,) for b in held], "items array<string>")
    found = assortment.frequent_sets(receipts, 3).collect()
    want = {s: 3 for n in range(1, 5) for s in combinations("abcd", n)} | {("a",): 5, ("b",): 6, ("a", "b"): 5}
    assert {tuple(r["items"]): r.freq for r in found} == want and len(found) == len(want)


def test_refunds_use_up_earlier_sales(spark):
    draw = random.Random(5)
    rows = []
    for i in range(600):
        # Made-up sales and refunds, several at the same second.
        units, price = draw.choice([(1, 2.0), (2, 2.0), (-1, 2.0), (1, -2.0), (-3, 2.0), (1, 3.5), (-1, 3.5), (-1, -2.0), (0, 2.0), (None, 2.0)])
        rows.append((draw.choice([None, i]), f"2024-03-01 10:00:{draw.randrange(60):02d}", draw.choice("AB"), draw.choice("xy"), price, units))
    rows += [(1, "never", "A", "x", -2.0, 5), (1, "2024-03-01 10:00:00", " ", "x", -2.0, 5)]
    groups = {}
    for t, at, s, p, price, n in rows[:600]:
        if n and not (n < 0 and price < 0):
            sold, back = groups.setdefault((s, p, abs(price)), {}).setdefault(at, [[], []])
            (back if n * price < 0 else sold).append((abs(n), t))
    want = set()
    for key, moves in groups.items():
        stock = 0
        for at in sorted(moves):
            sold, back = moves[at]
            stock += sum(n for n, _ in sold)
            units = sum(n for n, _ in back)
            if units > stock:
                want.add((*key, at, units, units - stock, tuple(sorted({t for _, t in back if t is not None}))))
            stock = max(0, stock - units)
    got = refunds.unmatched_refunds(lines(spark, rows)).collect()
    assert want and {(*r[:6], tuple(r.tickets)) for r in got} == want and len(got) == len(want)


def test_sales_without_refunds_are_left_out_early(spark):
    rows = [(1, "2024-03-01 10:00:00", "A", "x", 2.0, 3), (2, "2024-03-01 10:00:00", "A", "y", 2.0, 3), (3, "2024-03-01 11:00:00", "A", "x", 2.0, -4)]
    found = refunds.unmatched_refunds(lines(spark, rows))
    assert [(r.producto, r.unidades_devueltas, r.unidades_sin_venta, r.tickets) for r in found.collect()] == [("x", 4, 1, [3])]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()


def daily_sales(spark, units_on, days=70):
    start = date(2024, 1, 1)
    rows = [(i, f"{start + timedelta(i)} 10:00:00", s, "x", 1.0, units_on(i, s)) for i in range(days) for s in "AB" if units_on(i, s)]
    return lines(spark, rows)


def test_forecast_learns_a_weekly_pattern_without_looking_ahead(spark):
    def usual(i, s):
        return (20 if i % 7 in (4, 5) else 4 if i % 7 else 0) * (2 if s == "A" else 1) + i % 2

    def changed(i, s):
        return usual(i, s) if i < 63 else 500

    got = {(r.tienda_id, r.fecha): r for r in trends.demand_forecast(daily_sales(spark, usual)).collect()}
    assert len(got) == 2 * 14
    past = [r for r in got.values() if r.unidades_reales is not None]
    assert len(past) == 14
    assert all(abs(r.unidades_previstas - r.unidades_reales) < 3 for r in past)
    other = {(r.tienda_id, r.fecha): r for r in trends.demand_forecast(daily_sales(spark, changed)).collect()}
    for r in past:
        assert other[r.tienda_id, r.fecha].unidades_previstas == r.unidades_previstas
        assert other[r.tienda_id, r.fecha].unidades_reales == 500


def test_forecast_error_on_held_back_days(spark, data_dir):
    """At most 1.1 times the error of each pair's mean daily units."""
    folder = f"{data_dir}/sf0.01"
    sold = {}
    for r in tables._clean(spark, folder).selectExpr("tienda_id", "categoria", "to_date(substring(timestamp, 1, 10)) d", "cantidad").groupBy("tienda_id", "categoria", "d").sum("cantidad").collect():
        sold[r[0], r[1], r[2]] = r[3]
    first, last = min(k[2] for k in sold), max(k[2] for k in sold)
    split = last - timedelta(7)
    mean = {}
    for (s, c, d), n in sold.items():
        mean[s, c] = mean.get((s, c), 0) + (n / ((split - first).days + 1) if d <= split else 0)
    got = tables.demand_forecast(spark, folder).collect()
    assert len(got) == 14 * len(mean) and min(r.unidades_previstas for r in got) >= 0
    past = [r for r in got if r.fecha <= last]
    assert all(r.unidades_reales == sold.get((r.tienda_id, r.categoria, r.fecha), 0) for r in past)
    error = sum((r.unidades_previstas - r.unidades_reales) ** 2 for r in past)
    assert error <= 1.1 * sum((mean[r.tienda_id, r.categoria] - r.unidades_reales) ** 2 for r in past)


def test_empty_and_short_tables(spark):
    none, one = lines(spark, []), lines(spark, [(1, "2024-03-01 10:00:00", "A", "x", 2.0, 3)])
    for report in (assortment.store_abc_products, assortment.market_basket_rules, assortment.shelf_gaps, trends.revenue_bridge, trends.demand_forecast, refunds.unmatched_refunds):
        assert report(none).count() == 0
        report(one).collect()
    assert [r.unidades_previstas for r in trends.demand_forecast(one).orderBy("fecha").collect()] == [0.0] * 7 + [3.0] * 7
