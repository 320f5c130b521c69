"""Parallel ranking, approximate reach accuracy, and nested product and order views."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from souk.operators import catalog, orders
from souk.operators.ranking import global_position, keyed_position
from tests.helpers import duck_rows, normal


def test_keyed_position_with_a_hot_key_and_null_keys(spark):
    rng = random.Random(5)
    rows = [("hot", rng.randint(0, 50), i) for i in range(400)] + [(None, rng.randint(0, 5), i) for i in range(400, 430)]
    rows += [(f"k{i % 7}", rng.randint(0, 9), i) for i in range(430, 500)]
    df = spark.createDataFrame(rows, "k string, t int, id long")
    got = {r.id: r.position for r in keyed_position(df, ["k"], [F.col("t").desc(), F.col("id")], partitions=8).collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == key), key=lambda r: (-r[1], r[2]))
        expected.update({r[2]: i + 1 for i, r in enumerate(ranked)})
    assert got == expected


def test_global_position_and_total(spark):
    df = spark.range(0, 1000).withColumn("t", (F.col("id") * 7919) % 101)
    rows = global_position(df, [F.col("t"), F.col("id")], partitions=8, total_name="n").collect()
    ranked = sorted(rows, key=lambda r: (r.t, r.id))
    assert [r.position for r in ranked] == list(range(1, 1001))
    assert {r.n for r in rows} == {1000}


def test_approximate_reach_within_bounds(spark, sf001):
    exact = {r.vendor_id: r.n for r in orders.vendor_customers(spark, sf001).groupBy("vendor_id")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    approx = {r.vendor_id: r.approx_customers for r in orders.approx_vendor_reach(spark, sf001).collect()}
    assert set(approx) == set(exact)
    close = sum(abs(approx[v] - exact[v]) <= 0.05 * exact[v] for v in exact)
    assert close >= 0.95 * len(exact)
    assert all(abs(approx[v] - exact[v]) <= max(0.15 * exact[v], 2) for v in exact)


VARIANTS_SQL = """
SELECT l.product_id, COALESCE(list(struct_pack(variant_id := v.variant_id, size := v.size, color := v.color,
       stock := v.stock) ORDER BY v.variant_id) FILTER (WHERE v.variant_id IS NOT NULL), []) AS variants
FROM listings l LEFT JOIN variants v ON v.product_id = l.product_id GROUP BY l.product_id
"""

LINES_SQL = """
SELECT p.order_id, list(struct_pack(variant_id := x.variant_id, title := l.title, vendor_id := l.vendor_id,
       quantity := x.quantity, item_status := x.item_status, price_paid := x.price_paid,
       effective_price := CASE WHEN l.discount_price IS NOT NULL AND (l.discount_deadline IS NULL
            OR l.discount_deadline > TIMESTAMP '2026-04-22 10:30:00') THEN l.discount_price ELSE l.price END)
       ORDER BY x.variant_id) AS lines
FROM purchases p JOIN (SELECT DISTINCT ON (order_id, variant_id) * FROM purchase_lines) x ON x.order_id = p.order_id
JOIN variants v ON v.variant_id = x.variant_id JOIN listings l ON l.product_id = v.product_id
GROUP BY p.order_id
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nested_variants_match(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    _, expected = duck_rows(path, VARIANTS_SQL, ["listings", "variants"])
    for query in (catalog.catalog, catalog.product_details, catalog.vendor_catalog):
        got = sorted((normal(r.product_id), normal([v.asDict() for v in r.variants]))
                     for r in query(spark, path).collect())
        assert got == sorted(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nested_order_lines_match(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    _, expected = duck_rows(path, LINES_SQL, ["purchases", "purchase_lines", "variants", "listings"])
    got = sorted((normal(r.order_id), normal([v.asDict() for v in r.lines]))
                 for r in orders.orders_with_lines(spark, path).collect())
    assert got == sorted(expected)


def test_vendor_view_sums_to_order_list_totals(spark, sf001):
    per_vendor = orders.vendor_orders_with_lines(spark, sf001)
    totals = {r.order_id: r.list_total for r in orders.order_list_totals(spark, sf001).collect()}
    summed = {}
    for r in per_vendor.collect():
        summed[r.order_id] = summed.get(r.order_id, 0) + r.vendor_total
        assert [line.variant_id for line in r.lines] == sorted(line.variant_id for line in r.lines)
    assert all(summed[o] == totals[o] for o in summed)
