"""Planted rule, key and foreign-key violations are found, and nothing else."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal as D

import pytest

from souk.operators import quality
from souk.sources import schemas as S
from souk.sources.store import Store

T0 = dt.datetime(2026, 4, 1, 12, 0)


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up rows for the test; each bad row breaks exactly the rule named beside it.
    f = spark.createDataFrame
    tables = {
        "accounts": f([(1, "Vee", "v@x.com", "vee", ["vendor"]), (2, "Cee", "c@x.com", "cee", ["customer"]),
                       (3, "A" * 101, "C@X.com ", "other", ["admin"]),            # too_long; email repeats 2's
                       (4, "Dee", None, "dee", [])], S.ACCOUNTS),                  # null_required
        "listings": f([(10, 1, "Lamp", "d", "Home", 12, D("10.00"), D("10.00"), None, []),   # discount_not_below
                       (11, 99, "Desk", "d", "Home", 12, D("20.00"), None, None, [])], S.LISTINGS),  # orphan vendor
        "variants": f([(100, 10, "S", "Red", -1), (101, 77, "M", "Blue", 3)], S.VARIANTS),  # negative; orphan
        "cart_lines": f([(5, 2, 100, 0), (5, 2, 100, 2)], S.CART_LINES),              # quantity; repeated key
        "wishlist_lines": f([(6, 2, 100)], S.WISHLIST_LINES),
        "purchases": f([(20, 2, " Delivered", D("1.00"), T0, None)], S.PURCHASES),     # bad_enum
        "purchase_lines": f([(20, 100, 1, D("1.00"), "Pending"), (21, 100, 1, D("1.00"), "Pending")],
                            S.PURCHASE_LINES),                                            # orphan order 21
        "claims": f([(30, 2, 20, 100, "t", "d", "Swap", "Pending", None, T0)], S.CLAIMS),  # bad_enum demand
        "reviews": f([(40, 10, 2, 6, "ok", None, T0)], S.REVIEWS),                     # rating_out_of_range
        "messages": f([(50, 2, 2, None, None, 30, "hi", None, T0)], S.MESSAGES),       # no_recipient
        "addresses": f([(60, 2, "R", "1", "l", None, "c", "s", "z", "Cabin", True)], S.ADDRESSES),  # bad_enum
    }
    return Store.of(spark, **tables)


def test_row_rules(spark, planted):
    got = {tuple(r) for r in quality.row_violations(spark, planted).collect()}
    assert got == {("accounts", "3", "too_long"), ("accounts", "4", "null_required"),
                   ("listings", "10", "discount_not_below_price"), ("variants", "100", "negative_stock"),
                   ("cart_lines", "5,100", "quantity_not_positive"), ("purchases", "20", "bad_enum"),
                   ("claims", "30", "bad_enum"), ("reviews", "40", "rating_out_of_range"),
                   ("messages", "50", "no_recipient"), ("addresses", "60", "bad_enum")}


def test_key_rules(spark, planted):
    got = {tuple(r) for r in quality.key_violations(spark, planted).collect()}
    assert got == {("accounts", "email", "c@x.com", 2), ("cart_lines", "cart_id,variant_id", "5,100", 2)}


def test_orphans(spark, planted):
    got = {tuple(r) for r in quality.orphan_rows(spark, planted).collect()}
    assert got == {("listings", "vendor_id", "11", 99), ("variants", "product_id", "101", 77),
                   ("purchase_lines", "order_id", "21,100", 21)}


def test_summary_counts(spark, planted):
    got = {(r.table_name, r.check_kind, r.rule): (r.violations, r.total_rows)
           for r in quality.quality_summary(spark, planted).collect()}
    assert got[("accounts", "row", "too_long")] == (1, 4)
    assert got[("cart_lines", "key", "cart_id,variant_id")] == (1, 2)
    assert got[("purchase_lines", "orphan", "order_id")] == (1, 2)
    assert len(got) == 15


def test_keys_of_large_tables_are_counted_in_more_parts(spark, planted, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 1)
    found = quality.key_violations(spark, planted)
    assert found.rdd.getNumPartitions() >= sum(planted[table].count() for table, _, _ in quality.KEYS)
    assert {tuple(r) for r in found.collect()} == {("accounts", "email", "c@x.com", 2), ("cart_lines", "cart_id,variant_id", "5,100", 2)}


def test_rows_are_not_sorted_to_find_their_parents(spark, planted):
    plan = quality.orphan_rows(spark, planted)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("ShuffledHashJoin") == len(quality.FOREIGN_KEYS)
    assert "SortMergeJoin" not in plan


def test_all_checks_together_sort_no_rows_either(spark, planted):
    plan = quality.violation_details(planted)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("ShuffledHashJoin") == len(quality.FOREIGN_KEYS)
    assert "SortMergeJoin" not in plan


def test_parents_of_large_tables_are_held_in_more_parts(spark, planted, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 1)
    found = quality.orphan_rows(spark, planted)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"RepartitionByExpression \[_parent#\d+L?\], 5", plan)) == len(quality.FOREIGN_KEYS)
    assert {r.row_key for r in found.collect()} == {"11", "101", "21,100"}
