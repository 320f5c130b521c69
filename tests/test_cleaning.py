"""Cleaning a raw export: against a plain serial model, and nothing left to complain about afterwards."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from souk.operators import quality
from souk.plans.cleaning import PARENTS_FIRST, _graded, clean_snapshot
from souk.sources import schemas as S
from souk.sources.store import Store

from tests.serial import fold
from tests.test_quality import planted


def new_folder():
    return os.path.join(tempfile.mkdtemp(prefix="souk-test-clean-"), "out")


def written(spark, folder):
    return Store.of(spark, **{t: spark.read.parquet(f"{folder}/clean/{t}") for t in PARENTS_FIRST})


def serial_counts(store):
    """(repeated, broken, duplicate, orphaned, kept) per table, taking rows one at a time."""
    broken = {(r.table_name, r.row_key) for r in quality.row_violation_rows(store).collect()}
    kept, counts = {}, {}
    for table in PARENTS_FIRST:
        rows = [r.asDict() for r in store[table].collect()]
        different = {repr(r): r for r in rows}.values()
        pk = S.PRIMARY_KEYS[table]
        sound = [r for r in different if (table, ",".join(str(r[c]) for c in pk if r[c] is not None)) not in broken]
        keys = [(cols, folded) for name, cols, folded in quality.KEYS if name == table]
        held, first = set(), []
        for r in sorted(sound, key=lambda r: (*[r[c] for c in pk], -r.get("quantity", 0))):
            values = [(cols, *[fold(r[c]) if folded else r[c] for c in cols]) for cols, folded in keys]
            if not held.intersection(values):
                held.update(values)
                first.append(r)
        people = kept.get("accounts", first if table == "accounts" else [])
        parents = {role: {a["user_id"] for a in people if role in (a["roles"] or [])} for role in S.ROLES}
        parents["account"] = {a["user_id"] for a in people}
        for kind, name, column in (("listing", "listings", "product_id"), ("variant", "variants", "variant_id"),
                                   ("order", "purchases", "order_id"), ("claim", "claims", "return_id")):
            parents[kind] = {r[column] for r in kept.get(name, [])}
        links = [(column, kind) for name, column, kind in quality.FOREIGN_KEYS if name == table]
        kept[table] = [r for r in first if all(r[c] is None or r[c] in parents[kind] for c, kind in links)]
        counts[table] = (len(rows) - len(different), len(different) - len(sound), len(sound) - len(first),
                         len(first) - len(kept[table]), len(kept[table]))
    return counts


def check(spark, store):
    folder = new_folder()
    found = {r.table_name: r for r in clean_snapshot(spark, store, folder).collect()}
    assert {t: tuple(r)[2:] for t, r in found.items()} == serial_counts(store)
    assert all(r.rows_read == sum(tuple(r)[2:]) for r in found.values())
    clean = written(spark, folder)
    assert quality.violation_details(clean).isEmpty()
    for table in PARENTS_FIRST:
        aside = spark.read.parquet(f"{folder}/quarantine/{table}")
        assert sum(r.copies for r in aside.collect()) == found[table].rows_read - found[table].rows_kept
        assert clean[table].exceptAll(store[table]).isEmpty()
    return clean


def test_stored_tables(spark, sf0001):
    check(spark, Store.at(spark, sf0001))


def test_lost_accounts_take_their_rows_along(spark, planted):
    # Made-up accounts: 6 shares a name with 5, which leaves for 2's email, so 6 stays; 7 repeats 6's username.
    people = [(2, "Cee", "c@x.com", "cee", ["customer"]), (5, "Eve", "C@x.com ", "eve", ["vendor"]),
              (6, "Fay", "f@x.com", "EVE", ["vendor"]), (7, "Gus", "g@x.com", "eve ", ["vendor"])]
    store = planted.with_tables(
        accounts=spark.createDataFrame(people + people[:1] * 3, S.ACCOUNTS),
        listings=spark.createDataFrame([(n, n, "Lamp", "d", "Home", 12, 10, None, None, [None]) for n in (5, 6, 7)],
                                       "product_id long, vendor_id long, title string, description string, category string, "
                                       "warranty_period int, price int, discount_price int, discount_deadline timestamp_ntz, "
                                       "image_urls array<string>"),
        variants=spark.createDataFrame([(50, 5, "S", "Red", 1), (60, 6, "S", "Red", 1)], S.VARIANTS),
        cart_lines=spark.createDataFrame([(1, 2, 60, 1), (1, 2, 60, 4), (1, 2, 50, 1)], S.CART_LINES))
    clean = check(spark, store)
    assert [r.user_id for r in clean.accounts.orderBy("user_id").collect()] == [2, 6]
    assert [(r.variant_id, r.quantity) for r in clean.cart_lines.collect()] == [(60, 4)]
    assert all(r.rows_read == r.rows_kept for r in clean_snapshot(spark, clean, new_folder()).collect())


def test_empty_tables(spark):
    store = Store.of(spark, **{t: spark.createDataFrame([], s) for t, s in S.STATE_SCHEMAS.items()})
    assert {tuple(r)[1:] for r in clean_snapshot(spark, store, new_folder()).collect()} == {(0,) * 6}


def test_texts_do_not_travel_to_be_compared(planted):
    for table in PARENTS_FIRST:
        assert not {"description", "text", "title", "address_line1", "image_urls"}.intersection(_graded(table, planted[table]).columns)


def test_rows_a_microsecond_apart_share_a_key(spark, planted):
    # Made-up orders.
    times = [dt.datetime(2026, 4, 1, 12, 0, 0, n) for n in (1, 2)]
    store = planted.with_tables(purchases=spark.createDataFrame([(20, 2, "Pending", None, t, None) for t in times]
                                                                + [(21, 2, "Pending", 1, t, None) for t in times],
                                                                "order_id long, customer_id long, order_status string, total_price int, "
                                                                "ordered_at timestamp_ntz, delivered_at timestamp_ntz"))
    found = {r.table_name: tuple(r)[1:] for r in clean_snapshot(spark, store, new_folder()).collect()}
    assert found["purchases"] == (4, 0, 2, 1, 0, 1)
