"""Change jobs against serial models, over the small scale and the copy with dirty rows."""

from __future__ import annotations

import pytest
from souk.plans import checkout
from souk.sources.store import Store
from tests import serial


def rows(store, name):
    return [r.asDict(recursive=True) for r in store[name].collect()]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def store(spark, data_root, request):
    return Store.at(spark, f"{data_root}/{request.param}")


def test_allocation_equals_serial_run(store):
    expected = serial.allocation(rows(store, "variants"), rows(store, "cart_lines"))
    got = {r.customer_id: (r.accepted, r.units) for r in checkout.stock_allocation(store).result.collect()}
    assert got == expected


def test_checkout_batch_equals_serial_run(store):
    expected = serial.checkouts(rows(store, "accounts"), rows(store, "addresses"), rows(store, "variants"),
                                rows(store, "listings"), rows(store, "cart_lines"), rows(store, "form_posts"))
    got = {r.seq: (r.customer_id, r.reason, r.order_total) for r in checkout.checkout_changes(store).result.collect()}
    assert got == expected


def test_checkout_conserves_stock(store):
    changes = checkout.checkout_changes(store)
    before = {r.variant_id: r.stock for r in store.variants.collect()}
    after = {r.variant_id: r.stock for r in changes.tables["variants"].collect()}
    sold = {}
    top = max(r.order_id for r in store.purchases.collect())
    for line in changes.tables["purchase_lines"].where(f"order_id > {top}").collect():
        sold[line.variant_id] = sold.get(line.variant_id, 0) + line.quantity
    assert all(after[v] == before[v] - sold.get(v, 0) for v in before)


def test_changes_write_every_output(spark, data_root, tmp_path):
    store = Store.at(spark, f"{data_root}/sf0.001")
    changes = checkout.checkout_changes(store)
    changes.write(str(tmp_path / "next"))
    written = sorted(p.name for p in (tmp_path / "next").iterdir())
    assert written == ["cart_lines", "purchase_lines", "purchases", "rejected", "result", "variants"]
    assert spark.read.parquet(str(tmp_path / "next" / "purchases")).count() >= store.purchases.count()
