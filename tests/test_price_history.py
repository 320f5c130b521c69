"""Price changes of cart lines against a plain serial run."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from souk.plans.price_history import cart_price_changes
from souk.sources.store import Store
from tests.serial import distinct_posts
from tests.serial_replay import Shop

AS_OF, LOADED = dt.datetime(2026, 5, 22, 10, 30), dt.datetime(2026, 4, 22, 10, 30)


def test_equals_a_serial_run(spark, sf001):
    names = ("accounts", "listings", "variants", "cart_lines", "wishlist_lines", "purchases", "purchase_lines", "claims", "reviews", "messages", "addresses")
    store = Store.at(spark, sf001)
    shop = Shop({name: store[name].collect() for name in names})
    stock = {v: row["stock"] for v, row in shop.variants.items()}

    def cost(variant, moment):
        product = shop.listings[shop.variants[variant]["product_id"]]
        lower = product["discount_price"] is not None and (product["discount_deadline"] is None or product["discount_deadline"] > moment)
        return product["discount_price" if lower else "price"]

    def known(variant):
        return shop.variants.get(variant, {}).get("product_id") in shop.listings

    then = {line: cost(line[1], LOADED) for line in shop.carts if known(line[1])}
    versions = len(shop.listings)
    posts = [r.asDict(True) for r in store.form_posts.where("action IN ('add_to_cart', 'set_cart_quantity', 'remove_from_cart', 'edit_product')").collect()]
    for post in distinct_posts(posts):
        accepted, _ = shop.apply(post)
        if post["action"] == "edit_product":
            versions += accepted
            shop.variants = {v: row | {"stock": stock[v]} for v, row in shop.variants.items() if v in stock}  # only prices matter here
        elif accepted and post["action"] == "add_to_cart" and known(variant := int(post["form"]["variant_id"])):
            then[post["actor_id"], variant] = cost(variant, post["posted_at"])
    expected = {(*line, then[line], cost(line[1], AS_OF)) for line in shop.carts if known(line[1]) and then[line] != cost(line[1], AS_OF)}
    folder = os.path.join(tempfile.mkdtemp(prefix="souk-test-prices-"), "out")
    found = cart_price_changes(spark, store, folder=folder).collect()
    assert len(found) == len(expected) > 0 and {tuple(r) for r in found} == expected
    assert spark.read.parquet(f"{folder}/price_history").count() == versions
