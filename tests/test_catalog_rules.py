"""Catalog semantics on built rows: variant filters, text matching, prices, stars and previews."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from souk.operators import catalog, pricing
from souk.sources import schemas as S
from souk.sources.store import Store

AS_OF = "2026-04-22 10:30:00"
NOW = dt.datetime(2026, 4, 22, 10, 30)


@pytest.fixture(scope="module")
def shop(spark):
    # Made-up shop rows for the test.
    f = spark.createDataFrame
    accounts = f([(1, "Vendor Bee", "b@x", "b", ["vendor"]), (2, "Shopper", "s@x", "s", ["customer"])], S.ACCOUNTS)
    listings = f([
        (10, 1, "Red Lamp", "x" * 100, "Home ", 0, D("10.00"), D("0.00"), NOW, ["", " a.jpg", "b.jpg"]),
        (11, 1, "Desk 100%", "y" * 101, "home", 24, D("20.00"), D("15.00"), NOW + dt.timedelta(days=1, seconds=61),
         []),
        (12, 1, "Chair", "back\\slash", "Office", 12, D("30.00"), D("25.00"), None, ["c.jpg"]),
        (13, 2, "Orphan widget", "no vendor", "Home", 12, D("5.00"), None, None, []),
        (14, 1, "Bare", "none", "Home", 12, D("7.00"), None, NOW - dt.timedelta(days=1), []),
    ], S.LISTINGS)
    variants = f([(100, 10, "S", "Black", 0), (101, 10, "M", "Blue", 4), (102, 11, "L", "black", 2),
                  (103, 12, "S, M", "Red", 0)], S.VARIANTS)
    reviews = f([(1, 10, 2, 2, "", None, NOW), (2, 10, 2, 3, "", None, NOW), (3, 11, 2, 3, "", None, NOW),
                 (4, 11, 2, 4, "", None, NOW), (5, 12, 2, 4, "", None, NOW), (6, 12, 2, 3, "", None, NOW),
                 (7, 12, 2, 3, "", None, NOW)], S.REVIEWS)
    return Store.of(spark, accounts=accounts, listings=listings, variants=variants, reviews=reviews)


def ids(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_variant_filters_apply_to_single_variants(spark, shop):
    got = catalog.catalog_search(spark, shop, color="BLACK", availability="in_stock")
    assert ids(got, "product_id", "variant_id") == [(11, 102)]
    got = catalog.catalog_search(spark, shop, availability="out_of_stock")
    assert ids(got, "product_id", "variant_id") == [(10, 100), (12, 103)]


def test_no_variant_filter_keeps_products_without_variants(spark, shop):
    got = catalog.catalog_search(spark, shop, availability="anything")
    assert ids(got, "product_id", "variant_id") == sorted([(10, 100), (10, 101), (11, 102), (12, 103), (14, None)],
                                                          key=lambda t: (t[0], t[1] or -1))


def test_search_matches_vendor_name_and_keeps_wildcards(spark, shop):
    assert {r.product_id for r in catalog.catalog_search(spark, shop, search="vendor bee").collect()} == {10, 11, 12, 14}
    assert {r.product_id for r in catalog.catalog_search(spark, shop, search="desk 1_0%").collect()} == {11}
    assert {r.product_id for r in catalog.search_products(spark, shop, term="back\\slash").collect()} == {12}


def test_category_compares_ignoring_case_only(spark, shop):
    assert {r.product_id for r in catalog.catalog_search(spark, shop, category="HOME").collect()} == {11, 14}


def test_ratings_round_as_decimals_and_stars_half_even(spark, shop):
    ratings = {r.product_id: (r.avg_rating, r.review_count) for r in catalog.rating_summary(spark, shop).collect()}
    assert ratings[10] == (2.5, 2) and ratings[11] == (3.5, 2) and ratings[12] == (3.3333, 3)
    assert ratings[14] == (0.0, 0)
    cards = {r.product_id: r for r in catalog.product_cards(spark, shop, as_of=AS_OF).collect()}
    assert cards[10].stars == 2 and cards[11].stars == 4 and cards[12].stars == 3 and cards[14].stars is None


def test_cards_preview_warranty_prices_and_countdown(spark, shop):
    cards = {r.product_id: r for r in catalog.product_cards(spark, shop, as_of=AS_OF).collect()}
    assert cards[10].short_description == "x" * 100 and cards[11].short_description == "y" * 100 + "..."
    assert cards[10].warranty_months == 12 and cards[11].warranty_months == 24
    assert cards[10].effective_price == D("10.00")      # deadline equal to as_of has passed
    assert cards[11].effective_price == D("15.00") and cards[11].seconds_left == 86461
    assert cards[12].effective_price == D("25.00")      # no deadline: the discount holds
    assert cards[10].main_image == "" and cards[12].main_image == "c.jpg"
    assert (cards[10].first_variant_id, cards[10].first_stock, cards[10].out_of_stock) == (100, 0, True)
    assert cards[14].out_of_stock and cards[14].first_variant_id is None


def test_countdown_split_and_zero_discount(spark, shop):
    rows = {r.product_id: r for r in pricing.sale_countdowns(spark, shop, as_of=AS_OF).collect()}
    assert (rows[11].days, rows[11].hours, rows[11].minutes) == (1, 0, 1)
    assert rows[10].seconds_left is None and rows[10].shown_discount is None
    prices = {r.product_id: r for r in pricing.effective_prices(spark, shop, as_of=AS_OF).collect()}
    assert prices[10].list_price == D("0.00") and not prices[10].discount_active


def test_galleries_drop_blank_urls(spark, shop):
    rows = {r.product_id: r for r in catalog.product_galleries(spark, shop).collect()}
    assert rows[10].urls == [" a.jpg", "b.jpg"] and rows[10].main_image == " a.jpg" and rows[10].image_count == 2
    assert rows[11].urls == [] and rows[11].main_image is None


def test_catalog_nests_sorted_variants_and_empty_lists(spark, shop):
    rows = {r.product_id: r for r in catalog.catalog(spark, shop).collect()}
    assert [v.variant_id for v in rows[10].variants] == [100, 101]
    assert rows[14].variants == []


def test_facets_fold_case_but_keep_spaces(spark, shop):
    got = {(r.facet, r.key): r.value for r in catalog.facet_values(spark, shop).collect()}
    assert got[("color", "black")] == "Black"
    assert got[("category", "home ")] == "Home " and got[("category", "home")] == "Home"
    assert got[("size", "s, m")] == "S, M"


def test_product_index_positions(spark, shop):
    got = [r.product_id for r in catalog.product_index(spark, shop).orderBy("position").collect()]
    assert got == [14, 12, 11, 13, 10]


def test_countdown_ignores_session_time_zone(spark):
    # Made-up listing whose deadline lies across a daylight-saving change in New York.
    listings = spark.createDataFrame([(1, 1, "T", "d", "c", 12, D("5.00"), D("4.00"), dt.datetime(2026, 3, 9, 10, 30), [])],
                                     S.LISTINGS)
    store = Store.of(spark, listings=listings)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = pricing.sale_countdowns(spark, store, as_of="2026-03-07 10:30:00").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row.seconds_left, row.days, row.hours, row.minutes) == (172800, 2, 0, 0)
