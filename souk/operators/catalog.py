"""Catalog operators: search, cards, ratings, nested product views, stock, galleries and facets.

Variants are nested per product only (a product's variant list is small); everything else stays flat.
Joins are plain equi-joins: Spark broadcasts a side only when its measured size is under the broadcast
threshold, and adaptive execution splits skewed keys such as the vendor that owns many listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.parse import ts_literal
from souk.functions.pricing import effective_price, list_price
from souk.functions.roles import has_role
from souk.functions.text import contains_pattern, no_filter
from souk.operators.ranking import global_position
from souk.sources.store import as_store

VARIANT_FIELDS = ("variant_id", "size", "color", "stock")


def vendors_of(accounts: DataFrame) -> DataFrame:
    """Accounts holding the vendor role, as (vendor_id, vendor_name)."""
    return (accounts.where(has_role("vendor"))
            .select(F.col("user_id").alias("vendor_id"), F.col("name").alias("vendor_name")))


def ratings(store, products: DataFrame | None = None) -> DataFrame:
    """(product_id, avg_rating, review_count) for reviewed products only.

    The mean is taken as a decimal and rounded half-up to four places before becoming a double, so it
    does not depend on floating-point summation order. With ``products``, only their reviews are read
    into the aggregate.
    """
    reviews = store.reviews
    if products is not None:
        reviews = reviews.join(products.select("product_id"), "product_id", "left_semi")
    return (reviews.groupBy("product_id")
            .agg(F.avg(F.col("rating").cast("decimal(10,0)")).alias("_avg"),
                 F.count(F.lit(1)).alias("review_count"))
            .select("product_id", F.round("_avg", 4).cast("double").alias("avg_rating"), "review_count"))


def with_ratings(products: DataFrame, store, narrow: bool = False) -> DataFrame:
    """Left join ratings onto products; unreviewed products get 0 and 0.

    ``narrow`` restricts the rating aggregate to ``products`` first (worth it when a filter selected few).
    """
    return (products.join(ratings(store, products if narrow else None), "product_id", "left")
            .withColumn("avg_rating", F.coalesce("avg_rating", F.lit(0.0)))
            .withColumn("review_count", F.coalesce("review_count", F.lit(0)).cast("bigint")))


def nested_variants(variants: DataFrame) -> DataFrame:
    """(product_id, variants): each product's variants as structs sorted by variant_id.

    Grouped before any join, so a product without variants gets an empty list rather than one NULL struct.
    """
    return (variants.groupBy("product_id")
            .agg(F.array_sort(F.collect_list(F.struct(*VARIANT_FIELDS))).alias("variants")))


def attach_variants(products: DataFrame, variants: DataFrame) -> DataFrame:
    empty = F.array().cast("array<struct<variant_id:bigint,size:string,color:string,stock:int>>")
    return (products.join(nested_variants(variants), "product_id", "left")
            .withColumn("variants", F.coalesce("variants", empty)))


def rating_summary(spark: SparkSession, tables) -> DataFrame:
    """Average rating (4 places) and review count for every listed product; 0 and 0 when unreviewed."""
    store = as_store(spark, tables)
    return with_ratings(store.listings.select("product_id"), store).select("product_id", "avg_rating",
                                                                           "review_count")


def catalog(spark: SparkSession, tables) -> DataFrame:
    """Every product with its rating and its variants in id order."""
    store = as_store(spark, tables)
    products = store.listings.select("product_id", "title", "price", "discount_price", "discount_deadline")
    return attach_variants(with_ratings(products, store), store.variants).select(
        "product_id", "title", "price", "discount_price", "discount_deadline", "avg_rating", "review_count",
        "variants")


def _variant_filter(color, size, availability):
    cond = F.lit(True)
    active = False
    if not no_filter(color):
        cond = cond & (F.lower("color") == F.lower(F.lit(color)))
        active = True
    if not no_filter(size):
        cond = cond & (F.lower("size") == F.lower(F.lit(size)))
        active = True
    if availability == "in_stock":
        cond = cond & (F.col("stock") > 0)
        active = True
    elif availability == "out_of_stock":
        cond = cond & (F.col("stock") == 0)
        active = True
    return cond, active


def _search_parts(store, search, category, color, size, availability):
    """Matching products (with vendor name and rating) and their passing variants."""
    products = store.listings.join(vendors_of(store.accounts), "vendor_id")
    if not no_filter(search):
        pattern = contains_pattern(search)
        products = products.where(F.col("title").ilike(pattern) | F.col("description").ilike(pattern)
                                  | F.col("vendor_name").ilike(pattern))
    if not no_filter(category):
        products = products.where(F.lower("category") == F.lower(F.lit(category)))
    cond, active = _variant_filter(color, size, availability)
    passing = store.variants.where(cond).select("product_id", *VARIANT_FIELDS)
    filtered = not (no_filter(search) and no_filter(category))
    return with_ratings(products, store, narrow=filtered), passing, active


def catalog_search(spark: SparkSession, tables, search=None, category=None, color=None, size=None,
                   availability=None) -> DataFrame:
    """Shop search: products matching text, category and variant filters, one row per passing variant.

    Variant filters (color, size, availability 'in_stock' / 'out_of_stock') apply to single variants: with
    any set, a product appears once per passing variant and not at all without one. With none set a
    product appears once per variant, or once with NULL variant columns when it has none. ``search``
    matches title, description or vendor name ignoring case; '%' and '_' are wildcards.
    """
    store = as_store(spark, tables)
    products, passing, active = _search_parts(store, search, category, color, size, availability)
    joined = products.join(passing, "product_id", "inner" if active else "left")
    return joined.select("product_id", "title", "vendor_name", "category", "warranty_period", "price",
                         "discount_price", "discount_deadline", "avg_rating", "review_count", "variant_id",
                         "size", "color", "stock")


def product_cards(spark: SparkSession, tables, as_of="2026-04-22 10:30:00", search=None, category=None,
                  color=None, size=None, availability=None) -> DataFrame:
    """Listing feed: one card per product selected as by ``catalog_search``.

    Carries a 100-character description preview, warranty (12 when 0), effective price, stars (half-even
    rounded mean, NULL when unreviewed), main image, the lowest-id passing variant and its stock, and the
    seconds left on a future discount deadline.
    """
    store = as_store(spark, tables)
    now = ts_literal(as_of)
    products, passing, active = _search_parts(store, search, category, color, size, availability)
    first = (passing.groupBy("product_id")
             .agg(F.min(F.struct("variant_id", "stock")).alias("_first"))
             .select("product_id", F.col("_first.variant_id").alias("first_variant_id"),
                     F.col("_first.stock").alias("first_stock")))
    cards = products.join(first, "product_id", "inner" if active else "left")
    short = F.when(F.length("description") > 100, F.concat(F.substring("description", 1, 100), F.lit("...")))
    return cards.select(
        "product_id", "title",
        short.otherwise(F.col("description")).alias("short_description"),
        "vendor_name",
        F.when(F.col("warranty_period") == 0, F.lit(12)).otherwise(F.col("warranty_period"))
        .cast("int").alias("warranty_months"),
        "price",
        effective_price(now).alias("effective_price"),
        F.when(F.col("review_count") > 0, F.bround("avg_rating", 0).cast("int")).alias("stars"),
        "review_count",
        F.get("image_urls", 0).alias("main_image"),
        "first_variant_id", "first_stock",
        (F.col("first_stock").isNull() | (F.col("first_stock") == 0)).alias("out_of_stock"),
        F.when(F.col("discount_deadline") > now,
               F.timestamp_diff("SECOND", now, F.col("discount_deadline"))).cast("bigint").alias("seconds_left"),
    )


def search_products(spark: SparkSession, tables, term="phone") -> DataFrame:
    """Admin search: one row per variant of products whose title or description contains ``term``."""
    store = as_store(spark, tables)
    pattern = contains_pattern(term)
    matching = store.listings.where(F.col("title").ilike(pattern) | F.col("description").ilike(pattern))
    return (matching.join(store.variants, "product_id")
            .select("product_id", "title", "price", "discount_price", "variant_id", "size", "color", "stock"))


def product_details(spark: SparkSession, tables, ids: DataFrame | None = None) -> DataFrame:
    """Product page data: every listing column with all variants (by id) and the stored image list."""
    store = as_store(spark, tables)
    products = store.listings
    if ids is not None:
        products = products.join(ids.select("product_id"), "product_id", "left_semi")
    return attach_variants(products, store.variants).select(
        "product_id", "vendor_id", "title", "description", "category", "warranty_period", "price",
        "discount_price", "discount_deadline", "image_urls", "variants")


def vendor_catalog(spark: SparkSession, tables, vendor_id=None) -> DataFrame:
    """Vendors' product management view with nested variants; the rating column is always 0.0."""
    store = as_store(spark, tables)
    products = store.listings
    if vendor_id is not None:
        products = products.where(F.col("vendor_id") == F.lit(vendor_id))
    return attach_variants(products, store.variants).select(
        "vendor_id", "product_id", "title", "category", "warranty_period", "price", "discount_price",
        "discount_deadline", F.lit(0.0).alias("rating"), "variants")


def product_stock(spark: SparkSession, tables) -> DataFrame:
    """Total stock (negative values included) and variant count per product; 0 without variants."""
    store = as_store(spark, tables)
    totals = (store.variants.groupBy("product_id")
              .agg(F.sum(F.col("stock").cast("bigint")).alias("total_stock"),
                   F.count(F.lit(1)).alias("variant_count")))
    return (store.listings.select("product_id", "vendor_id").join(totals, "product_id", "left")
            .select("product_id", "vendor_id",
                    F.coalesce("total_stock", F.lit(0)).cast("bigint").alias("total_stock"),
                    F.coalesce("variant_count", F.lit(0)).cast("bigint").alias("variant_count")))


def product_galleries(spark: SparkSession, tables) -> DataFrame:
    """Image gallery per product: stored URLs without blank ones, and the first as the main image."""
    store = as_store(spark, tables)
    urls = F.filter(F.coalesce("image_urls", F.array().cast("array<string>")), lambda u: u.rlike(r"(?U)\S"))
    return (store.listings.select("product_id", urls.alias("urls"))
            .select("product_id", "urls", F.get("urls", 0).alias("main_image"),
                    F.size("urls").cast("int").alias("image_count")))


def facet_values(spark: SparkSession, tables) -> DataFrame:
    """Distinct filter values: colors, categories and sizes, one entry per spelling ignoring case.

    ``value`` is the smallest spelling of a group by code point; NULLs are skipped, and for sizes ''.
    """
    store = as_store(spark, tables)
    raw = (store.variants.select(F.lit("color").alias("facet"), F.col("color").alias("value"))
           .unionByName(store.listings.select(F.lit("category").alias("facet"), F.col("category").alias("value")))
           .unionByName(store.variants.where(F.col("size") != "")
                        .select(F.lit("size").alias("facet"), F.col("size").alias("value"))))
    return (raw.where(F.col("value").isNotNull())
            .groupBy("facet", F.lower("value").alias("key"))
            .agg(F.min("value").alias("value")))


def products_by_variant(spark: SparkSession, tables, color=None, size=None, in_stock=True) -> DataFrame:
    """Product fields repeated once per variant passing the color, size and stock conditions."""
    store = as_store(spark, tables)
    variants = store.variants
    if color is not None:
        variants = variants.where(F.lower("color") == F.lower(F.lit(color)))
    if size is not None:
        variants = variants.where(F.lower("size") == F.lower(F.lit(size)))
    if in_stock is True:
        variants = variants.where(F.col("stock") > 0)
    elif in_stock is False:
        variants = variants.where(F.col("stock") == 0)
    return (variants.join(store.listings.select("product_id", "title", "category", "price"), "product_id")
            .select("variant_id", "product_id", "title", "category", "price", "color", "size", "stock"))


def products_in_price_range(spark: SparkSession, tables, low="50.00", high="500.00") -> DataFrame:
    """In-stock variants whose product's list price lies in [low, high]; the deadline is ignored."""
    store = as_store(spark, tables)
    lo, hi = F.lit(str(low)).cast("decimal(10,2)"), F.lit(str(high)).cast("decimal(10,2)")
    products = (store.listings.select("product_id", "title", list_price().alias("list_price"))
                .where(F.col("list_price").between(lo, hi)))
    return (store.variants.where(F.col("stock") > 0).join(products, "product_id")
            .select("variant_id", "product_id", "title", "list_price", "stock"))


def product_index(spark: SparkSession, tables) -> DataFrame:
    """Alphabetical picker: (product_id, title, position) by lower-cased title, then product_id."""
    store = as_store(spark, tables)
    base = store.listings.select("product_id", "title", F.lower("title").alias("_key"))
    return global_position(base, [F.col("_key"), F.col("product_id")]).select("product_id", "title", "position")


def product_vendors(spark: SparkSession, tables) -> DataFrame:
    """Product titles with the name of their vendor; products whose vendor is no vendor account drop out."""
    store = as_store(spark, tables)
    return (store.listings.select("product_id", "title", "vendor_id")
            .join(vendors_of(store.accounts), "vendor_id")
            .select("product_id", "title", "vendor_id", "vendor_name"))


def vendor_products(spark: SparkSession, tables, vendor_id=None) -> DataFrame:
    """Flat listing rows of one vendor, or of every vendor when ``vendor_id`` is None."""
    store = as_store(spark, tables)
    rows = store.listings
    if vendor_id is not None:
        rows = rows.where(F.col("vendor_id") == F.lit(vendor_id))
    return rows.select("product_id", "vendor_id", "title", "category", "price", "discount_price",
                       "warranty_period")


# Reference statements for DuckDB over the same tables, used by the tests to check the queries above.
_RATINGS_SQL = """
    SELECT product_id,
           ((SUM(rating)::BIGINT * 20000 + COUNT(*)) // (2 * COUNT(*)))::DOUBLE / 10000.0 AS avg_rating,
           COUNT(*)::BIGINT AS review_count
    FROM reviews GROUP BY product_id
"""

RATING_SUMMARY_SQL = f"""
SELECT l.product_id, COALESCE(r.avg_rating, 0.0) AS avg_rating, COALESCE(r.review_count, 0)::BIGINT AS review_count
FROM listings l LEFT JOIN ({_RATINGS_SQL}) r USING (product_id)
"""

CATALOG_SEARCH_WIDGET_IN_STOCK_SQL = f"""
SELECT l.product_id, l.title, a.name AS vendor_name, l.category, l.warranty_period, l.price, l.discount_price,
       l.discount_deadline, COALESCE(r.avg_rating, 0.0) AS avg_rating,
       COALESCE(r.review_count, 0)::BIGINT AS review_count, v.variant_id, v.size, v.color, v.stock
FROM listings l
JOIN accounts a ON a.user_id = l.vendor_id AND list_contains(a.roles, 'vendor')
JOIN variants v ON v.product_id = l.product_id AND v.stock > 0
LEFT JOIN ({_RATINGS_SQL}) r ON r.product_id = l.product_id
WHERE l.title ILIKE '%widget%' OR l.description ILIKE '%widget%' OR a.name ILIKE '%widget%'
"""

PRODUCT_CARDS_WIDGET_IN_STOCK_SQL = f"""
WITH first_variant AS (
    SELECT product_id, arg_min(variant_id, variant_id) AS first_variant_id, arg_min(stock, variant_id) AS first_stock
    FROM variants WHERE stock > 0 GROUP BY product_id)
SELECT l.product_id, l.title,
       CASE WHEN length(l.description) > 100 THEN substr(l.description, 1, 100) || '...' ELSE l.description END
           AS short_description,
       a.name AS vendor_name,
       (CASE WHEN l.warranty_period = 0 THEN 12 ELSE l.warranty_period END)::INTEGER AS warranty_months,
       l.price,
       CASE WHEN l.discount_price IS NOT NULL AND (l.discount_deadline IS NULL
                 OR l.discount_deadline > TIMESTAMP '2026-04-22 10:30:00') THEN l.discount_price ELSE l.price END
           AS effective_price,
       CASE WHEN r.review_count > 0 THEN round_even(r.avg_rating, 0)::INTEGER END AS stars,
       COALESCE(r.review_count, 0)::BIGINT AS review_count,
       l.image_urls[1] AS main_image, f.first_variant_id, f.first_stock,
       (f.first_stock IS NULL OR f.first_stock = 0) AS out_of_stock,
       CASE WHEN l.discount_deadline > TIMESTAMP '2026-04-22 10:30:00'
            THEN ((epoch_us(l.discount_deadline) - epoch_us(TIMESTAMP '2026-04-22 10:30:00')) // 1000000)::BIGINT
       END AS seconds_left
FROM listings l
JOIN accounts a ON a.user_id = l.vendor_id AND list_contains(a.roles, 'vendor')
JOIN first_variant f ON f.product_id = l.product_id
LEFT JOIN ({_RATINGS_SQL}) r ON r.product_id = l.product_id
WHERE l.title ILIKE '%widget%' OR l.description ILIKE '%widget%' OR a.name ILIKE '%widget%'
"""

SEARCH_PRODUCTS_PHONE_SQL = """
SELECT l.product_id, l.title, l.price, l.discount_price, v.variant_id, v.size, v.color, v.stock
FROM listings l JOIN variants v ON v.product_id = l.product_id
WHERE l.title ILIKE '%phone%' OR l.description ILIKE '%phone%'
"""

PRODUCT_STOCK_SQL = """
SELECT l.product_id, l.vendor_id, COALESCE(SUM(v.stock), 0)::BIGINT AS total_stock,
       COUNT(v.variant_id)::BIGINT AS variant_count
FROM listings l LEFT JOIN variants v ON v.product_id = l.product_id
GROUP BY l.product_id, l.vendor_id
"""

FACET_VALUES_SQL = """
SELECT facet, lower(value) AS key, min(value) AS value FROM (
    SELECT 'color' AS facet, color AS value FROM variants
    UNION ALL SELECT 'category', category FROM listings
    UNION ALL SELECT 'size', size FROM variants WHERE size <> ''
) WHERE value IS NOT NULL GROUP BY facet, lower(value)
"""

PRODUCTS_BY_VARIANT_IN_STOCK_SQL = """
SELECT v.variant_id, v.product_id, l.title, l.category, l.price, v.color, v.size, v.stock
FROM variants v JOIN listings l ON l.product_id = v.product_id WHERE v.stock > 0
"""

PRODUCTS_IN_PRICE_RANGE_SQL = """
SELECT v.variant_id, v.product_id, l.title, COALESCE(l.discount_price, l.price) AS list_price, v.stock
FROM variants v JOIN listings l ON l.product_id = v.product_id
WHERE v.stock > 0 AND COALESCE(l.discount_price, l.price) BETWEEN 50.00 AND 500.00
"""

PRODUCT_INDEX_SQL = """
SELECT product_id, title, row_number() OVER (ORDER BY lower(title) COLLATE "C", product_id)::BIGINT AS position
FROM listings
"""

PRODUCT_VENDORS_SQL = """
SELECT l.product_id, l.title, l.vendor_id, a.name AS vendor_name
FROM listings l JOIN accounts a ON a.user_id = l.vendor_id AND list_contains(a.roles, 'vendor')
"""

VENDOR_PRODUCTS_SQL = """
SELECT product_id, vendor_id, title, category, price, discount_price, warranty_period FROM listings
"""

PRODUCT_GALLERIES_SQL = """
WITH g AS (SELECT product_id, list_filter(COALESCE(image_urls, []), lambda u: regexp_matches(u, '\\S')) AS urls
           FROM listings)
SELECT product_id, urls, urls[1] AS main_image, len(urls)::INTEGER AS image_count FROM g
"""
