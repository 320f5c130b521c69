"""Shared line views: variants with their products, and de-duplicated cart, wishlist and order lines.

Every line table reaches its product through ``variants``; that join is defined once here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def variant_products(store) -> DataFrame:
    """Variants joined to their listing (variants of missing products drop out)."""
    products = store.listings.select("product_id", "vendor_id", "title", "category", "warranty_period", "price",
                                     "discount_price", "discount_deadline")
    return store.variants.join(products, "product_id")


def cart_lines(store) -> DataFrame:
    """One row per (cart_id, variant_id); repeated rows of a pair are summed."""
    return (store.cart_lines.groupBy("cart_id", "variant_id")
            .agg(F.min("customer_id").alias("customer_id"),
                 F.sum(F.col("quantity").cast("bigint")).cast("int").alias("quantity")))


def wishlist_lines(store) -> DataFrame:
    """One row per (wishlist_id, variant_id); repeated rows are copies."""
    return store.wishlist_lines.dropDuplicates(["wishlist_id", "variant_id"])


def order_lines(store) -> DataFrame:
    """One row per (order_id, variant_id); rows repeating a pair are copies."""
    return store.purchase_lines.dropDuplicates(["order_id", "variant_id"])
