"""Reviews with reviewer and product names, and the sortable review feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.operators.ranking import global_position
from souk.sources.store import as_store


def _reviewers(store) -> DataFrame:
    return store.accounts.select(F.col("user_id").alias("customer_id"), F.col("name").alias("reviewer_name"))


def product_reviews(spark: SparkSession, tables, product_id=None, customer_id=None) -> DataFrame:
    """Reviews whose author account exists, with the reviewer's name; filter by product or author."""
    store = as_store(spark, tables)
    rows = store.reviews
    if product_id is not None:
        rows = rows.where(F.col("product_id") == F.lit(product_id))
    if customer_id is not None:
        rows = rows.where(F.col("customer_id") == F.lit(customer_id))
    return rows.join(_reviewers(store), "customer_id").select(
        "review_id", "product_id", "customer_id", "reviewer_name", "rating", "description", "date")


FEED_ORDERS = {
    "date_oldest": lambda: [F.col("date").asc_nulls_first()],
    "date_newest": lambda: [F.col("date").desc_nulls_last()],
    "rating_high": lambda: [F.col("rating").desc_nulls_last()],
    "rating_low": lambda: [F.col("rating").asc_nulls_first()],
}


def review_feed(spark: SparkSession, tables, product_id=None, rating=None, sort_by="rating_high") -> DataFrame:
    """Reviews page: reviews with product and reviewer names, filtered and ranked by ``sort_by``.

    Sorts: date_oldest, date_newest, rating_high, rating_low; anything else is newest first. Ties break
    by review_id ascending.
    """
    store = as_store(spark, tables)
    rows = store.reviews
    if product_id is not None:
        rows = rows.where(F.col("product_id") == F.lit(product_id))
    if rating is not None:
        rows = rows.where(F.col("rating") == F.lit(rating))
    rows = (rows.join(store.listings.select("product_id", F.col("title").alias("product_title")), "product_id")
            .join(_reviewers(store), "customer_id"))
    order = FEED_ORDERS.get(sort_by, FEED_ORDERS["date_newest"])() + [F.col("review_id").asc()]
    return global_position(rows, order).select(
        "review_id", "product_id", "product_title", "reviewer_name", "rating", "description", "image", "date",
        "position")


# Reference statements for DuckDB over the same tables, used by the tests to check the queries above.
PRODUCT_REVIEWS_SQL = """
SELECT r.review_id, r.product_id, r.customer_id, a.name AS reviewer_name, r.rating, r.description, r.date
FROM reviews r JOIN accounts a ON a.user_id = r.customer_id
"""

REVIEW_FEED_RATING_HIGH_SQL = """
SELECT r.review_id, r.product_id, l.title AS product_title, a.name AS reviewer_name, r.rating, r.description, r.image,
       r.date, row_number() OVER (ORDER BY r.rating DESC NULLS LAST, r.review_id)::BIGINT AS position
FROM reviews r JOIN listings l ON l.product_id = r.product_id JOIN accounts a ON a.user_id = r.customer_id
"""


def review_highlights(spark: SparkSession, tables, k: int = 3) -> DataFrame:
    """The ``k`` best reviews of every product: highest rating, then newest, then lowest id.

    Reviews with a rating outside 1 to 5, of unknown products or by unknown accounts do not count. The filter on
    the rank reaches below the shuffle, where every task keeps ``k`` reviews of a product at most, so a very
    popular product sends few rows to the task that ranks it.
    """
    store = as_store(spark, tables)
    order = Window.partitionBy("product_id").orderBy(F.desc("rating"), F.desc_nulls_last("date"), "review_id")
    counted = (store.reviews.where("rating BETWEEN 1 AND 5").join(store.listings.select("product_id"), "product_id", "left_semi")
               .join(_reviewers(store), "customer_id"))
    return (counted.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
            .select("product_id", "position", "review_id", "reviewer_name", "rating", "description", "date"))


REVIEW_HIGHLIGHTS_SQL = """
SELECT r.product_id, CAST(row_number() OVER best AS INTEGER) AS position, r.review_id, a.name AS reviewer_name, r.rating, r.description, r.date
FROM reviews r JOIN accounts a ON a.user_id = r.customer_id
WHERE r.rating BETWEEN 1 AND 5 AND r.product_id IN (SELECT product_id FROM listings)
WINDOW best AS (PARTITION BY r.product_id ORDER BY r.rating DESC, r.date DESC NULLS LAST, r.review_id)
QUALIFY row_number() OVER best <= 3
"""
