"""Catalog pricing at a moment, and sale countdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.parse import ts_literal
from souk.functions.pricing import discount_active, effective_price, list_price
from souk.sources.store import as_store


def effective_prices(spark: SparkSession, tables, as_of="2026-04-22 10:30:00") -> DataFrame:
    """Every product's list and effective price at ``as_of``.

    A discount applies while set and its deadline is NULL or strictly later than ``as_of``; a deadline
    equal to ``as_of`` has passed, and a 0.00 discount is a real discount.
    """
    store = as_store(spark, tables)
    now = ts_literal(as_of)
    return store.listings.select(
        "product_id", "price", list_price().alias("list_price"), effective_price(now).alias("effective_price"),
        discount_active(now).alias("discount_active"))


def sale_countdowns(spark: SparkSession, tables, as_of="2026-04-22 10:30:00") -> DataFrame:
    """Countdown to every discount deadline: whole seconds, split into days, hours and minutes.

    Deadlines already reached get NULLs and hide the discount; a deadline without a discount still counts
    down. Differences are taken on zone-free timestamps.
    """
    store = as_store(spark, tables)
    now = ts_literal(as_of)
    future = F.col("discount_deadline") > now
    secs = F.when(future, F.timestamp_diff("SECOND", now, F.col("discount_deadline"))).cast("bigint")
    return (store.listings.where(F.col("discount_deadline").isNotNull())
            .select("product_id", "discount_deadline", secs.alias("seconds_left"),
                    F.when(future, F.col("discount_price")).alias("shown_discount"))
            .select("product_id", "discount_deadline", "seconds_left",
                    F.floor(F.col("seconds_left") / 86400).cast("bigint").alias("days"),
                    F.floor((F.col("seconds_left") % 86400) / 3600).cast("int").alias("hours"),
                    F.floor((F.col("seconds_left") % 3600) / 60).cast("int").alias("minutes"),
                    "shown_discount"))


# Reference statements for DuckDB over the same tables, used by the tests to check the queries above.
EFFECTIVE_PRICES_SQL = """
SELECT product_id, price, COALESCE(discount_price, price) AS list_price,
       CASE WHEN discount_price IS NOT NULL AND (discount_deadline IS NULL
                 OR discount_deadline > TIMESTAMP '2026-04-22 10:30:00') THEN discount_price ELSE price END
           AS effective_price,
       COALESCE(discount_price IS NOT NULL AND (discount_deadline IS NULL
                 OR discount_deadline > TIMESTAMP '2026-04-22 10:30:00'), false) AS discount_active
FROM listings
"""

SALE_COUNTDOWNS_SQL = """
WITH s AS (
    SELECT product_id, discount_deadline,
           CASE WHEN discount_deadline > TIMESTAMP '2026-04-22 10:30:00'
                THEN ((epoch_us(discount_deadline) - epoch_us(TIMESTAMP '2026-04-22 10:30:00')) // 1000000)::BIGINT
           END AS seconds_left,
           CASE WHEN discount_deadline > TIMESTAMP '2026-04-22 10:30:00' THEN discount_price END AS shown_discount
    FROM listings WHERE discount_deadline IS NOT NULL)
SELECT product_id, discount_deadline, seconds_left, (seconds_left // 86400)::BIGINT AS days,
       ((seconds_left % 86400) // 3600)::INTEGER AS hours, ((seconds_left % 3600) // 60)::INTEGER AS minutes,
       shown_discount
FROM s
"""
