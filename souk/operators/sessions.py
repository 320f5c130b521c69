"""Visits to the shop, told from the times of form posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.sources.store import as_store

GAP_MINUTES = 30


def shop_sessions(spark: SparkSession, tables) -> DataFrame:
    """Visits per user: start, end, posts, cart additions and checkouts.

    A visit ends when more than 30 minutes pass without a post. Posts are first summed per user and half-hour
    slot: posts of one slot always belong to one visit. The window that joins slots into visits then holds at
    most one row per user and slot, however many posts a user makes.
    """
    posts = (as_store(spark, tables).form_posts.select("seq", "posted_at", "actor_id", "action").dropDuplicates(["seq"])
             .where(F.col("actor_id").isNotNull()))
    time = F.unix_micros(F.col("posted_at").cast("timestamp"))
    slots = (posts.groupBy("actor_id", F.floor(time / F.lit(GAP_MINUTES * 60_000_000)).alias("_slot"))
             .agg(F.min("posted_at").alias("started_at"), F.max("posted_at").alias("ended_at"),
                  F.count(F.lit(1)).alias("posts"), F.count_if(F.col("action") == "add_to_cart").alias("cart_adds"),
                  F.count_if(F.col("action") == "checkout").alias("checkouts")))
    by_time = Window.partitionBy("actor_id").orderBy("_slot")
    new_visit = F.col("started_at") > F.lag("ended_at").over(by_time) + F.expr(f"INTERVAL {GAP_MINUTES} MINUTES")
    visits = slots.withColumn("_new", F.coalesce(new_visit, F.lit(False)).cast("int")).withColumn("_visit", F.sum("_new").over(by_time))
    return (visits.groupBy("actor_id", "_visit")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 *[F.sum(c).alias(c) for c in ("posts", "cart_adds", "checkouts")]).drop("_visit"))


# Reference statement for DuckDB over the same tables, used by the tests to check the query above.
SHOP_SESSIONS_SQL = """
WITH p AS (SELECT DISTINCT ON (seq) seq, posted_at, actor_id, action FROM form_posts WHERE actor_id IS NOT NULL),
g AS (SELECT *, COALESCE(posted_at - lag(posted_at) OVER w > INTERVAL 30 MINUTES, true) AS fresh FROM p
      WINDOW w AS (PARTITION BY actor_id ORDER BY posted_at, seq)),
v AS (SELECT *, SUM(fresh::INT) OVER (PARTITION BY actor_id ORDER BY posted_at, seq) AS visit FROM g)
SELECT actor_id, min(posted_at) AS started_at, max(posted_at) AS ended_at, COUNT(*)::BIGINT AS posts,
       COUNT(*) FILTER (WHERE action = 'add_to_cart')::BIGINT AS cart_adds,
       COUNT(*) FILTER (WHERE action = 'checkout')::BIGINT AS checkouts
FROM v GROUP BY actor_id, visit
"""
