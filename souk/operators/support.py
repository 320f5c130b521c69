"""How fast vendors and admins answer customers in the support chat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.operators.chat import THREAD_KEYS
from souk.operators.ranking import global_position
from souk.plans.running import running
from souk.sources.store import as_store


def questions(store) -> DataFrame:
    """(user_id, wait): one row per question to a vendor or admin, with the whole seconds until its answer, if any.

    A question is a run of the customer's messages in a thread; the next message of someone else answers it. All of
    them have the same number of others' messages before them, so a running count groups them without a fold per
    thread. Messages without a timestamp, a known customer or a known sender are left out.
    """
    known = store.accounts.select(F.col("user_id").alias("customer_id"))
    senders = store.accounts.select(F.col("user_id").alias("sender_id"))
    thread = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in THREAD_KEYS])
    messages = (store.messages.where(F.col("timestamp").isNotNull())
                .join(known, "customer_id", "left_semi").join(senders, "sender_id", "left_semi")
                .select("chat_id", "timestamp", F.coalesce("vendor_id", "admin_id").alias("user_id"), thread.alias("thread"),
                        (F.col("sender_id") == F.col("customer_id")).alias("asks"))
                .where(F.col("user_id").isNotNull()))
    placed = global_position(messages, [F.col("timestamp"), F.col("chat_id")], name="seq")
    asked = F.min(F.when(F.col("asks"), F.col("timestamp")))
    answered = F.min(F.when(~F.col("asks"), F.col("timestamp")))
    return (running(placed, ["thread"], sums={"answers": "CAST(NOT asks AS INT)"})
            .groupBy("thread", "user_id", "answers").agg(asked.alias("_asked"), answered.alias("_answered"))
            .where(F.col("_asked").isNotNull())
            .select("user_id", F.timestamp_diff("SECOND", F.col("_asked"), F.col("_answered")).alias("wait")))


def reply_times(spark: SparkSession, tables) -> DataFrame:
    """Questions, answered ones, and the median and longest wait in seconds of every vendor and admin asked.

    The median is the smallest wait that at least half of the answered questions do not exceed. Waits are counted
    per second first, so a user with very many questions takes no more room than one with many different waits.
    """
    counts = questions(as_store(spark, tables)).groupBy("user_id", "wait").agg(F.count(F.lit(1)).alias("_n"))
    by_wait = Window.partitionBy("user_id").orderBy(F.col("wait").asc_nulls_last())
    answered = F.when(F.col("wait").isNotNull(), F.col("_n")).otherwise(F.lit(0))
    so_far = counts.select("*", F.sum(answered).over(by_wait).alias("_so_far"),
                           F.sum(answered).over(Window.partitionBy("user_id")).alias("_answered"))
    return (so_far.groupBy("user_id")
            .agg(F.sum("_n").alias("questions"), F.first("_answered").alias("answered"),
                 F.min(F.when(F.col("_so_far") * 2 >= F.col("_answered"), F.col("wait"))).alias("median_wait"),
                 F.max("wait").alias("longest_wait")))


# Reference statement for DuckDB over the same tables, used by the tests to check the query above.
REPLY_TIMES_SQL = """
WITH m AS (
    SELECT customer_id, vendor_id, admin_id, return_id, timestamp AS sent, sender_id = customer_id AS asks, chat_id,
           COALESCE(vendor_id, admin_id) AS user_id
    FROM messages WHERE timestamp IS NOT NULL AND COALESCE(vendor_id, admin_id) IS NOT NULL
      AND customer_id IN (SELECT user_id FROM accounts) AND sender_id IN (SELECT user_id FROM accounts)),
s AS (SELECT *, NOT COALESCE(lag(asks) OVER w, FALSE) AND asks AS first_of_run,
             min(CASE WHEN NOT asks THEN sent END) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS answer
      FROM m WINDOW w AS (PARTITION BY customer_id, vendor_id, admin_id, return_id ORDER BY sent, chat_id)),
q AS (SELECT user_id, (epoch_us(answer) - epoch_us(sent)) // 1000000 AS wait FROM s WHERE first_of_run)
SELECT user_id, COUNT(*)::BIGINT AS questions, COUNT(wait)::BIGINT AS answered,
       quantile_disc(wait, 0.5)::BIGINT AS median_wait, MAX(wait)::BIGINT AS longest_wait
FROM q GROUP BY user_id
"""
