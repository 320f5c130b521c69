"""Live support inbox: chat posts stream in, are routed, and update per-thread counts.

Routing and filtering match the batch message job; repeated seqs are dropped with state keyed by seq.
The per-thread count and latest time are a streaming aggregation in update mode; the stored messages'
counts are added when the inbox is read, and names are joined last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from souk.operators.chat import THREAD_KEYS, name_threads, routed_messages, thread_counts
from souk.sources.form_log import read_form_stream
from souk.sources.store import as_store
from souk.streaming.runner import latest_rows, run_stream, stream_folder

OUTPUT = ("customer_id long, vendor_id long, admin_id long, return_id long, message_count long, "
          "last_at timestamp_ntz")


def thread_stream(store, source: str) -> DataFrame:
    posted = store.with_tables(form_posts=read_form_stream(store.spark, source))
    routed = routed_messages(posted)
    kept = routed.where(F.col("customer_id").isNotNull() & (F.col("vendor_id").isNotNull()
                                                            | F.col("admin_id").isNotNull()))
    return (kept.groupBy(*THREAD_KEYS)
            .agg(F.count(F.lit(1)).alias("message_count"), F.max("posted_at").alias("last_at")))


def final_threads(spark: SparkSession, store, folder: str) -> DataFrame:
    streamed = latest_rows(spark, folder, list(THREAD_KEYS), _parse_datatype_string(OUTPUT))
    known = store.accounts.select(F.col("user_id").alias("customer_id"))
    combined = (thread_counts(store.messages, store.accounts)
                .unionByName(streamed.join(known, "customer_id", "left_semi"))
                .groupBy(*THREAD_KEYS)
                .agg(F.sum("message_count").cast("bigint").alias("message_count"), F.max("last_at").alias("last_at")))
    return name_threads(combined, store.accounts)


def stream_chat_threads(spark: SparkSession, tables, source: str | None = None, folder: str | None = None) -> DataFrame:
    """Run the live inbox to completion; returns every thread with names, count and last time."""
    store = as_store(spark, tables)
    folder = folder or stream_folder(spark, "chat-threads")
    run_stream(thread_stream(store, source or store.path("form_posts")), folder)
    return final_threads(spark, store, folder)
