"""Live order status: vendors' line-status posts stream in and move lines under the strict rules.

Only Pending -> Confirmed and Confirmed -> Shipped are accepted, from the owning vendor, in seq order per
line; a post at or below a line's last applied seq is ignored. Headers are derived from all lines of
the touched orders as in the status rollup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators.lines import order_lines
from souk.operators.orders import rollup_status
from souk.plans.fulfilment import LINE, status_posts
from souk.plans.moves import apply_moves
from souk.sources.form_log import read_form_stream
from souk.sources.store import as_store
from souk.streaming.kept_rows import KeptRows
from souk.streaming.runner import run_batches, stream_folder

STRICT = {"Pending": ("Confirmed",), "Confirmed": ("Shipped",)}


def kept_lines(spark: SparkSession, folder: str) -> KeptRows:
    """Order lines that valid posts named so far."""
    none = spark.createDataFrame([], "order_id long, variant_id long, vendor_id long, item_status string, "
                                     "accepted_moves long, last_seq long")
    return KeptRows(folder, "lines", LINE, none)


def changed_lines(store, posts: DataFrame, lines: KeptRows, batch: int) -> DataFrame:
    """Lines named by valid ``posts``, with their status and all accepted moves so far."""
    valid = status_posts(store.with_tables(form_posts=posts)).where(F.col("reason").isNull())
    held = lines.before(batch, of=valid).select(*LINE, "item_status", "accepted_moves", F.col("last_seq").alias("_applied"))
    new = (valid.join(held, LINE, "left").where(F.col("_applied").isNull() | (F.col("seq") > F.col("_applied")))
           .withColumn("_from", F.coalesce("item_status", "current")))
    moved = apply_moves(new, LINE + ["vendor_id"], "_from", STRICT)
    return (moved.join(held.select(*LINE, "accepted_moves"), LINE, "left")
            .select(*LINE, "vendor_id", F.col("status").alias("item_status"),
                    (F.coalesce("accepted_moves", F.lit(0)) + F.col("moves")).alias("accepted_moves"), "last_seq"))


def final_order_status(store, lines: DataFrame) -> DataFrame:
    """Orders with at least one accepted move: derived status and number of accepted moves."""
    moved = lines.where(F.col("accepted_moves") > 0)
    touched = moved.groupBy("order_id").agg(F.sum("accepted_moves").cast("bigint").alias("accepted_moves"))
    current = (order_lines(store).select(*LINE, "item_status").join(touched.select("order_id"), "order_id", "left_semi")
               .join(moved.select(*LINE, F.col("item_status").alias("_new")), LINE, "left")
               .select("order_id", F.coalesce("_new", "item_status").alias("item_status")))
    return (rollup_status(current).join(touched, "order_id")
            .select("order_id", F.col("derived_status").alias("order_status"), "accepted_moves"))


def confirmations(spark: SparkSession, folder: str) -> DataFrame:
    """Lines confirmed or shipped by the stream: (order_id, variant_id, vendor_id, status)."""
    rows = kept_lines(spark, folder).current()
    return rows.where(F.col("accepted_moves") > 0).select(*LINE, "vendor_id", F.col("item_status").alias("status"))


def stream_order_status(spark: SparkSession, tables, source: str | None = None, folder: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Run the live order-status job to completion; returns orders with accepted moves.

    Running again with the same ``folder`` resumes from its checkpoint.
    """
    store = as_store(spark, tables)
    folder = folder or stream_folder(spark, "order-status")
    lines = kept_lines(spark, folder)
    run_batches(read_form_stream(spark, source or store.path("form_posts"), max_files), folder,
                lambda posts, batch: lines.write(changed_lines(store, posts, lines, batch), batch))
    return final_order_status(store, lines.current())
