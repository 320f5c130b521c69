"""Live claim expiry: deliveries stream in, and claims are rejected as their time runs out.

The clock is the latest time any request named. A claim has a deadline from the moment its order counts as
delivered; it is rejected once the clock passes that, whether or not a request names its order. Requests of an
order are kept and judged again in seq order when another one arrives, so late ones count in full. Should a late
delivery move a deadline ahead of the clock again, the rejection is taken back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators.lines import variant_products
from souk.plans.changes import Changes
from souk.plans.fulfilment import advance_orders
from souk.session import materialize
from souk.sources.form_log import read_form_stream
from souk.sources.store import as_store
from souk.streaming.kept_rows import KeptRows
from souk.streaming.runner import run_batches, stream_folder


def claim_deadlines(store, deliveries: DataFrame) -> DataFrame:
    """(return_id, order_id, rule, deadline, old_status) of claims on the delivered orders of ``deliveries``.

    A warranty claim ends when the product's warranty does, counted from the claim's date; a return or refund at
    the start of the eighth day after the day of delivery.
    """
    warranty = variant_products(store).select("variant_id", "warranty_period")
    ends = F.timestamp_add("MONTH", F.col("warranty_period"), F.col("date")).cast("timestamp_ntz")
    too_late = F.date_add(F.to_date("delivered_at"), 8).cast("timestamp_ntz")
    returned = F.col("demand").isin("Return", "Refund")
    return (store.claims.join(deliveries.where(F.col("delivered_at").isNotNull()).select("order_id", "delivered_at"), "order_id")
            .join(warranty, "variant_id", "left")
            .select("return_id", "order_id",
                    F.when(F.col("demand") == "Warranty", F.lit("warranty")).when(returned, F.lit("late")).alias("rule"),
                    F.when(F.col("demand") == "Warranty", ends).when(returned, too_late).alias("deadline"),
                    F.col("status").alias("old_status"))
            .where(F.col("deadline").isNotNull()))


def _over(clock) -> Column:
    """Whether a claim's time has run out at ``clock``; never before the first request."""
    now = F.lit(None if clock is None else clock.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.coalesce((F.col("deadline") < now) | ((F.col("deadline") == now) & (F.col("rule") == "late")), F.lit(False))


class ClaimExpiry:
    """What the stream keeps: the clock, requests per order, deliveries they led to, and rejected claims."""

    def __init__(self, store, folder: str):
        def kept(name, keys, columns):
            return KeptRows(folder, name, keys, store.spark.createDataFrame([], columns))

        self.store = store
        self.clock = kept("clock", ["name"], "name string, at timestamp_ntz")
        self.requests = kept("requests", ["order_id", "seq"],
                             "order_id long, seq long, customer_id long, status string, at timestamp_ntz")
        self.deliveries = kept("deliveries", ["order_id"], "order_id long, delivered_at timestamp_ntz")
        self.rejected = kept("rejected", ["return_id"],
                             "return_id long, rule string, deadline timestamp_ntz, old_status string")
        # sorted by deadline, so that each micro-batch reads only those the clock has just passed
        self.waiting = materialize(claim_deadlines(store, store.purchases).repartitionByRange("deadline")
                                   .sortWithinPartitions("deadline"), "claim-deadlines")

    def step(self, posts: DataFrame, batch: int) -> None:
        before = self.clock.before(batch).first()
        before = before["at"] if before else None
        latest = posts.agg(F.max(F.col("at").cast("timestamp_ntz"))).first()[0]
        now = max((t for t in (before, latest) if t is not None), default=None)

        owners = self.store.purchases.select("order_id", "customer_id")
        new = self.requests.write(posts.where(F.col("status").isin("Shipped", "Delivered")).dropDuplicates(["seq"])
                                  .join(owners, ["order_id", "customer_id"], "left_semi"), batch)
        requests = self.requests.before(batch + 1, of=new.select("order_id"))
        moved = self.deliveries.write(advance_orders(self.store, requests).result, batch)

        known = self.deliveries.before(batch + 1)
        passed = _over(now) & ~_over(before)
        by_time = self.waiting.where(passed).join(known, "order_id", "left_anti")
        by_delivery = (claim_deadlines(self.store, known)
                       .join(moved.select("order_id", F.lit(True).alias("_moved")), "order_id", "left")
                       .where(F.col("_moved").isNotNull() | passed)
                       .withColumn("rule", F.when(_over(now), F.col("rule"))).drop("_moved"))
        self.rejected.write(by_time.unionByName(by_delivery), batch)
        self.clock.write(self.store.spark.range(1).select(
            F.lit("latest").alias("name"), F.lit(now and now.isoformat(sep=" ")).cast("timestamp_ntz").alias("at")), batch)


def stream_expire_claims(spark: SparkSession, tables, source: str | None = None, folder: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Run live claim expiry over the order moves available now; returns the rejected claims and their deadlines.

    ``source`` defaults to the dataset's ``order_moves``; ``folder`` (checkpoint and state) to a fresh one. Running
    again with the same ``folder`` resumes. The claims that a micro-batch rejected lie in
    ``<folder>/rejected/changes/<number>``, with a null rule where a rejection was taken back. The claims table
    after expiry is written beside the result, as by the batch jobs.
    """
    store = as_store(spark, tables)
    folder = folder or stream_folder(spark, "claim-expiry")
    expiry = ClaimExpiry(store, folder)
    run_batches(read_form_stream(spark, source or store.path("order_moves"), max_files, store.order_moves.schema),
                folder, expiry.step)
    result = expiry.rejected.current().where(F.col("rule").isNotNull())
    claims = (store.claims.join(result.select("return_id", F.lit("Rejected").alias("_new")), "return_id", "left")
              .withColumn("status", F.coalesce("_new", "status")).select(*store.claims.columns))
    return Changes(result, {"claims": claims}).written(None, "expired-claims")
