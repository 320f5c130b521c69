"""What every listing cost when, and which products in carts have become cheaper or dearer since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.functions.parse import ts_literal
from souk.functions.pricing import effective_price
from souk.plans.carts import cart_event_changes, cart_requests
from souk.plans.catalog import price_edits
from souk.plans.changes import Changes
from souk.plans.running import running
from souk.session import materialize
from souk.sources.store import as_store

PRICES = ("price", "discount_price", "discount_deadline")
UNEDITED, SNAPSHOT = -2, -1  # the listings as loaded, and what meets them before any post


def price_history(store) -> DataFrame:
    """(product_id, price, discount_price, discount_deadline, after_seq, until_seq) of every listing.

    The prices meet the posts whose seq is above ``after_seq`` and at most ``until_seq``; null means from the
    snapshot on, or to the end.
    """
    edits = price_edits(store).where("reason IS NULL").select("product_id", *PRICES, F.col("seq").alias("after_seq"))
    versions = store.listings.select("product_id", *PRICES, F.lit(None).cast("bigint").alias("after_seq")).unionByName(edits)
    order = Window.partitionBy("product_id").orderBy(F.asc_nulls_first("after_seq"))
    return versions.withColumn("until_seq", F.lead("after_seq").over(order))


def cart_price_changes(spark: SparkSession, tables, as_of="2026-05-22 10:30:00", snapshot_at="2026-04-22 10:30:00",
                       folder: str | None = None) -> DataFrame:
    """Cart lines whose product costs something else at ``as_of`` than when it was put in the cart.

    Lines are those after all cart posts. A line dates from the customer's last accepted add of the variant, else
    from the snapshot. Prices change through edits and through discounts that end. Also writes the price history.
    """
    store = as_store(spark, tables)
    history = materialize(price_history(store), "price-history")
    carts = cart_event_changes(store)
    added = (cart_requests(store).where("reason IS NULL AND action = 'add_to_cart'").join(carts.rejected.select("seq"), "seq", "left_anti")
             .groupBy("customer_id", "variant_id").agg(F.max(F.struct("seq", "posted_at")).alias("_add")))
    lines = (carts.result.join(store.variants.select("variant_id", "product_id"), "variant_id").join(added, ["customer_id", "variant_id"], "left")
             .select("customer_id", "variant_id", "product_id", F.coalesce("_add.seq", F.lit(SNAPSHOT)).alias("seq"),
                     F.coalesce("_add.posted_at", ts_literal(snapshot_at)).alias("at")))
    versions = history.select("product_id", *PRICES, F.coalesce("after_seq", F.lit(UNEDITED)).alias("seq"))
    met = running(lines.unionByName(versions, allowMissingColumns=True), ["product_id"],
                  lasts={"then": "if(price IS NULL, NULL, struct(price, discount_price, discount_deadline))"})
    latest = history.where("until_seq IS NULL").select("product_id", F.struct(*PRICES).alias("now"))

    def cost(version, moment):
        return effective_price(moment, *(f"{version}.{name}" for name in PRICES))

    priced = (met.where("variant_id IS NOT NULL AND then IS NOT NULL").join(latest, "product_id")
              .select("customer_id", "variant_id", cost("then", F.col("at")).alias("price_then"), cost("now", ts_literal(as_of)).alias("price_now")))
    return Changes(priced.where("price_then <> price_now"), extra={"price_history": history}).written(folder, "cart-price-changes")
