"""Stock allocation and the checkout batch: whole orders take stock in order, or nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.pricing import effective_price
from souk.operators.carts import checked_checkouts
from souk.operators.lines import cart_lines, variant_products
from souk.plans.changes import Changes, assign_ids, max_id, once
from souk.plans.ordering import allocate_in_order
from souk.session import materialize
from souk.sources.store import as_store


def _remaining(store, lines: DataFrame) -> DataFrame:
    """Variants with stock lowered by the accepted lines (request, resource, qty, accepted)."""
    taken = (lines.where("accepted").groupBy(F.col("resource").alias("variant_id"))
             .agg(F.sum("qty").alias("_taken")))
    return (store.variants.join(taken, "variant_id", "left")
            .withColumn("stock", (F.col("stock") - F.coalesce("_taken", F.lit(0))).cast("int"))
            .select(*store.variants.columns))


def stock_allocation(store) -> Changes:
    """Each customer's cart as one request, in customer_id order, against the snapshot stock."""
    lines = (cart_lines(store).join(store.variants.select("variant_id"), "variant_id", "left_semi")
             .groupBy("customer_id", "variant_id").agg(F.sum("quantity").cast("bigint").alias("qty")))
    decision = allocate_in_order(
        lines.select(F.col("customer_id").alias("request"), F.col("customer_id").alias("ord"),
                     F.col("variant_id").alias("resource"), "qty"),
        store.variants.select(F.col("variant_id").alias("resource"), F.col("stock").alias("cap")))
    decided = materialize(lines.join(decision.withColumnRenamed("request", "customer_id"), "customer_id"), "allocation")
    result = decided.groupBy("customer_id").agg(F.first("accepted").alias("accepted"),
                                                F.sum("qty").cast("bigint").alias("units"))
    variants = _remaining(store, decided.select(F.col("variant_id").alias("resource"), "qty", "accepted"))
    return Changes(result, {"variants": variants})


def allocate_stock(spark: SparkSession, tables, folder: str | None = None) -> DataFrame:
    """Whether each customer's whole cart gets stock when carts are served in customer_id order."""
    return stock_allocation(as_store(spark, tables)).written(folder, "allocate-stock")


def checkout_changes(store, tax_rate: str = "0.08") -> Changes:
    """The checkout batch in posting order.

    A post first meets the checks of checkout eligibility. A customer's first eligible post then takes
    part in allocation with its cart lines; a later eligible post of the same customer finds an empty
    cart if that order was accepted, and fails for stock again if it was not (stock only falls). Orders
    are Pending, priced at the effective price when posted, with tax rounded half-up to cents.
    """
    checked = materialize(checked_checkouts(store), "checkout-posts")
    eligible = checked.where(F.col("reason").isNull())
    firsts = eligible.groupBy("customer_id").agg(F.min("seq").alias("_first_seq"))
    eligible = eligible.join(firsts, "customer_id").withColumn(
        "_nth", F.when(F.col("seq") == F.col("_first_seq"), F.lit(1)).otherwise(F.lit(2)))
    entering = eligible.where(F.col("_nth") == 1).select("seq", "customer_id", "posted_at")
    priced = variant_products(store).select("variant_id", "price", "discount_price", "discount_deadline")
    lines = (cart_lines(store).join(priced, "variant_id")
             .groupBy("customer_id", "variant_id")
             .agg(F.sum("quantity").cast("bigint").alias("qty"), F.first("price").alias("price"),
                  F.first("discount_price").alias("discount_price"),
                  F.first("discount_deadline").alias("discount_deadline"))
             .join(entering, "customer_id")
             .withColumn("price_paid", effective_price(F.col("posted_at"))))
    decision = allocate_in_order(
        lines.select(F.col("seq").alias("request"), F.col("seq").alias("ord"), F.col("variant_id").alias("resource"),
                     "qty"),
        store.variants.select(F.col("variant_id").alias("resource"), F.col("stock").alias("cap")))
    lines = materialize(lines.join(decision.withColumnRenamed("request", "seq"), "seq"), "checkout-lines")
    rate = F.lit("1").cast("decimal(5,4)") + F.lit(str(tax_rate)).cast("decimal(5,4)")
    orders = (lines.groupBy("seq", "customer_id", "posted_at")
              .agg(F.first("accepted").alias("accepted"),
                   F.sum(F.col("qty") * F.col("price_paid")).alias("_subtotal"))
              .withColumn("order_total", F.round(F.col("_subtotal") * rate, 2).cast("decimal(20,2)")))
    first_outcome = orders.select("customer_id", F.col("accepted").alias("_first_accepted"))
    later = (eligible.where(F.col("_nth") > 1).join(first_outcome, "customer_id")
             .select("seq", "customer_id",
                     F.when(F.col("_first_accepted"), F.lit("empty_cart")).otherwise(F.lit("out_of_stock"))
                     .alias("reason")))
    decided = (orders.select("seq", "customer_id", F.when(~F.col("accepted"), F.lit("out_of_stock")).alias("reason"),
                             F.when(F.col("accepted"), F.col("order_total")).alias("order_total"))
               .unionByName(later.withColumn("order_total", F.lit(None).cast("decimal(20,2)")))
               .unionByName(checked.where(F.col("reason").isNotNull()).select(
                   "seq", "customer_id", "reason", F.lit(None).cast("decimal(20,2)").alias("order_total"))))
    result = decided.select("seq", "customer_id", F.col("reason").isNull().alias("accepted"), "reason", "order_total")

    placed = once(lambda: assign_ids(orders.where("accepted"), [F.col("seq")], "order_id",
                                     max_id(store.purchases, "order_id")))

    def purchases():
        return store.purchases.unionByName(placed().select(
            "order_id", "customer_id", F.lit("Pending").alias("order_status"),
            F.col("order_total").cast("decimal(10,2)").alias("total_price"), F.col("posted_at").alias("ordered_at"),
            F.lit(None).cast("timestamp_ntz").alias("delivered_at")))

    def purchase_lines():
        new_lines = (lines.where("accepted").join(placed().select("seq", "order_id"), "seq")
                     .select("order_id", "variant_id", F.col("qty").cast("int").alias("quantity"), "price_paid",
                             F.lit("Pending").alias("item_status")))
        return store.purchase_lines.unionByName(new_lines)

    emptied = orders.where("accepted").select("customer_id")
    tables = {
        "purchases": purchases,
        "purchase_lines": purchase_lines,
        "variants": _remaining(store, lines.select(F.col("variant_id").alias("resource"), "qty", "accepted")),
        "cart_lines": store.cart_lines.join(emptied, "customer_id", "left_anti").select(*store.cart_lines.columns),
    }
    return Changes(result, tables, result.where(F.col("reason").isNotNull()).select("seq", "reason"))


def place_orders(spark: SparkSession, tables, folder: str | None = None) -> DataFrame:
    """Outcome of every checkout post: accepted, first failing reason, and the order total with tax."""
    return checkout_changes(as_store(spark, tables)).written(folder, "place-orders")
