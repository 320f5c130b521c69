"""Return, refund and warranty claims: customer lists, the admin queue and nightly expiry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.parse import ts_literal
from souk.operators.lines import variant_products
from souk.operators.ranking import global_position, keyed_position
from souk.plans.changes import Changes
from souk.session import materialize
from souk.sources.store import as_store


def _claims_with_titles(store) -> DataFrame:
    return store.claims.join(variant_products(store).select("variant_id", F.col("title").alias("product_title")),
                             "variant_id")


def customer_returns(spark: SparkSession, tables, customer_id=None) -> DataFrame:
    """Each customer's claims on existing variants with the product title, newest first."""
    store = as_store(spark, tables)
    rows = _claims_with_titles(store)
    if customer_id is not None:
        rows = rows.where(F.col("customer_id") == F.lit(customer_id))
    ranked = keyed_position(rows, ["customer_id"], [F.col("date").desc_nulls_last(), F.col("return_id").desc()])
    return ranked.select("customer_id", "return_id", "order_id", "variant_id", "product_title", "title", "demand",
                         "status", "date", "position")


def status_label(status: F.Column) -> F.Column:
    """Display label of a claim status in the admin queue."""
    return (F.when(status == "Pending", F.lit("Pending Review"))
            .when(status == "Complete", F.lit("Closed")).otherwise(status))


def returns_queue(spark: SparkSession, tables, status=None) -> DataFrame:
    """Admin queue: claims with customer name and product title, highest id first, plus the total count."""
    store = as_store(spark, tables)
    rows = _claims_with_titles(store)
    if status is not None:
        rows = rows.where(F.col("status") == F.lit(status))
    rows = rows.join(store.accounts.select(F.col("user_id").alias("customer_id"),
                                           F.col("name").alias("customer_name")), "customer_id")
    ranked = global_position(rows, [F.col("return_id").desc()], total_name="total_count")
    return ranked.select("return_id", "customer_name", "product_title", "title", "demand", "status",
                         status_label(F.col("status")).alias("status_label"), "position", "total_count")


def claim_expiry(store, as_of) -> DataFrame:
    """Every claim with the expiry rule it meets at ``as_of`` ('warranty', then 'late') and its new status.

    Warranty: claim date plus the product's warranty months (clamped to month end) is before ``as_of``
    on a delivered order. Late: a return or refund more than seven calendar days after delivery.
    """
    now = ts_literal(as_of)
    orders = store.purchases.select("order_id", "delivered_at", F.lit(True).alias("_order"))
    warranty = variant_products(store).select("variant_id", "warranty_period")
    claims = store.claims.join(orders, "order_id", "left").join(warranty, "variant_id", "left")
    delivered = F.coalesce(F.col("_order"), F.lit(False)) & F.col("delivered_at").isNotNull()
    expired_warranty = (
        (F.col("demand") == "Warranty") & delivered & F.col("warranty_period").isNotNull()
        & F.col("date").isNotNull()
        & (F.timestamp_add("MONTH", F.col("warranty_period"), F.col("date")) < now))
    late = (F.col("demand").isin("Return", "Refund") & delivered
            & (F.datediff(F.to_date(now), F.to_date("delivered_at")) > 7))
    rule = F.when(expired_warranty, F.lit("warranty")).when(late, F.lit("late"))
    return (claims.withColumn("rule", rule)
            .withColumn("new_status", F.when(F.col("rule").isNotNull(), F.lit("Rejected")).otherwise(F.col("status"))))


def expire_claims(spark: SparkSession, tables, as_of="2026-04-22 10:30:00", folder: str | None = None) -> DataFrame:
    """Nightly expiry: (return_id, old_status, new_status, rule) for every claim.

    The result and the claims table after expiry are written to ``folder``, or to a new one under the shared
    checkpoint folder.
    """
    store = as_store(spark, tables)
    expiry = materialize(claim_expiry(store, as_of), "claim-expiry")
    result = expiry.select("return_id", F.col("status").alias("old_status"), "new_status", "rule")
    claims = expiry.withColumn("status", F.col("new_status")).select(*store.claims.columns)
    return Changes(result, {"claims": claims}).written(folder, "expire-claims")


# Reference statements for DuckDB over the same tables, used by the tests to check the queries above.
CUSTOMER_RETURNS_SQL = """
SELECT c.customer_id, c.return_id, c.order_id, c.variant_id, l.title AS product_title, c.title, c.demand, c.status,
       c.date, row_number() OVER (PARTITION BY c.customer_id ORDER BY c.date DESC NULLS LAST, c.return_id DESC)::BIGINT
           AS position
FROM claims c JOIN variants v ON v.variant_id = c.variant_id JOIN listings l ON l.product_id = v.product_id
"""

RETURNS_QUEUE_SQL = """
SELECT c.return_id, a.name AS customer_name, l.title AS product_title, c.title, c.demand, c.status,
       CASE WHEN c.status = 'Pending' THEN 'Pending Review' WHEN c.status = 'Complete' THEN 'Closed' ELSE c.status END
           AS status_label,
       row_number() OVER (ORDER BY c.return_id DESC)::BIGINT AS position, COUNT(*) OVER ()::BIGINT AS total_count
FROM claims c JOIN variants v ON v.variant_id = c.variant_id JOIN listings l ON l.product_id = v.product_id
JOIN accounts a ON a.user_id = c.customer_id
"""

EXPIRE_CLAIMS_SQL = """
WITH j AS (
    SELECT c.return_id, c.status, c.demand, c.date, p.order_id AS found_order, p.delivered_at, l.warranty_period
    FROM claims c LEFT JOIN purchases p ON p.order_id = c.order_id
    LEFT JOIN variants v ON v.variant_id = c.variant_id LEFT JOIN listings l ON l.product_id = v.product_id),
r AS (
    SELECT return_id, status,
           CASE WHEN demand = 'Warranty' AND found_order IS NOT NULL AND delivered_at IS NOT NULL
                     AND warranty_period IS NOT NULL AND date IS NOT NULL
                     AND date + to_months(warranty_period) < TIMESTAMP '2026-04-22 10:30:00' THEN 'warranty'
                WHEN demand IN ('Return', 'Refund') AND found_order IS NOT NULL AND delivered_at IS NOT NULL
                     AND date_diff('day', delivered_at::DATE, DATE '2026-04-22') > 7 THEN 'late' END AS rule
    FROM j)
SELECT return_id, status AS old_status, CASE WHEN rule IS NOT NULL THEN 'Rejected' ELSE status END AS new_status, rule
FROM r
"""
