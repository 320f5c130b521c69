"""Orders: priced lines, summaries, list-price totals, vendor shares, nesting, reach and status rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.parse import ts_literal
from souk.functions.pricing import effective_price, list_price
from souk.operators.lines import order_lines, variant_products
from souk.session import materialize
from souk.sources.schemas import MILESTONES
from souk.sources.store import as_store


def priced_order_lines(store, as_of) -> DataFrame:
    """Distinct order lines whose variant and product exist, with effective and list prices."""
    now = ts_literal(as_of)
    return (order_lines(store).join(variant_products(store), "variant_id")
            .withColumn("effective_price", effective_price(now))
            .withColumn("list_price", list_price()))


def order_line_details(spark: SparkSession, tables, as_of="2026-04-22 10:30:00") -> DataFrame:
    """Every order line with product, vendor, variant and its effective, list and paid prices."""
    store = as_store(spark, tables)
    return priced_order_lines(store, as_of).select(
        "order_id", "variant_id", "product_id", "vendor_id", "title", "size", "color", "quantity", "item_status",
        "effective_price", "list_price", "price_paid")


def order_summaries(spark: SparkSession, tables) -> DataFrame:
    """Order history rows: header, stored total, and line titles joined by ', ' in variant_id order."""
    store = as_store(spark, tables)
    lines = order_lines(store).join(variant_products(store).select("variant_id", "title"), "variant_id")
    titles = (lines.groupBy("order_id")
              .agg(F.array_sort(F.collect_list(F.struct("variant_id", "title"))).alias("_t"))
              .select("order_id", F.array_join(F.transform("_t", lambda s: s["title"]), ", ").alias("titles"),
                      F.size("_t").cast("bigint").alias("line_count")))
    return (store.purchases.join(titles, "order_id")
            .select("order_id", "customer_id", "order_status", "total_price", "ordered_at", "titles",
                    "line_count"))


def _list_value_lines(store) -> DataFrame:
    return (order_lines(store).join(variant_products(store).select("variant_id", "vendor_id", "price",
                                                                    "discount_price"), "variant_id")
            .withColumn("_value", F.col("quantity") * list_price()))


def order_list_totals(spark: SparkSession, tables) -> DataFrame:
    """Order value at current list prices without tax, over distinct lines of all statuses."""
    store = as_store(spark, tables)
    return (_list_value_lines(store).groupBy("order_id")
            .agg(F.sum("_value").cast("decimal(20,2)").alias("list_total")))


def vendor_order_totals(spark: SparkSession, tables) -> DataFrame:
    """Each vendor's list-price share of each order, with the order's date and status."""
    store = as_store(spark, tables)
    shares = (_list_value_lines(store).groupBy("vendor_id", "order_id")
              .agg(F.sum("_value").cast("decimal(20,2)").alias("vendor_total")))
    return (shares.join(store.purchases.select("order_id", "ordered_at", "order_status"), "order_id")
            .select("vendor_id", "order_id", "ordered_at", "order_status", "vendor_total"))


def orders_with_lines(spark: SparkSession, tables, as_of="2026-04-22 10:30:00") -> DataFrame:
    """One row per order with its lines nested in variant_id order (admin view).

    Lines are grouped per order before the header join, so one order's array holds only its own lines.
    """
    store = as_store(spark, tables)
    line = F.struct("variant_id", "title", "vendor_id", "quantity", "item_status", "price_paid", "effective_price")
    nested = (priced_order_lines(store, as_of).groupBy("order_id")
              .agg(F.array_sort(F.collect_list(line)).alias("lines")))
    return (store.purchases.join(nested, "order_id")
            .select("order_id", "customer_id", "order_status", "total_price", "ordered_at", "lines"))


def vendor_customer_pairs(store) -> DataFrame:
    """Distinct (vendor_id, customer_id) where the customer ordered a product of the vendor."""
    lines = store.purchase_lines.select("order_id", "variant_id").join(
        variant_products(store).select("variant_id", "vendor_id"), "variant_id")
    return (lines.join(store.purchases.select("order_id", "customer_id"), "order_id")
            .select("vendor_id", "customer_id").distinct())


def vendor_customers(spark: SparkSession, tables) -> DataFrame:
    """Distinct customers who ordered from each vendor, with their account name (NULL if missing)."""
    store = as_store(spark, tables)
    names = store.accounts.select(F.col("user_id").alias("customer_id"), F.col("name").alias("customer_name"))
    return vendor_customer_pairs(store).join(names, "customer_id", "left").select(
        "vendor_id", "customer_id", "customer_name")


def approx_vendor_reach(spark: SparkSession, tables, lg_config_k: int = 13) -> DataFrame:
    """Estimated distinct customers per vendor with HyperLogLog sketches.

    Each partition builds a sketch per vendor and only sketches are shuffled. A sketch holds a small vendor's
    customers exactly and never exceeds 2^``lg_config_k`` registers (an error of about 1 %).
    """
    store = as_store(spark, tables)
    lines = store.purchase_lines.select("order_id", "variant_id").join(
        variant_products(store).select("variant_id", "vendor_id"), "variant_id")
    return (lines.join(store.purchases.select("order_id", "customer_id"), "order_id")
            .groupBy("vendor_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).cast("bigint").alias("approx_customers"))
            .where(F.col("approx_customers") > 0))


def sales_history(spark: SparkSession, tables) -> DataFrame:
    """Orders, customers, units and revenue per month and vendor, at the prices customers paid.

    Lines are first summed per vendor and order, so distinct orders are plain counts and only customers need a
    second level. Orders without a date fall in the month NULL.
    """
    store = as_store(spark, tables)
    owners = store.variants.select("variant_id", "product_id").join(
        store.listings.select("product_id", "vendor_id"), "product_id")
    per_order = (order_lines(store).join(owners, "variant_id").groupBy("order_id", "vendor_id")
                 .agg(F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("price_paid")).alias("revenue")))
    dated = store.purchases.select("order_id", "customer_id",
                                   F.trunc(F.to_date("ordered_at"), "month").alias("month"))
    per_customer = (per_order.join(dated, "order_id").groupBy("month", "vendor_id", "customer_id")
                    .agg(F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"),
                         F.sum("revenue").alias("revenue")))
    return (per_customer.groupBy("month", "vendor_id")
            .agg(F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("customers"), F.sum("units").alias("units"),
                 F.sum("revenue").cast("decimal(20,2)").alias("revenue")))


def bought_together(spark: SparkSession, tables) -> DataFrame:
    """Pairs of products sharing an order, the orders that have both, and how much more often than chance.

    lift = orders with both x all orders / (orders with one x orders with the other).
    """
    store = as_store(spark, tables)
    baskets = (store.purchase_lines.select("order_id", "variant_id")
               .join(store.variants.select("variant_id", "product_id"), "variant_id")
               .join(store.listings.select("product_id"), "product_id").select("order_id", "product_id").distinct())
    baskets = materialize(baskets, "baskets")
    other = baskets.select("order_id", F.col("product_id").alias("other_product_id"))
    pairs = (baskets.join(other, "order_id").where(F.col("product_id") < F.col("other_product_id"))
             .groupBy("product_id", "other_product_id").agg(F.count(F.lit(1)).alias("orders")))
    alone = baskets.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("_one"))
    everything = baskets.select("order_id").distinct().count()
    return (pairs.join(alone, "product_id")
            .join(alone.toDF("other_product_id", "_other"), "other_product_id")
            .select("product_id", "other_product_id", "orders",
                    (F.col("orders") * F.lit(float(everything)) / (F.col("_one") * F.col("_other"))).alias("lift")))


def milestone_rank(status: F.Column) -> F.Column:
    """Rank of a line status among the milestones; Denied and unknown values rank 0 (as Pending)."""
    rank = F.array_position(F.array(*[F.lit(m) for m in MILESTONES]), status)
    return F.greatest(rank - 1, F.lit(0))


def rollup_status(lines: DataFrame) -> DataFrame:
    """(order_id, derived_status) from line statuses: Cancelled when all are, else the lowest milestone."""
    active = F.col("item_status") != "Cancelled"
    return (lines.groupBy("order_id")
            .agg(F.min(F.when(active, milestone_rank(F.col("item_status")))).alias("_rank"))
            .select("order_id",
                    F.when(F.col("_rank").isNull(), F.lit("Cancelled"))
                    .otherwise(F.element_at(F.array(*[F.lit(m) for m in MILESTONES]),
                                            (F.col("_rank") + 1).cast("int"))).alias("derived_status")))


def order_status_rollup(spark: SparkSession, tables) -> DataFrame:
    """Each order's header status derived from its lines; orders without lines keep their stored status."""
    store = as_store(spark, tables)
    derived = rollup_status(store.purchase_lines.select("order_id", "item_status"))
    return (store.purchases.select("order_id", "order_status").join(derived, "order_id", "left")
            .select("order_id", "order_status",
                    F.coalesce("derived_status", "order_status").alias("derived_status"))
            .withColumn("changed", ~F.col("derived_status").eqNullSafe(F.col("order_status"))))


def returnable_lines(spark: SparkSession, tables) -> DataFrame:
    """Claim-form choices: every distinct order line labelled 'title (color / size)'."""
    store = as_store(spark, tables)
    lines = store.purchase_lines.select("order_id", "variant_id").distinct()
    return (lines.join(store.purchases.select("order_id", "customer_id"), "order_id")
            .join(variant_products(store).select("variant_id", "title", "color", "size"), "variant_id")
            .select("customer_id", "order_id", "variant_id",
                    F.concat(F.col("title"), F.lit(" ("), F.col("color"), F.lit(" / "), F.col("size"), F.lit(")"))
                    .alias("label")))


# Reference statements for DuckDB over the same tables, used by the tests to check the queries above.
SALES_HISTORY_SQL = """
SELECT date_trunc('month', p.ordered_at)::DATE AS month, s.vendor_id, COUNT(DISTINCT p.order_id)::BIGINT AS orders,
       COUNT(DISTINCT p.customer_id)::BIGINT AS customers, SUM(l.quantity)::BIGINT AS units,
       SUM(l.quantity * l.price_paid)::DECIMAL(20,2) AS revenue
FROM (SELECT DISTINCT ON (order_id, variant_id) * FROM purchase_lines) l JOIN purchases p ON p.order_id = l.order_id
JOIN variants v ON v.variant_id = l.variant_id JOIN listings s ON s.product_id = v.product_id GROUP BY ALL
"""

BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT l.order_id, v.product_id FROM purchase_lines l JOIN variants v ON v.variant_id = l.variant_id
           WHERE v.product_id IN (SELECT product_id FROM listings)),
one AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY product_id),
pairs AS (SELECT x.product_id, y.product_id AS other_product_id, COUNT(*)::BIGINT AS orders
          FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT p.*, p.orders * (SELECT COUNT(DISTINCT order_id) FROM b)::DOUBLE / (a.n * c.n) AS lift
FROM pairs p JOIN one a ON a.product_id = p.product_id JOIN one c ON c.product_id = p.other_product_id
"""

_ORDER_LINES_SQL = """
    SELECT pl.order_id, pl.variant_id, pl.quantity, pl.item_status, pl.price_paid, v.product_id, l.vendor_id, l.title,
           v.size, v.color, l.price, l.discount_price, l.discount_deadline
    FROM (SELECT DISTINCT ON (order_id, variant_id) * FROM purchase_lines) pl
    JOIN variants v ON v.variant_id = pl.variant_id JOIN listings l ON l.product_id = v.product_id
"""

ORDER_LINE_DETAILS_SQL = f"""
SELECT order_id, variant_id, product_id, vendor_id, title, size, color, quantity, item_status,
       CASE WHEN discount_price IS NOT NULL AND (discount_deadline IS NULL
                 OR discount_deadline > TIMESTAMP '2026-04-22 10:30:00') THEN discount_price ELSE price END
           AS effective_price,
       COALESCE(discount_price, price) AS list_price, price_paid
FROM ({_ORDER_LINES_SQL})
"""

ORDER_SUMMARIES_SQL = f"""
SELECT p.order_id, p.customer_id, p.order_status, p.total_price, p.ordered_at,
       string_agg(x.title, ', ' ORDER BY x.variant_id) AS titles, COUNT(*)::BIGINT AS line_count
FROM purchases p JOIN ({_ORDER_LINES_SQL}) x ON x.order_id = p.order_id
GROUP BY p.order_id, p.customer_id, p.order_status, p.total_price, p.ordered_at
"""

ORDER_LIST_TOTALS_SQL = f"""
SELECT order_id, SUM(quantity * COALESCE(discount_price, price))::DECIMAL(20,2) AS list_total
FROM ({_ORDER_LINES_SQL}) GROUP BY order_id
"""

VENDOR_ORDER_TOTALS_SQL = f"""
SELECT x.vendor_id, x.order_id, p.ordered_at, p.order_status,
       SUM(x.quantity * COALESCE(x.discount_price, x.price))::DECIMAL(20,2) AS vendor_total
FROM ({_ORDER_LINES_SQL}) x JOIN purchases p ON p.order_id = x.order_id
GROUP BY x.vendor_id, x.order_id, p.ordered_at, p.order_status
"""

VENDOR_CUSTOMERS_SQL = """
SELECT DISTINCT l.vendor_id, p.customer_id, a.name AS customer_name
FROM purchase_lines pl JOIN variants v ON v.variant_id = pl.variant_id JOIN listings l ON l.product_id = v.product_id
JOIN purchases p ON p.order_id = pl.order_id LEFT JOIN accounts a ON a.user_id = p.customer_id
"""

ORDER_STATUS_ROLLUP_SQL = """
WITH ranked AS (
    SELECT order_id, min(CASE WHEN item_status <> 'Cancelled' THEN
        CASE item_status WHEN 'Confirmed' THEN 1 WHEN 'Handed to delivery partner' THEN 2 WHEN 'Shipped' THEN 3
                         WHEN 'Delivered' THEN 4 ELSE 0 END END) AS r
    FROM purchase_lines GROUP BY order_id)
SELECT p.order_id, p.order_status,
       CASE WHEN x.order_id IS NULL THEN p.order_status WHEN x.r IS NULL THEN 'Cancelled'
            ELSE ['Pending', 'Confirmed', 'Handed to delivery partner', 'Shipped', 'Delivered'][x.r + 1] END
           AS derived_status,
       (CASE WHEN x.order_id IS NULL THEN p.order_status WHEN x.r IS NULL THEN 'Cancelled'
            ELSE ['Pending', 'Confirmed', 'Handed to delivery partner', 'Shipped', 'Delivered'][x.r + 1] END)
           IS DISTINCT FROM p.order_status AS changed
FROM purchases p LEFT JOIN ranked x ON x.order_id = p.order_id
"""

RETURNABLE_LINES_SQL = """
SELECT p.customer_id, d.order_id, d.variant_id, l.title || ' (' || v.color || ' / ' || v.size || ')' AS label
FROM (SELECT DISTINCT order_id, variant_id FROM purchase_lines) d
JOIN purchases p ON p.order_id = d.order_id JOIN variants v ON v.variant_id = d.variant_id
JOIN listings l ON l.product_id = v.product_id
"""


def vendor_orders_with_lines(spark: SparkSession, tables, vendor_id=None, as_of="2026-04-22 10:30:00") -> DataFrame:
    """Vendor view of order history: per (vendor, order), the vendor's list-price share of the order,
    the order's date and status, and only that vendor's lines nested in variant_id order."""
    store = as_store(spark, tables)
    lines = priced_order_lines(store, as_of)
    if vendor_id is not None:
        lines = lines.where(F.col("vendor_id") == F.lit(vendor_id))
    line = F.struct("variant_id", "title", "quantity", "item_status", "price_paid", "effective_price")
    nested = (lines.groupBy("vendor_id", "order_id")
              .agg(F.sum(F.col("quantity") * F.col("list_price")).cast("decimal(20,2)").alias("vendor_total"),
                   F.array_sort(F.collect_list(line)).alias("lines")))
    return (nested.join(store.purchases.select("order_id", "customer_id", "ordered_at", "order_status"), "order_id")
            .select("vendor_id", "order_id", "customer_id", "ordered_at", "order_status", "vendor_total", "lines"))
