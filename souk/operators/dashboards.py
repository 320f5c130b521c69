"""Dashboards: every vendor's figures at once, and the admin headline counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.pricing import list_price
from souk.functions.roles import has_role
from souk.operators.lines import order_lines, variant_products
from souk.sources.store import as_store


def vendor_dashboard(spark: SparkSession, tables) -> DataFrame:
    """Per vendor account: products, total stock, orders, customers and list-price sales.

    Lines count once per (order, variant), in every status, when variant, product and order exist.
    Distinct orders and customers come from small per-(vendor, order) and per-(vendor, customer)
    aggregates, not from distinct counts over the raw lines.
    """
    store = as_store(spark, tables)
    vendors = store.accounts.where(has_role("vendor")).select(F.col("user_id").alias("vendor_id"),
                                                              F.col("name").alias("vendor_name"))
    products = store.listings.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("products"))
    stock = (store.variants.join(store.listings.select("product_id", "vendor_id"), "product_id")
             .groupBy("vendor_id").agg(F.sum(F.col("stock").cast("bigint")).alias("total_stock")))
    lines = (order_lines(store)
             .join(variant_products(store).select("variant_id", "vendor_id", "price", "discount_price"), "variant_id")
             .join(store.purchases.select("order_id", "customer_id"), "order_id"))
    per_order = (lines.groupBy("vendor_id", "order_id", "customer_id")
                 .agg(F.sum(F.col("quantity") * list_price()).alias("_value")))
    sales = per_order.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("orders"),
                                               F.sum("_value").alias("list_sales"))
    customers = (per_order.select("vendor_id", "customer_id").distinct().groupBy("vendor_id")
                 .agg(F.count(F.lit(1)).alias("customers")))
    out = (vendors.join(products, "vendor_id", "left").join(stock, "vendor_id", "left")
           .join(sales, "vendor_id", "left").join(customers, "vendor_id", "left"))
    zero = F.lit(0)
    return out.select("vendor_id", "vendor_name",
                      F.coalesce("products", zero).cast("bigint").alias("products"),
                      F.coalesce("total_stock", zero).cast("bigint").alias("total_stock"),
                      F.coalesce("orders", zero).cast("bigint").alias("orders"),
                      F.coalesce("customers", zero).cast("bigint").alias("customers"),
                      F.coalesce("list_sales", zero).cast("decimal(20,2)").alias("list_sales"))


def admin_dashboard(spark: SparkSession, tables) -> DataFrame:
    """Headline counts: accounts by role, products, orders, claims on existing products and pending ones."""
    store = as_store(spark, tables)
    accounts = store.accounts.agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(has_role("customer")).alias("customers"),
        F.count_if(has_role("vendor")).alias("vendors"),
        F.count_if(has_role("admin")).alias("admins"))
    claims = (store.claims.join(variant_products(store).select("variant_id"), "variant_id", "left_semi")
              .agg(F.count(F.lit(1)).alias("claims"), F.count_if(F.col("status") == "Pending").alias("pending_claims")))

    def metric(df, names):
        cells = [F.struct(F.lit(n).alias("metric"), F.col(n).cast("bigint").alias("value")) for n in names]
        return df.select(F.explode(F.array(*cells)).alias("m"))

    parts = [metric(accounts, ["accounts", "customers", "vendors", "admins"]),
             metric(store.listings.agg(F.count(F.lit(1)).alias("products")), ["products"]),
             metric(store.purchases.agg(F.count(F.lit(1)).alias("orders")), ["orders"]),
             metric(claims, ["claims", "pending_claims"])]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("m.metric", "m.value")


# Reference statements for DuckDB over the same tables, used by the tests to check the queries above.
VENDOR_DASHBOARD_SQL = """
WITH lines AS (
    SELECT l.vendor_id, pl.order_id, p.customer_id, pl.quantity * COALESCE(l.discount_price, l.price) AS value
    FROM (SELECT DISTINCT ON (order_id, variant_id) * FROM purchase_lines) pl
    JOIN variants v ON v.variant_id = pl.variant_id JOIN listings l ON l.product_id = v.product_id
    JOIN purchases p ON p.order_id = pl.order_id),
sales AS (SELECT vendor_id, COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT customer_id) AS customers,
                 SUM(value) AS list_sales FROM lines GROUP BY vendor_id),
prods AS (SELECT vendor_id, COUNT(*) AS products FROM listings GROUP BY vendor_id),
stock AS (SELECT l.vendor_id, SUM(v.stock) AS total_stock FROM variants v JOIN listings l ON l.product_id = v.product_id
          GROUP BY l.vendor_id)
SELECT a.user_id AS vendor_id, a.name AS vendor_name, COALESCE(p.products, 0)::BIGINT AS products,
       COALESCE(st.total_stock, 0)::BIGINT AS total_stock, COALESCE(s.orders, 0)::BIGINT AS orders,
       COALESCE(s.customers, 0)::BIGINT AS customers, COALESCE(s.list_sales, 0)::DECIMAL(20,2) AS list_sales
FROM accounts a LEFT JOIN prods p ON p.vendor_id = a.user_id LEFT JOIN stock st ON st.vendor_id = a.user_id
LEFT JOIN sales s ON s.vendor_id = a.user_id
WHERE list_contains(a.roles, 'vendor')
"""

ADMIN_DASHBOARD_SQL = """
SELECT 'accounts' AS metric, COUNT(*)::BIGINT AS value FROM accounts
UNION ALL SELECT 'customers', COUNT(*) FILTER (WHERE list_contains(roles, 'customer')) FROM accounts
UNION ALL SELECT 'vendors', COUNT(*) FILTER (WHERE list_contains(roles, 'vendor')) FROM accounts
UNION ALL SELECT 'admins', COUNT(*) FILTER (WHERE list_contains(roles, 'admin')) FROM accounts
UNION ALL SELECT 'products', COUNT(*) FROM listings
UNION ALL SELECT 'orders', COUNT(*) FROM purchases
UNION ALL SELECT 'claims', COUNT(*) FROM claims c WHERE EXISTS (
    SELECT 1 FROM variants v JOIN listings l ON l.product_id = v.product_id WHERE v.variant_id = c.variant_id)
UNION ALL SELECT 'pending_claims', COUNT(*) FROM claims c WHERE c.status = 'Pending' AND EXISTS (
    SELECT 1 FROM variants v JOIN listings l ON l.product_id = v.product_id WHERE v.variant_id = c.variant_id)
"""
