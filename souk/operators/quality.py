"""Data-quality checks of the shop's rules: row rules, duplicate keys and orphaned foreign keys.

Each check is one pass per table: row rules collect every broken rule of a row into an array that is
exploded, so a table is scanned once however many rules it has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.roles import has_role
from souk.functions.text import casefold_key
from souk.sources.schemas import ADDRESS_TYPES, DEMANDS, ORDER_STATUSES, PRIMARY_KEYS
from souk.session import fresh_folder
from souk.sources.store import as_store

# Character limits of the shop schema, per table and column.
LENGTH_LIMITS = {
    "accounts": {"name": 100, "email": 100, "username": 50},
    "listings": {"title": 100, "category": 100},
    "variants": {"size": 20, "color": 20},
    "claims": {"title": 100, "status": 50},
    "addresses": {"receiver_name": 100, "contact_number": 20, "address_line1": 255, "address_line2": 255,
                  "city": 100, "state": 100, "zip_code": 20},
}

# Columns declared NOT NULL by the shop schema.
REQUIRED = {
    "accounts": ("user_id", "name", "email", "username"),
    "listings": ("product_id", "title", "description", "category", "warranty_period", "price", "vendor_id"),
    "variants": ("variant_id", "product_id", "size", "color", "stock"),
    "cart_lines": ("cart_id", "customer_id", "variant_id", "quantity"),
    "purchases": ("order_id", "customer_id", "order_status", "total_price"),
    "purchase_lines": ("order_id", "variant_id", "quantity", "price_paid", "item_status"),
    "claims": ("return_id", "title", "description", "demand", "status", "customer_id"),
    "reviews": ("review_id", "product_id", "customer_id", "rating", "description"),
    "messages": ("chat_id", "sender_id", "customer_id", "text"),
    "addresses": ("address_id", "user_id", "receiver_name", "contact_number", "address_line1", "city", "state",
                  "zip_code"),
}

ROW_RULE_TABLES = ("accounts", "listings", "variants", "cart_lines", "purchases", "purchase_lines", "claims",
                   "reviews", "messages", "addresses")
QUALITY_TABLES = ("accounts", "listings", "variants", "cart_lines", "wishlist_lines", "purchases",
                  "purchase_lines", "claims", "reviews", "messages", "addresses")


def row_key(table: str) -> Column:
    """The primary key of a row as text, parts joined by ','."""
    return F.concat_ws(",", *[F.col(c).cast("string") for c in PRIMARY_KEYS[table]])


def _not_in(col: str, values) -> Column:
    return ~F.lower(F.col(col)).isin(*[v.lower() for v in values])


def row_rules(table: str) -> list[tuple[str, Column]]:
    """The (name, broken condition) of every rule for single rows of ``table``."""
    rules: list[tuple[str, Column]] = []
    limits = LENGTH_LIMITS.get(table, {})
    if limits:
        rules.append(("too_long", reduce(lambda a, b: a | b,
                                         [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in limits.items()])))
    if table == "listings":
        rules.append(("discount_not_below_price", F.col("discount_price") >= F.col("price")))
    if table == "variants":
        rules.append(("negative_stock", F.col("stock") < 0))
    if table in ("cart_lines", "purchase_lines"):
        rules.append(("quantity_not_positive", F.col("quantity") <= 0))
    if table == "reviews":
        rules.append(("rating_out_of_range", ~F.col("rating").between(1, 5)))
    if table == "messages":
        rules.append(("no_recipient", F.col("vendor_id").isNull() & F.col("admin_id").isNull()))
    if table == "purchases":
        rules.append(("bad_enum", _not_in("order_status", ORDER_STATUSES)))
    if table == "purchase_lines":
        rules.append(("bad_enum", _not_in("item_status", ORDER_STATUSES)))
    if table == "claims":
        rules.append(("bad_enum", _not_in("demand", DEMANDS)))
    if table == "addresses":
        rules.append(("bad_enum", F.col("address_type").isNotNull() & _not_in("address_type", ADDRESS_TYPES)))
    rules.append(("null_required", reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED[table]])))
    return rules


def table_row_violations(table: str, df: DataFrame) -> DataFrame:
    broken = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(rule))
                                       for rule, cond in row_rules(table)]))
    return (df.select(row_key(table).alias("row_key"), broken.alias("_broken"))
            .where(F.size("_broken") > 0)
            .select(F.lit(table).alias("table_name"), "row_key", F.explode("_broken").alias("rule")))


def row_violation_rows(store) -> DataFrame:
    parts = [table_row_violations(t, store[t]) for t in ROW_RULE_TABLES]
    return reduce(DataFrame.unionByName, parts).distinct()


def row_violations(spark: SparkSession, tables) -> DataFrame:
    """Every (table, row key, rule) breaking a NOT NULL, length, enum or check rule."""
    return row_violation_rows(as_store(spark, tables))


# Primary and unique keys; folded keys compare ignoring case and trailing spaces.
KEYS = (
    ("accounts", ("user_id",), False), ("accounts", ("email",), True), ("accounts", ("username",), True),
    ("listings", ("product_id",), False), ("variants", ("variant_id",), False),
    ("cart_lines", ("cart_id", "variant_id"), False), ("wishlist_lines", ("wishlist_id", "variant_id"), False),
    ("purchases", ("order_id",), False), ("purchase_lines", ("order_id", "variant_id"), False),
    ("claims", ("return_id",), False), ("reviews", ("review_id",), False),
    ("reviews", ("product_id", "customer_id"), False), ("messages", ("chat_id",), False),
    ("addresses", ("address_id",), False),
)


ROWS_PER_TASK = 1_000_000  # whose keys or parents are held in memory together


def key_violation_rows(store) -> DataFrame:
    """Repeated values of every key. Tables are dealt into as many parts as their rows need, so no task outgrows its memory."""
    tasks = {table: store[table].count() // ROWS_PER_TASK + 2 for table in dict.fromkeys(table for table, _, _ in KEYS)}
    parts = []
    for table, cols, folded in KEYS:
        values = [(casefold_key(F.col(c)) if folded else F.col(c)).alias(c) for c in cols]
        complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        parts.append(store[table].where(complete).select(*values).repartition(tasks[table], *cols)
                     .groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
                     .where(F.col("occurrences") > 1)
                     .select(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_name"),
                             F.concat_ws(",", *[F.col(c).cast("string") for c in cols]).alias("key_value"), "occurrences"))
    return reduce(DataFrame.unionByName, parts)


def key_violations(spark: SparkSession, tables) -> DataFrame:
    """Primary and unique key values held by two or more rows, with their number of rows."""
    return key_violation_rows(as_store(spark, tables))


def parent_ids(store) -> dict[str, DataFrame]:
    """The ids, as ``_parent``, that each kind of foreign key may name."""
    accounts = store.accounts

    def role(r):
        return accounts.where(has_role(r)).select(F.col("user_id").alias("_parent"))

    return {
        "customer": role("customer"), "vendor": role("vendor"), "admin": role("admin"),
        "listing": store.listings.select(F.col("product_id").alias("_parent")),
        "variant": store.variants.select(F.col("variant_id").alias("_parent")),
        "order": store.purchases.select(F.col("order_id").alias("_parent")),
        "claim": store.claims.select(F.col("return_id").alias("_parent")),
        "account": accounts.select(F.col("user_id").alias("_parent")),
    }


# Foreign keys: (table, column, parent kind).
FOREIGN_KEYS = (
    ("listings", "vendor_id", "vendor"), ("variants", "product_id", "listing"), ("reviews", "product_id", "listing"),
    ("cart_lines", "customer_id", "customer"), ("wishlist_lines", "customer_id", "customer"),
    ("purchases", "customer_id", "customer"), ("claims", "customer_id", "customer"),
    ("reviews", "customer_id", "customer"), ("messages", "customer_id", "customer"),
    ("cart_lines", "variant_id", "variant"), ("wishlist_lines", "variant_id", "variant"),
    ("purchase_lines", "variant_id", "variant"), ("claims", "variant_id", "variant"),
    ("purchase_lines", "order_id", "order"), ("claims", "order_id", "order"),
    ("messages", "vendor_id", "vendor"), ("messages", "admin_id", "admin"), ("messages", "return_id", "claim"),
    ("addresses", "user_id", "account"),
)


def orphan_row_rows(store) -> DataFrame:
    """Rows without their parent. Tasks hold only parent ids and let the rows pass by, however many name one parent.

    Ids are dealt into as many parts as the largest table's rows need: by their size, which is small when they
    are packed, Spark would put too many into one task.
    """
    parents = parent_ids(store)
    tasks = max(store[table].count() for table in QUALITY_TABLES) // ROWS_PER_TASK + 1
    parts = []
    for table, column, kind in FOREIGN_KEYS:
        parent = parents[kind].repartition(tasks, "_parent").hint("shuffle_hash")
        parts.append(store[table].where(F.col(column).isNotNull())
                     .join(parent, F.col(column) == F.col("_parent"), "left_anti")
                     .select(F.lit(table).alias("table_name"), F.lit(column).alias("fk_column"),
                             row_key(table).alias("row_key"), F.col(column).cast("bigint").alias("missing_value")))
    return reduce(DataFrame.unionByName, parts).distinct()


def orphan_rows(spark: SparkSession, tables) -> DataFrame:
    """Rows whose non-null foreign key names no existing parent row."""
    return orphan_row_rows(as_store(spark, tables))


def violation_details(store) -> DataFrame:
    """All three checks as one detail table (table_name, check_kind, rule, subject)."""
    rows = row_violation_rows(store).select("table_name", F.lit("row").alias("check_kind"), "rule",
                                            F.col("row_key").alias("subject"))
    keys = key_violation_rows(store).select("table_name", F.lit("key").alias("check_kind"),
                                            F.col("key_name").alias("rule"), F.col("key_value").alias("subject"))
    orphans = orphan_row_rows(store).select("table_name", F.lit("orphan").alias("check_kind"),
                                            F.col("fk_column").alias("rule"), F.col("row_key").alias("subject"))
    return rows.unionByName(keys).unionByName(orphans)


def quality_summary(spark: SparkSession, tables, folder: str | None = None) -> DataFrame:
    """Scorecard: violations per (table, check kind, rule) with the table's total row count.

    The violating rows behind it are written to ``folder``, which must be new, or to a new folder under the
    shared checkpoint folder.
    """
    store = as_store(spark, tables)
    folder = folder or fresh_folder(spark, "violations")
    violation_details(store).write.mode("errorifexists").parquet(folder)
    counts = spark.read.parquet(folder).groupBy("table_name", "check_kind", "rule").agg(
        F.count(F.lit(1)).alias("violations"))
    totals = reduce(DataFrame.unionByName, [
        store[t].agg(F.count(F.lit(1)).alias("total_rows")).select(F.lit(t).alias("table_name"), "total_rows")
        for t in QUALITY_TABLES])
    return counts.join(totals, "table_name").select("table_name", "check_kind", "rule",
                                                    F.col("violations").cast("bigint"),
                                                    F.col("total_rows").cast("bigint"))


# Reference statements for DuckDB over the same tables, used by the tests to check the queries above.
def _key_sql(table, cols, folded):
    value = " || ',' || ".join(f"rtrim(lower({c}), ' ')" if folded else f"CAST({c} AS VARCHAR)" for c in cols)
    present = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return (f"SELECT '{table}' AS table_name, '{','.join(cols)}' AS key_name, {value} AS key_value, "
            f"COUNT(*)::BIGINT AS occurrences FROM {table} WHERE {present} GROUP BY {value} HAVING COUNT(*) > 1")


KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(_key_sql(t, c, f) for t, c, f in KEYS)
