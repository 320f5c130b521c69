"""Accounts: roles, directories, profiles, identity matching and saved addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.roles import resolved_role
from souk.functions.components import connected_components
from souk.functions.text import casefold_key
from souk.sources.schemas import ROLES
from souk.session import materialize
from souk.sources.store import as_store


def user_roles(spark: SparkSession, tables) -> DataFrame:
    """One role per account: admin, else vendor, else customer, else NULL."""
    store = as_store(spark, tables)
    return store.accounts.select("user_id", resolved_role().alias("role"))


def role_directory(spark: SparkSession, tables) -> DataFrame:
    """(role, user_id, name) for every customer, vendor and admin; two roles give two rows."""
    store = as_store(spark, tables)
    return (store.accounts.select("user_id", "name", F.explode(F.array_distinct("roles")).alias("role"))
            .where(F.col("role").isin(*ROLES))
            .select("role", "user_id", "name"))


def user_profiles(spark: SparkSession, tables, ids: DataFrame | None = None) -> DataFrame:
    """Name, email and username of every account, or of the accounts in ``ids``."""
    store = as_store(spark, tables)
    rows = store.accounts
    if ids is not None:
        rows = rows.join(ids.select("user_id"), "user_id", "left_semi")
    return rows.select("user_id", "name", "email", "username")


def match_accounts(spark: SparkSession, tables) -> DataFrame:
    """Pairs of accounts sharing an email or a username (ignoring case and trailing spaces).

    Each field is matched with its own equi-join on the folded value, so no join condition needs an OR;
    the two pair lists are then merged per pair. The work is proportional to the pairs returned.
    """
    store = as_store(spark, tables)
    pairs = None
    for field in ("email", "username"):
        keyed = store.accounts.select("user_id", casefold_key(F.col(field)).alias("_k")).where(
            F.col("_k").isNotNull())
        other = keyed.select(F.col("user_id").alias("other_user_id"), "_k")
        found = (keyed.join(other, "_k").where(F.col("user_id") < F.col("other_user_id"))
                 .select("user_id", "other_user_id", F.lit(field).alias("field")).distinct())
        pairs = found if pairs is None else pairs.unionByName(found)
    return (pairs.groupBy("user_id", "other_user_id")
            .agg(F.collect_set("field").alias("_fields"))
            .select("user_id", "other_user_id",
                    F.when(F.size("_fields") == 2, F.lit("both")).otherwise(F.get("_fields", 0))
                    .alias("matched_on")))


def account_clusters(spark: SparkSession, tables) -> DataFrame:
    """Groups of own and imported accounts that share emails or usernames, directly or through others.

    Every account with a value links to the smallest account with it, so the number of links grows with the
    accounts and not with their pairs. cluster_id is the smallest user_id of a group.
    """
    store = as_store(spark, tables)
    fields = ("user_id", "email", "username")
    everyone = materialize(store.accounts.select(*fields).unionByName(store.imported_accounts.select(*fields)), "accounts")
    links = None
    for field in ("email", "username"):
        keyed = everyone.select("user_id", casefold_key(F.col(field)).alias("_k")).where(F.col("_k").isNotNull())
        first = keyed.groupBy("_k").agg(F.min("user_id").alias("b"))
        found = keyed.join(first, "_k").select(F.col("user_id").alias("a"), "b")
        links = found if links is None else links.unionByName(found)
    groups = connected_components(links).toDF("user_id", "_low")
    labelled = (everyone.select("user_id").distinct().join(groups, "user_id", "left")
                .select("user_id", F.coalesce("_low", "user_id").alias("cluster_id")))
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "cluster_id").select("user_id", "cluster_id", "cluster_size")


def address_label(type_col="address_type") -> F.Column:
    """Checkout label '[type] receiver - line1, city', with Home for a missing type."""
    return F.concat(F.lit("["), F.coalesce(F.col(type_col), F.lit("Home")), F.lit("] "), F.col("receiver_name"),
                    F.lit(" - "), F.col("address_line1"), F.lit(", "), F.col("city"))


def user_addresses(spark: SparkSession, tables, user_id=None, address_id=None) -> DataFrame:
    """Saved addresses with their checkout label."""
    store = as_store(spark, tables)
    rows = store.addresses
    if user_id is not None:
        rows = rows.where(F.col("user_id") == F.lit(user_id))
    if address_id is not None:
        rows = rows.where(F.col("address_id") == F.lit(address_id))
    return rows.select("address_id", "user_id", address_label().alias("label"), "is_default")


def default_addresses(spark: SparkSession, tables) -> DataFrame:
    """The address preselected at checkout: the highest-id flagged one, else the lowest id."""
    store = as_store(spark, tables)
    flagged = F.coalesce(F.col("is_default"), F.lit(False))
    return (store.addresses.groupBy("user_id")
            .agg(F.max(F.when(flagged, F.col("address_id"))).alias("_flagged"),
                 F.min("address_id").alias("_first"))
            .select("user_id", F.coalesce("_flagged", "_first").alias("address_id"),
                    F.col("_flagged").isNotNull().alias("flagged")))


# Reference statements for DuckDB over the same tables, used by the tests to check the queries above.
USER_ROLES_SQL = """
SELECT user_id, CASE WHEN list_contains(roles, 'admin') THEN 'admin' WHEN list_contains(roles, 'vendor') THEN 'vendor'
                     WHEN list_contains(roles, 'customer') THEN 'customer' END AS role
FROM accounts
"""

ROLE_DIRECTORY_SQL = """
SELECT r.role, a.user_id, a.name
FROM accounts a JOIN (VALUES ('customer'), ('vendor'), ('admin')) r(role) ON list_contains(a.roles, r.role)
"""

USER_PROFILES_SQL = "SELECT user_id, name, email, username FROM accounts"

MATCH_ACCOUNTS_SQL = """
WITH k AS (SELECT user_id, rtrim(lower(email), ' ') AS ek, rtrim(lower(username), ' ') AS uk FROM accounts),
pairs AS (
    SELECT a.user_id, b.user_id AS other_user_id, bool_or(a.ek = b.ek) AS e, bool_or(a.uk = b.uk) AS u
    FROM k a JOIN k b ON a.user_id < b.user_id AND (a.ek = b.ek OR a.uk = b.uk)
    GROUP BY a.user_id, b.user_id)
SELECT user_id, other_user_id, CASE WHEN e AND u THEN 'both' WHEN e THEN 'email' ELSE 'username' END AS matched_on
FROM pairs
"""

USER_ADDRESSES_SQL = """
SELECT address_id, user_id,
       '[' || COALESCE(address_type, 'Home') || '] ' || receiver_name || ' - ' || address_line1 || ', ' || city AS label,
       is_default
FROM addresses
"""

DEFAULT_ADDRESSES_SQL = """
SELECT user_id, COALESCE(max(CASE WHEN is_default THEN address_id END), min(address_id)) AS address_id,
       max(CASE WHEN is_default THEN address_id END) IS NOT NULL AS flagged
FROM addresses GROUP BY user_id
"""
