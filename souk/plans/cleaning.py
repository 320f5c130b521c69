"""Cleaning a raw export: keep the rows the shop's own constraints accept, set the others aside with their cause.

Rows leave in four stages: repeats of whole rows, rows that break a rule, rows whose key an earlier row holds, and
rows whose parent is gone. Foreign keys never lead back to their own table, so tables are cleaned parents first and
each is judged once, against parents that are already final.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.functions.text import casefold_key
from souk.operators.quality import FOREIGN_KEYS, KEYS, ROW_RULE_TABLES, parent_ids, row_rules
from souk.session import exists, fresh_folder, materialize
from souk.sources.schemas import PRIMARY_KEYS
from souk.sources.store import as_store

PARENTS_FIRST = ("accounts", "listings", "variants", "purchases", "claims", "cart_lines", "wishlist_lines",
                 "purchase_lines", "reviews", "messages", "addresses")
CAUSES = ("repeated", "broken", "duplicate", "orphaned")


def _key(columns: tuple[str, ...], folded: bool) -> Column:
    """A key's value, NULL when a part is missing: such keys clash with nothing."""
    parts = [casefold_key(F.col(c)) if folded else F.col(c) for c in columns]
    return F.when(reduce(lambda a, b: a & b, [p.isNotNull() for p in parts]), F.struct(*parts))


def _identified(rows: DataFrame) -> DataFrame:
    """Add ``_digest``, which stands for all values of a row, so that whole rows need not travel to be compared."""
    text = F.to_json(F.struct(*rows.columns), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    return rows.select("*", F.substring(F.unhex(F.sha2(text, 256)), 1, 16).alias("_digest"))


def _graded(table: str, rows: DataFrame) -> DataFrame:
    """Each different row once: its digest, ids, number of copies, the rules it breaks and its keys.

    Rows that break a rule have no keys, so they are in nobody's way.
    """
    rules = row_rules(table) if table in ROW_RULE_TABLES else []
    broken = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(rule)) for rule, cond in rules])
                             .cast("array<string>"))
    held = [(columns, folded) for name, columns, folded in KEYS if name == table]
    ids = dict.fromkeys([*PRIMARY_KEYS[table], *(c for columns, _ in held for c in columns), *_parent_columns(table),
                         *(["quantity"] if table == "cart_lines" else [])])
    keys = [F.when(F.size("_rules") == 0, _key(columns, folded)).alias(f"_key{i}") for i, (columns, folded) in enumerate(held)]
    return (_identified(rows).select("_digest", *ids, broken.alias("_rules")).groupBy("_digest", *ids, "_rules")
            .agg(F.count(F.lit(1)).alias("_copies")).select("*", *keys))


def _parent_columns(table: str) -> list[str]:
    return [column for name, column, _ in FOREIGN_KEYS if name == table]


def _keep_first(table: str, rows: DataFrame) -> DataFrame:
    """Add ``_first``: whether a row stays when rows are taken in line and a row leaves if one kept holds a key of it.

    Rows stand in line by primary key; of equal cart lines the largest quantity comes first. The digest settles what
    is still equal, so a rerun keeps the same rows. With several keys a row may be blocked only by one that leaves
    itself, so they are settled in rounds: rows that are first in line for all their keys stay, rows that share a key
    with them leave, the others go on. The first row in line always settles.
    """
    keys = [c for c in rows.columns if c.startswith("_key")]
    line = [*PRIMARY_KEYS[table], *([F.desc("quantity")] if table == "cart_lines" else []), "_digest"]
    settled = []
    while True:
        marked = rows
        for key in keys:  # rows without the key are spread by their digest
            same = Window.partitionBy(key, F.when(F.col(key).isNull(), F.col("_digest"))).orderBy(*line)
            marked = marked.withColumn(f"_place{key}", F.row_number().over(same))
        first = reduce(lambda a, b: a & b, [F.col(f"_place{key}") == 1 for key in keys])
        marked = marked.select(*rows.columns, first.alias("_first"))
        if len(keys) == 1:
            return marked
        marked = materialize(marked, "first-rows")
        settled.append(marked.where("_first"))
        others = marked.where("NOT _first")
        for key in keys:
            taken = settled[-1].where(F.col(key).isNotNull()).select(key, F.lit(True).alias(f"_taken{key}"))
            others = others.join(taken, key, "left")
        blocked = F.coalesce(*[F.col(f"_taken{key}") for key in keys], F.lit(False))
        others = materialize(others.select(*marked.columns, blocked.alias("_blocked")), "later-rows")
        settled.append(others.where("_blocked").drop("_blocked"))
        rows = others.where("NOT _blocked").drop("_blocked", "_first")
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, settled)


def _judged(table: str, rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """The ``_digest`` of each row that leaves or has copies, with ``_copies``, ``_cause`` (NULL: one stays) and ``_rules``."""
    columns = _parent_columns(table)
    found = _keep_first(table, _graded(table, rows)).select("_digest", "_copies", "_rules", "_first", *columns)
    missing = []
    for column, kind in [(column, kind) for name, column, kind in FOREIGN_KEYS if name == table]:
        known = parents[kind].select(F.col("_parent").alias(column), F.lit(True).alias(f"_has_{column}"))
        found = found.join(known, column, "left")
        missing.append(F.when(F.col(column).isNotNull() & F.col(f"_has_{column}").isNull(), F.lit(column)))
    orphaned = F.array_compact(F.array(*missing).cast("array<string>"))
    cause = (F.when(F.size("_rules") > 0, F.lit("broken")).when(~F.col("_first"), F.lit("duplicate"))
             .when(F.size(orphaned) > 0, F.lit("orphaned")))
    found = found.select("_digest", "_copies", cause.alias("_cause"),
                         F.when(cause == "orphaned", orphaned).otherwise(F.col("_rules")).alias("_rules"))
    return materialize(found.where("_cause IS NOT NULL OR _copies > 1"), f"judged-{table}")


def clean_snapshot(spark: SparkSession, tables, folder: str | None = None) -> DataFrame:
    """Write the rows of every table that the shop's constraints accept, and count what left at each stage.

    ``repeated`` are further copies of equal rows, ``broken`` rows break a row rule, of ``duplicate`` rows an earlier
    one holds the same key, and ``orphaned`` rows name a parent that was not kept. Clean tables go to
    ``folder/clean/<name>``; the others to ``folder/quarantine/<name>`` with their ``cause``, the broken ``rules`` or
    foreign keys, and the number of ``copies`` a row stands for. ``folder`` must be new; by default it is a new one
    under the shared checkpoint folder. Cleaning clean tables removes nothing.
    """
    store = as_store(spark, tables)
    folder = folder or fresh_folder(spark, "clean-snapshot")
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists; clean tables go to a fresh folder")
    clean, counts = store, []
    for table in PARENTS_FIRST:
        rows, kept, aside = store[table], os.path.join(folder, "clean", table), os.path.join(folder, "quarantine", table)
        judged = _judged(table, rows, parent_ids(clean))
        apart = materialize(_identified(rows).join(judged, "_digest").dropDuplicates(["_digest"]), f"apart-{table}")
        (_identified(rows).join(judged, "_digest", "left_anti").select(*rows.columns)
         .unionByName(apart.where("_cause IS NULL").select(*rows.columns)).write.parquet(kept))
        repeats = apart.where("_copies > 1").select(
            *rows.columns, F.lit("repeated").alias("cause"), F.array().cast("array<string>").alias("rules"),
            (F.col("_copies") - 1).alias("copies"))
        left = apart.where("_cause IS NOT NULL").select(
            *rows.columns, F.col("_cause").alias("cause"), F.col("_rules").alias("rules"), F.lit(1).cast("bigint").alias("copies"))
        repeats.unionByName(left).write.parquet(aside)
        clean = clean.with_tables(**{table: spark.read.schema(rows.schema).parquet(kept)})
        by_cause = spark.read.parquet(aside).agg(*[
            F.coalesce(F.sum(F.when(F.col("cause") == cause, F.col("copies"))), F.lit(0)).alias(cause) for cause in CAUSES])
        counts.append(rows.agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("rows_read"))
                      .join(by_cause.withColumn("table_name", F.lit(table)), "table_name")
                      .join(clean[table].agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("rows_kept")), "table_name"))
    return reduce(DataFrame.unionByName, counts)
