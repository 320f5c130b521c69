"""Positions over a whole table without a single-partition window.

A global ``row_number()`` runs in one task. Instead the rows are range-partitioned on the sort keys and
written once to the shared checkpoint folder, each partition is numbered locally, and a small table of
per-partition counts (one row per partition, so its size is bounded by the partition count) supplies
each partition's offset. Ranks within a key work the same way on (key, order), so a key with very many
rows is numbered by several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.session import checkpoint_root, materialize

_LOW_BITS = (1 << 33) - 1


def global_position(df: DataFrame, order: list[Column], name: str = "position",
                    partitions: int | None = None, total_name: str | None = None) -> DataFrame:
    """Add ``name``: the 1-based rank of each row in ``order`` (which must break all ties).

    With ``total_name``, also add the number of rows, taken from the same per-partition counts.
    """
    checkpoint_root(df.sparkSession)
    # Without an explicit count, adaptive execution may merge small adjacent ranges; order is preserved.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ordered = ranged.sortWithinPartitions(*order)
    # Materialize so that the counts and the numbering see the same partitioning, whatever is recomputed.
    ordered = materialize(ordered.withColumn("_mid", F.monotonically_increasing_id()), "positions")
    counts = (ordered.groupBy(F.shiftright("_mid", 33).alias("_part"))
              .agg(F.count(F.lit(1)).alias("_n")))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(F.lit(0))).alias("_total"))
    out = (ordered.withColumn("_part", F.shiftright("_mid", 33))
            .join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0))
                               + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1).cast("bigint"))
            .drop("_mid", "_part", "_offset"))
    if total_name:
        out = out.withColumn(total_name, F.col("_total").cast("bigint"))
    return out.drop("_total")


def keyed_position(df: DataFrame, keys: list[str], order: list[Column], name: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based rank of each row within its key, in ``order`` (which must break ties).

    Rows are range-partitioned on (keys, order), so a key with very many rows spans several partitions
    instead of one window task. Each (partition, key) run is contiguous; its offset comes from a window
    over the runs of the key, which number at most the partitions the key spans.
    """
    sort = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    ranged = df.repartitionByRange(partitions, *sort) if partitions else df.repartitionByRange(*sort)
    ordered = materialize(ranged.sortWithinPartitions(*sort)
                          .withColumn("_mid", F.monotonically_increasing_id()), "keyed-positions")
    ordered = ordered.withColumn("_part", F.shiftright("_mid", 33)).withColumn("_kid", F.struct(*keys))
    runs = ordered.groupBy("_part", "_kid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy("_kid").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col("_part").alias("_rp"), F.col("_kid").alias("_rk"), "_first",
                       F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = ordered.join(runs, (ordered["_part"] == runs["_rp"]) & ordered["_kid"].eqNullSafe(runs["_rk"]))
    return (joined.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
            .drop("_mid", "_part", "_kid", "_rp", "_rk", "_first", "_offset"))
