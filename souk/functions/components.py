"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has bigint columns ``a`` and ``b``; order, repeats and self-links do not matter. Returns
    (node, component) with one row per node that has a link and is not itself the smallest of its group.

    Large-star and small-star rounds alternate until nothing changes: every node hands its neighbours on
    to the smallest neighbour it knows, so chains shorten by more than half a round. Each round is joins
    and map-side combined minimums, written to the shared checkpoint folder.
    """
    pairs = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    pairs = materialize(pairs.where("node <> component").distinct(), "components")
    state = None
    while state != (state := _summary(pairs)):
        both = pairs.union(pairs.select("component", "node"))
        lowest = both.groupBy("node").agg(F.min("component").alias("low"))
        large = (both.join(lowest, "node").where("component > node")
                 .select(F.col("component").alias("node"), F.least("node", "low").alias("component")).distinct())
        lowest = large.groupBy("node").agg(F.min("component").alias("low"))
        small = large.join(lowest, "node").where("component <> low").select(F.col("component").alias("node"), "low")
        pairs = materialize(small.union(lowest).distinct().toDF("node", "component"), "components")
    return pairs


def _summary(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))).first())
