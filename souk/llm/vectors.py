"""Near-duplicate embeddings by sorted projection passes.

Signs of random projections, strung together, make a sort key: vectors at a small angle share most signs and
tend to sort near each other. Every pass sorts by other projections and compares each vector with the next
ones in order; verified pairs of all passes are united. Members of a group found so are then compared with
each other in blocks, which makes link counts exact whatever the window missed inside a group.

The more vectors a label has and the closer they lie, the more of them sort between the two of a pair. A sample
of each label tells how many passes it needs. As passes can still miss a pair, an exact check follows: it compares
all vectors of a label, block by block, so no link is lost.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.components import connected_components
from souk.operators.ranking import keyed_position
from souk.session import materialize

SIGNS = 60  # per pass
BLOCK = 2048  # vectors that meet in one task at a time
WIDE = 16384  # the same for the exact check, where larger blocks mean fewer copies of each vector
SAMPLE = 1000  # vectors per label that tell how crowded it is


def _unit(embeddings: pd.Series) -> np.ndarray:
    rows = np.stack(embeddings.to_numpy()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def passes_needed(units: np.ndarray, center: np.ndarray, count: int, least: float, missed: float, window: int) -> int:
    """How many passes a label of ``count`` vectors needs, judged by some of its unit vectors.

    Two vectors at angle t share a sign with probability 1 - t / pi. So the angles within the sample tell after how
    many signs no more than ``window`` vectors are expected to sort with a given one, and the angle to a partner at
    cosine ``least`` how likely it shares those signs. The result is at most the number of blocks of the label.
    """
    moved = units - center
    lengths = np.maximum(np.linalg.norm(moved, axis=1), 1e-9)
    shared = 1 - np.arccos(np.clip(moved @ moved.T / np.outer(lengths, lengths), -1, 1)) / np.pi
    shared[units @ units.T >= least] = 0  # linked vectors tie a pair together and do not stand between
    crowd, signs = np.full_like(shared, count / len(units)), np.full(len(units), np.inf)
    for number in range(SIGNS + 1):
        signs[np.isinf(signs) & (crowd.sum(axis=1) <= window)] = number
        crowd *= shared
    along = units @ center
    partner = np.sqrt(np.maximum(1 - 2 * least * along + center @ center, 1e-18))
    cosine = (least - (1 + least) * along + center @ center) / (lengths * partner)
    found = (1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi) ** signs
    return 1 + bisect_left(range(1, -(-count // BLOCK)), True, key=lambda passes: np.mean((1 - found) ** passes) <= missed)


def _plans(distinct: DataFrame, least: float, missed: float, window: int) -> DataFrame:
    """For each label of more than a block: its size, center and passes. There is at most one row per block of vectors."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        units, count = _unit(rows["embedding"]), int(rows["size"].iat[0])
        center = units.mean(axis=0)
        return pd.DataFrame({"label": rows["label"].iat[0], "dims": rows["dims"].iat[0], "size": count, "center": [center],
                             "passes": passes_needed(units, center, count, least, missed, window)})

    sizes = distinct.groupBy("label", "dims").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > BLOCK)
    draw = F.pmod(F.xxhash64(F.lit(SAMPLE), "node"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = distinct.join(F.broadcast(sizes), ["label", "dims"]).where(draw * F.col("size") < SAMPLE)
    return materialize(sample.select("label", "dims", "size", "embedding").groupBy("label", "dims").applyInPandas(
        run, "label int, dims int, size bigint, center array<double>, passes int"), "label-plans")


def _sort_keys(planned: DataFrame, seed: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for size, same in batch.groupby("dims"):
                moved = _unit(same["embedding"]) - np.stack(same["center"].to_numpy())
                for number in range(same["passes"].max()):
                    planes = np.random.default_rng([seed, size, number]).standard_normal((size, SIGNS))
                    keys = (moved @ planes > 0) @ (1 << np.arange(SIGNS - 1, -1, -1, dtype=np.int64))
                    rows = same.assign(turn=number, key=keys)[same["passes"] > number]
                    yield rows[["turn", "label", "dims", "key", "node", "embedding"]]

    return planned.select("label", "dims", "node", "embedding", "center", "passes").mapInPandas(
        run, "turn int, label int, dims int, key bigint, node bigint, embedding array<float>")


def _block_pairs(rows: DataFrame, block: int = BLOCK) -> DataFrame:
    """Deal groups of ``size`` rows into blocks, and repeat each row for every pair of blocks it belongs to."""
    parts = F.ceil(F.col("size") / block).cast("int")
    return (rows.select("*", parts.alias("parts"), F.pmod(F.xxhash64("node"), parts).cast("int").alias("part"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("first", F.least("part", "other")).withColumn("second", F.greatest("part", "other")))


def _ties(a: np.ndarray, b: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Each of ``count`` places that pairs (a, b) tie to a smaller one, with the smallest such place."""
    ties, before = np.arange(count), None
    while before is None or (ties != before).any():
        before = ties.copy()
        np.minimum.at(ties, a, ties[b])
        np.minimum.at(ties, b, ties[a])
    tied = np.flatnonzero(ties != np.arange(count))
    return tied, ties[tied]


def _neighbour_links(least: float, reach: int | None = None):
    """For a stretch of vectors: each one with the smallest place it is tied to by verified pairs.

    Pairs are compared up to ``reach`` places apart, or all of them without it.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows, window = rows.sort_values("place"), reach or len(rows)
        units, nodes = _unit(rows["embedding"]), rows["node"].to_numpy()
        pairs = []
        for begin in range(0, len(rows), 256):
            a, b = np.nonzero(units[begin:begin + 256] @ units[begin:begin + 256 + window].T >= least)
            near = (b > a) & (b <= a + window)
            if near.any():  # only the ties of a strip are kept: close groups have very many pairs
                pairs.append(np.stack(_ties(a[near], b[near], b.max() + 1)) + begin)
        tied, lowest = _ties(*np.concatenate(pairs, axis=1), len(rows)) if pairs else (np.array([], int),) * 2
        return pd.DataFrame({"a": nodes[tied], "b": nodes[lowest]})

    return run


def _count_links(least: float):
    """For two blocks of one group (or one bucket of small groups): how many vectors each one links to."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in rows.groupby("component"):
            units, copies, part = _unit(group["embedding"]), group["copies"].to_numpy(), group["part"].to_numpy()
            if group["first"].iat[0] == group["second"].iat[0]:
                sums = (units @ units.T >= least).astype(float) @ copies - copies  # itself is not a link
            else:
                mine = part == group["first"].iat[0]
                near, sums = (units[mine] @ units[~mine].T >= least).astype(float), np.zeros(len(group))
                sums[mine], sums[~mine] = near @ copies[~mine], near.T @ copies[mine]
            found.append(pd.DataFrame({"node": group["node"], "links": np.rint(sums).astype(np.int64)}))
        return pd.concat(found)

    return run


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, missed: float = 0.001, window: int = 256, seed: int = 10) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Vectors of equal, non-null label are linked when their cosine is at least ``least``. component_id is the
    smallest vec_id reachable through links, its own included, and kept marks the vector that has it.
    Vectors that are null or zero, hold null or non-finite numbers, or lack a vec_id link with nothing;
    so do vectors of different length. Equal vectors are compared once and counted as often as they occur.

    Large labels are first searched by passes, which compare vectors up to ``window`` places apart, as many as keep
    the expected share of pairs missed at cosine ``least`` to ``missed``. The exact check finds the rest.
    """
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
              & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<float>").alias("embedding"))
    good = rows.where(usable)
    distinct = materialize(good.groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
                           .select("*", F.size("embedding").alias("dims"), F.monotonically_increasing_id().alias("node")), "distinct-vectors")
    planned = distinct.join(F.broadcast(_plans(distinct, least, missed, window)), ["label", "dims"], "left")
    by_pass = F.coalesce(F.col("passes") < F.ceil(F.col("size") / BLOCK), F.lit(False))
    sorted_rows = keyed_position(_sort_keys(planned.where(by_pass), seed), ["turn", "label", "dims"], [F.col("key"), F.col("node")], "place")
    block = F.floor(F.col("place") / BLOCK)
    overlap = F.when(F.col("place") % BLOCK >= BLOCK - window, F.array(block, block + 1)).otherwise(F.array(block))
    near = (sorted_rows.withColumn("block", F.explode(overlap)).groupBy("turn", "label", "dims", "block")
            .applyInPandas(_neighbour_links(least, window), "a bigint, b bigint"))
    whole = planned.select("label", "dims", "node", "embedding", F.col("node").alias("place"), F.coalesce("size", F.lit(1)).alias("size"))
    links = near.union(_block_pairs(whole, WIDE).groupBy("label", "dims", "first", "second").applyInPandas(_neighbour_links(least), "a bigint, b bigint"))
    ties = connected_components(links)

    member = distinct.join(ties, "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = member.groupBy("component").agg(F.count(F.lit(1)).alias("size"), F.min("first_id").alias("component_id"))
    member = materialize(member.join(groups, "component"), "vector-groups")
    split = (_block_pairs(member.where("size > 1").select("component", "node", "embedding", "copies", "size"))
             .withColumn("bucket", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(1024))).otherwise(-1 - F.col("component"))))
    counted = (split.groupBy("bucket", "first", "second").applyInPandas(_count_links(least), "node bigint, links bigint")
               .groupBy("node").agg(F.sum("links").alias("links")))
    found = member.join(counted, "node", "left").select(
        "label", "embedding", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    linked = good.join(found, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
