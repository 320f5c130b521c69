"""A Merkle manifest of a corpus: one digest that vouches for every document, and a proof for each.

Documents are the leaves of one tree per source, and the roots of these trees are the leaves of a last one.
A run of neighbouring nodes is hashed into one node of the level above until a single node remains. Anyone
who knows the root can then check a single document with the digests beside its path, a few dozen at most.

Each level is a table of nodes numbered within their tree. A node's siblings have numbers that follow from
its own (the other slots of its run; for runs of two, the number with its last bit flipped), so equijoins of
the level with itself bring a run together and its first node emits the parent. No node's run holds more
than a few rows, however large its source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.operators.ranking import keyed_position
from souk.session import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<before:string,after:string>>"


def _sealed(value: Column) -> Column:
    """A value with its length in bytes, so that no two lists of values run together alike; - for null."""
    value = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def digest(*texts: Column) -> Column:
    """The lowercase hex SHA-256 of texts put one after another."""
    return F.sha2(F.concat(*texts), 256)


def _beside(nodes: DataFrame, width: int) -> DataFrame:
    """Add the digests of each node's siblings: those of lower slots as ``before``, the others as ``after``."""
    slot = F.col("place") % width
    beside = nodes
    for turn in range(1, width):
        other = nodes.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("digest").alias(f"_{turn}"))
        sibling = F.col("place") - slot + (slot + turn) % width
        beside = beside.join(other, (F.col("tree") == F.col("_tree")) & (sibling == F.col("_place")), "left").drop("_tree", "_place")
    found = [(turn, F.col(f"_{turn}")) for turn in range(1, width)]
    return beside.select("tree", "place", "size", "digest",
                         F.concat_ws("", *(F.when(slot + turn >= width, other) for turn, other in found)).alias("before"),
                         F.concat_ws("", *(F.when(slot + turn < width, other) for turn, other in found)).alias("after"))


def _levels(leaves: DataFrame, width: int) -> list[DataFrame]:
    """All levels of the trees of ``leaves`` (tree, place from 0, size of the tree, digest), lowest first.

    A tree ends at the level where its ``size`` is one; higher levels do not hold it.
    """
    left = leaves.agg(F.max("size")).first()[0] or 0
    levels, nodes = [], leaves
    while left:
        levels.append(materialize(_beside(nodes, width), "manifest-level"))
        first = levels[-1].where((F.col("place") % width == 0) & (F.col("size") > 1))
        nodes = first.select("tree", F.floor(F.col("place") / width).alias("place"), F.ceil(F.col("size") / width).alias("size"),
                             digest("digest", "after").alias("digest"))
        left = -(-left // width) if left > 1 else 0
    return levels


def _numbered(nodes: DataFrame, order: list[Column]) -> DataFrame:
    """Add each node's place in its tree and the tree's size."""
    placed = keyed_position(nodes, ["tree"], order, "place").withColumn("place", F.col("place") - 1)
    return materialize(placed.join(placed.groupBy("tree").agg(F.count(F.lit(1)).alias("size")), "tree"), "manifest-nodes")


def _proofs(levels: list[DataFrame], width: int) -> tuple[DataFrame, DataFrame]:
    """(tree, root) of every tree, and (tree, place, steps) of every leaf: the digests beside its path upwards."""
    roots, above = None, None
    for level in reversed(levels):
        ends = level.where("size = 1").select("tree", F.col("digest").alias("root"))
        roots = ends if roots is None else roots.unionByName(ends)
        steps = level.where("size = 1").select("tree", "place", F.array().cast(STEPS).alias("steps"))
        if above is not None:
            parents = above.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("steps").alias("_steps"))
            inner = level.where("size > 1").join(parents, (F.col("tree") == F.col("_tree"))
                                                 & (F.floor(F.col("place") / width) == F.col("_place")))
            steps = steps.unionByName(inner.select("tree", "place",
                                                   F.concat(F.array(F.struct("before", "after")), "_steps").alias("steps")))
        above = steps
    return roots, above


def manifest(docs: DataFrame, received: dict[str, str] | None = None, width: int = 3) -> DataFrame:
    """Each document's leaf, its source's root (``subroot``), the corpus's ``root``, and the proof between them.

    ``docs`` has the columns doc_id, source, lang, n_chars and text; others are ignored. A leaf is the digest
    of these five. Leaves of a source ascend by doc_id and subroots by source, nulls first, and every
    ``width`` consecutive nodes have one parent; a shorter last run, even of one node, has one too.

    ``received`` names columns that hold the values in which another copy of the corpus may differ, such as
    {"text": "their_text"}. ``folded_root`` is the root that follows from the received leaf and the proof, and
    ``verified`` says whether it is the true one. ``steps`` lists, from the leaf upwards, the digests to put
    ``before`` and ``after`` the node's own.

    A null is hashed as such, apart from an empty value. Rows of equal doc_id are ordered by their leaf; equal
    rows keep a leaf each. An empty table gives no rows.
    """
    def leaf(names):
        return digest(*(_sealed(F.col(names.get(field, field))) for field in FIELDS))

    leaves = docs.select("source", "doc_id", _sealed(F.col("source")).alias("tree"), leaf({}).alias("digest"),
                         leaf(received or {}).alias("_received"))
    leaves = _numbered(materialize(leaves, "manifest-leaves"), [F.col("doc_id").asc_nulls_first(), F.col("digest"), F.col("_received")])
    subroots, steps = _proofs(levels, width) if (levels := _levels(leaves, width)) else (None, None)
    if subroots is None:
        return _described(leaves.select("*", F.lit("").alias("subroot"), F.lit("").alias("root"), F.array().cast(STEPS).alias("steps")))
    sources = leaves.where("place = 0").select("source", "tree").join(subroots, "tree")
    upper = _numbered(sources.select("source", F.col("tree").alias("_member"), F.lit("").alias("tree"), F.col("root").alias("digest")),
                      [F.col("source").asc_nulls_first()])
    top, over = _proofs(_levels(upper, width), width)
    ends = materialize(upper.join(over, ["tree", "place"]).join(top, "tree")
                       .select(F.col("_member").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("steps").alias("_over")),
                       "manifest-roots")
    return _described(leaves.join(steps, ["tree", "place"]).join(ends, "tree").withColumn("steps", F.concat("steps", "_over")))


def _described(proved: DataFrame) -> DataFrame:
    """Fold every received leaf with its proof and compare the outcome with the root."""
    folded = F.aggregate("steps", F.col("_received"), lambda node, step: digest(step["before"], node, step["after"]))
    return (proved.select("doc_id", "source", F.col("digest").alias("leaf"), "subroot", "root", "steps", folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
