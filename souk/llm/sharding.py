"""Size-bounded shards by extendible hashing, in DataFrame operations only.

Documents hash to 63 bits. A bucket is a prefix of those bits; it splits on one more bit only while it
exceeds the byte limit, so shards of very different depth can stand side by side. The directory maps
prefixes to shards. Sizes are summed per prefix before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.operators.ranking import keyed_position
from souk.session import materialize

DEEPEST = 63


def _prefix(value: str, dropped: str) -> Column:
    """The hash without its last ``dropped`` bits (an SQL expression from 0 to 63)."""
    return F.expr(f"shiftrightunsigned({value}, {dropped})")


def directory(sizes: DataFrame, max_bytes: int, step: int = 12) -> DataFrame:
    """The buckets (depth, prefix, rows, bytes) that cover all hashes of ``sizes`` (hash, bytes).

    A bucket is as shallow as possible while it holds at most ``max_bytes`` or a single row. Each round sums
    sizes at ``step`` further bits and looks only at the rows whose bucket is still too large. Rows equal in
    all 63 bits stay together whatever their size.
    """
    shallow, done, rest = 0, None, sizes
    while True:
        deep = min(shallow + step, DEEPEST)
        cells = (rest.groupBy(_prefix("hash", str(DEEPEST - deep)).alias("cell"))
                 .agg(F.count(F.lit(1)).alias("rows"), F.sum("bytes").alias("bytes")))
        levels = cells.select("*", F.explode(F.sequence(F.lit(shallow), F.lit(deep))).alias("depth"))
        levels = levels.withColumn("prefix", _prefix("cell", f"{deep} - depth"))
        buckets = levels.groupBy("depth", "prefix").agg(F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes"))
        settled = (F.col("bytes") <= max_bytes) | (F.col("rows") == 1) | (F.col("depth") == DEEPEST)
        buckets = materialize(buckets.withColumn("settled", settled), "buckets")
        parents = buckets.where("not settled").select((F.col("depth") + 1).alias("depth"),
                                                      F.explode(F.array(F.col("prefix") * 2, F.col("prefix") * 2 + 1)).alias("prefix"))
        leaves = buckets.where("settled").where(F.col("depth") > shallow).join(parents, ["depth", "prefix"], "left_semi")
        leaves = leaves.unionByName(buckets.where("settled").where(F.col("depth") == shallow)).drop("settled")
        done = leaves if done is None else done.unionByName(leaves)
        open_cells = buckets.where("not settled").where(F.col("depth") == deep).select(F.col("prefix").alias("open"))
        if open_cells.isEmpty():
            return done
        rest = rest.join(open_cells, _prefix("hash", str(DEEPEST - deep)) == F.col("open"), "left_semi")
        shallow = deep


def assign_shards(docs: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """Give every document a shard whose texts hold at most ``max_bytes`` bytes of UTF-8.

    Adds ``shard`` (the bucket's hash bits, then "+n" for an overflow part), ``shard_depth`` and
    ``text_bytes``, in place of input columns of those names. A document larger than the limit gets a shard
    of its own. Null texts count as empty. Rows equal in doc_id and text cannot be told apart by any hash; if
    they alone exceed the limit, their bucket is cut into overflow parts that hold it. An empty table has no
    shards.
    """
    added = {"shard", "shard_depth", "text_bytes"}
    columns = [name for name in docs.columns if name.lower() not in added]
    hashed = docs.select(*columns, F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1).alias("_hash"),
                         F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("text_bytes"))
    sizes = materialize(hashed.select(F.col("_hash").alias("hash"), F.col("text_bytes").alias("bytes")), "document-sizes")
    found = materialize(directory(sizes, max_bytes), "directory")
    depths = sorted(row["depth"] for row in found.select("depth").distinct().collect())  # 64 at most
    placed = (hashed.withColumn("_depth", F.explode(F.array(*map(F.lit, depths))) if depths else F.lit(0))
              .withColumn("_prefix", _prefix("_hash", f"{DEEPEST} - _depth"))
              .join(found, (F.col("_depth") == F.col("depth")) & (F.col("_prefix") == F.col("prefix"))))
    bits = F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(prefix), depth, '0')"))
    too_large = (F.col("rows") > 1) & (F.col("bytes") > max_bytes)
    result = [*columns, "shard", F.col("depth").alias("shard_depth"), "text_bytes"]
    whole = placed.where(~too_large).withColumn("shard", bits).select(*result)
    if found.where(too_large).isEmpty():
        return whole
    each = F.greatest(F.lit(1), F.floor(F.lit(max_bytes) / F.col("text_bytes")))
    parts = keyed_position(placed.where(too_large), ["prefix"], [F.col("text_bytes")], "_nth")
    return whole.unionByName(parts.withColumn("shard", F.concat(bits, F.lit("+"), F.floor((F.col("_nth") - 1) / each)))
                             .select(*result))
