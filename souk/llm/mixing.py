"""Mix sources to target weights by replicating documents a Poisson-distributed number of times."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.session import materialize

LARGEST_MEAN = 8.0  # of one draw; a higher repetition rate is the sum of several draws


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.5) -> DataFrame:
    """(source, rate): how often, on average, a document of each source should appear in the mix.

    ``weights`` gives the share of characters each source should get; sources it leaves out get none. By
    default a source's weight is its own size to the power ``flatten``, which lifts small sources. The mix
    keeps the corpus's total size. Documents without a source form a source of their own.
    """
    sizes = materialize(docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("size")), "sizes")
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow(F.col("size").cast("double"), F.lit(flatten)))
    else:
        given = sizes.sparkSession.createDataFrame([*weights.items()], "source string, weight double")
        weighed = sizes.join(given, "source", "left").fillna(0.0, ["weight"])
    total = weighed.agg(F.sum("size").alias("corpus"), F.sum("weight").alias("weights"))
    return (weighed.join(F.broadcast(total))  # a single row of totals
            .select("source", F.when(F.col("weights") > 0, F.col("weight") / F.col("weights") * F.col("corpus") / F.col("size"))
                    .otherwise(0.0).alias("rate")))


def _draw_tables(rates: DataFrame) -> DataFrame:
    """Add how many draws a source needs and the cumulative Poisson distribution of one draw."""
    def run(batches):
        for batch in batches:
            draws = np.maximum(1, np.ceil(batch["rate"] / LARGEST_MEAN)).astype(int)
            steps = np.arange(1, 64)
            tables = [np.cumsum(np.exp(-mean) * np.concatenate([[1.0], np.cumprod(mean / steps)]))
                      for mean in batch["rate"] / draws]
            yield pd.DataFrame({"mixed_source": batch["source"], "draws": draws, "below": tables})

    return rates.select("source", "rate").mapInPandas(run, "mixed_source string, draws int, below array<double>")


def _uniform(*seeds: Column) -> Column:
    """A number in [0, 1) that depends on the seeds alone."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) * F.lit(2.0 ** -53)


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.5, seed: int = 17) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights, in random order.

    How often a document appears is the inverse of the Poisson distribution, with its source's repetition
    rate as mean, at a number hashed from ``seed``, its doc_id and its text. A rerun, or a task repeated
    after a failure, so gives the same mix. Copies are spread over all partitions and shuffled within them.
    Rows equal in doc_id and text get the same count. All columns are kept, and ``copy`` (from 1) is
    added, in place of an input column of that name.
    """
    columns = [name for name in docs.columns if name.lower() != "copy"]
    tables = materialize(_draw_tables(repetition_rates(docs, weights, flatten)), "repetition-rates")
    keyed = docs.select(*columns, F.xxhash64(F.lit(seed), "doc_id", "text").alias("_key"))
    count = F.aggregate(F.sequence(F.lit(1), "draws"), F.lit(0),
                        lambda n, draw: n + F.size(F.filter("below", lambda c: c <= _uniform(F.col("_key"), draw))))
    drawn = keyed.join(tables, keyed["source"].eqNullSafe(tables["mixed_source"])).withColumn("_count", count)
    copies = drawn.where("_count > 0").select(*columns, "_key", F.explode(F.sequence(F.lit(1), "_count")).alias("copy"))
    place = F.xxhash64(F.lit(seed), "_key", "copy")
    return (copies.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place")
            .select(*columns, "copy"))
