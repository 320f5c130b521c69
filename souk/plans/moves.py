"""Status posts applied in order under any table of allowed moves, with a hot key shared by several tasks.

A run of posts leads from each status to another, whatever came before it. So runs are worked out side by side,
one per key and range of seq, and then strung together from the key's own status. A range holds at most ``RUN``
posts, as a seq occurs once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = 65_536


def _reached(status: Column, moves: Column) -> Column:
    return F.struct(status.alias("status"), moves.cast("bigint").alias("moves"))


def apply_moves(posts: DataFrame, keys: list[str], start: str, allowed: dict[str, tuple[str, ...]]) -> DataFrame:
    """(keys, status, moves, last_seq): where the posts of each key lead from its status in column ``start``.

    ``posts``: keys, ``start``, seq (once each) and the ``status`` asked for. ``allowed`` names the statuses that
    may follow each status, in circles too; any other post changes nothing. A null status stays null.
    """
    def step(reached: Column, post: Column) -> Column:
        fits = F.lit(False)
        for old, new in allowed.items():
            fits = fits | ((reached["status"] == old) & post["status"].isin(*new))
        return F.when(fits, _reached(post["status"], reached["moves"] + 1)).otherwise(reached)

    def follow(reached: Column, run: Column) -> Column:
        end = run["ends"][reached["status"]]
        return F.when(end.isNull(), reached).otherwise(_reached(end["status"], reached["moves"] + end["moves"]))

    runs = (posts.groupBy(*keys, F.floor(F.col("seq") / RUN).alias("_run"))
            .agg(F.array_sort(F.collect_list(F.struct("seq", "status"))).alias("_posts"),
                 F.first(start).alias("_start"), F.max("seq").alias("_last")))
    ends = F.create_map(*(part for old in allowed for part in (
        F.lit(old), F.aggregate("_posts", _reached(F.lit(old), F.lit(0)), step))))
    strung = (runs.select(*keys, "_start", "_last", F.struct("_run", ends.alias("ends")).alias("_ends"))
              .groupBy(*keys).agg(F.collect_list("_ends").alias("_runs"), F.first("_start").alias("_start"),
                                  F.max("_last").alias("last_seq")))
    in_order = F.array_sort("_runs", lambda a, b: F.when(a["_run"] < b["_run"], -1).when(a["_run"] > b["_run"], 1).otherwise(0))
    return (strung.withColumn("_end", F.aggregate(in_order, _reached(F.col("_start"), F.lit(0)), follow))
            .select(*keys, "_end.status", "_end.moves", "last_seq"))
