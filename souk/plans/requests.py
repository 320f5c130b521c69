"""Requests from the form log: one row per distinct seq for the chosen actions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def posts(store, *actions: str, fields: Iterable[str]) -> DataFrame:
    """Form posts of ``actions``, one per seq (rows repeating a seq are copies of each other).

    ``form`` holds only ``fields``: they are picked before repeats are removed, so neither the scan nor the
    shuffle carries form fields that the job does not use.
    """
    form = F.struct(*[F.col(f"form.{name}").alias(name) for name in fields])
    return (store.form_posts.where(F.col("action").isin(*actions))
            .select("seq", "posted_at", "actor_id", "action", form.alias("form")).dropDuplicates(["seq"]))


def rejected(df: DataFrame, reason_col: str = "reason") -> DataFrame:
    """The (seq, reason) side table of a change job."""
    return df.where(F.col(reason_col).isNotNull()).select("seq", F.col(reason_col).alias("reason"))
