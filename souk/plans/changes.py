"""What every change job shares: its result, the new table versions, rejections, and new ids."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.roles import has_role, resolved_role
from souk.operators.ranking import global_position
from souk.session import exists, fresh_folder


class LazyTables(dict):
    """Tables given as DataFrames or as functions building them; a function runs on first access.

    New ids need a few small jobs to number rows, so a caller that reads only a job's result does not
    pay for tables it never looks at.
    """

    def __getitem__(self, name):
        value = super().__getitem__(name)
        if callable(value):
            value = value()
            super().__setitem__(name, value)
        return value

    def items(self):
        return [(name, self[name]) for name in self.keys()]

    def values(self):
        return [self[name] for name in self.keys()]


@dataclass
class Changes:
    """Outcome of a change job.

    ``result`` is the job's report; ``tables`` holds the new version of every table it changes, and
    ``rejected`` the (seq, reason) of requests that changed nothing. Inputs are never modified.
    """

    result: DataFrame
    tables: dict = field(default_factory=dict)
    rejected: DataFrame | None = None
    extra: dict = field(default_factory=dict)

    def __post_init__(self):
        self.tables = LazyTables(self.tables)
        self.extra = LazyTables(self.extra)

    def write(self, folder: str) -> None:
        """Write every output to ``folder/<name>``; ``folder`` must be new, so nothing being read is
        overwritten."""
        if exists(self.result.sparkSession, folder):
            raise FileExistsError(f"{folder} exists; changes are written to a fresh folder")
        outputs = dict(self.tables.items())
        outputs.update(self.extra.items())
        if self.rejected is not None:
            outputs["rejected"] = self.rejected
        outputs["result"] = self.result
        for name, df in outputs.items():
            df.write.mode("errorifexists").parquet(os.path.join(folder, name))

    def written(self, folder: str | None = None, purpose: str = "changes") -> DataFrame:
        """Write every output as ``write`` does and return the result as written.

        Without ``folder`` they go to a new one named after ``purpose`` under the shared checkpoint folder;
        ``inputFiles()`` of the result tells where.
        """
        spark = self.result.sparkSession
        folder = folder or fresh_folder(spark, purpose)
        self.write(folder)
        return spark.read.parquet(os.path.join(folder, "result"))


def actors(store) -> DataFrame:
    """(actor_id, role, is_admin, is_vendor) for every account."""
    return store.accounts.select(F.col("user_id").alias("actor_id"), resolved_role().alias("role"),
                                 has_role("admin").alias("is_admin"), has_role("vendor").alias("is_vendor"))


def max_id(df: DataFrame, column: str) -> int:
    """The largest id in use (0 for an empty table): new ids go above it."""
    value = df.agg(F.max(column)).first()[0]
    return int(value or 0)


def assign_ids(df: DataFrame, order: list[Column], name: str, above: int) -> DataFrame:
    """Dense new ids ``above + 1, above + 2, ...`` in ``order``, numbered without a single-task window."""
    return (global_position(df, order, name="_pos")
            .withColumn(name, (F.lit(above) + F.col("_pos")).cast("bigint")).drop("_pos"))


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The reason of the first check that holds, else NULL."""
    out = None
    for cond, reason in checks:
        cond = F.coalesce(cond, F.lit(False))
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def delete_rows(table: DataFrame, requests: DataFrame, key: str, owner: str | None = None) -> Changes:
    """Delete rows of ``table`` named by ``requests`` (seq, key[, actor_id]).

    With ``owner``, a request removes a row only when its ``actor_id`` is the row's ``owner`` column
    (addresses by their user); otherwise it removes by key alone (reviews, messages). Unmatched requests
    are rejected.
    """
    rows = table.select(F.col(key).alias("_key"), *([F.col(owner).alias("_owner")] if owner else []))
    cond = F.col(key) == F.col("_key")
    if owner:
        cond = cond & (F.col("actor_id") == F.col("_owner"))
    matched = requests.join(rows.dropDuplicates(["_key"]), cond, "left")
    hits = matched.where(F.col("_key").isNotNull()).select(F.col("_key").alias(key)).distinct()
    rejected = matched.where(F.col("_key").isNull()).select("seq", F.lit("not_found").alias("reason"))
    kept = table.join(hits, key, "left_anti")
    counts = hits.agg(F.count(F.lit(1)).cast("bigint").alias("rows_removed"))
    return Changes(counts, {"table": kept}, rejected)


def once(build):
    """A zero-argument function that builds its DataFrame on the first call and returns it after."""
    made = []

    def get():
        if not made:
            made.append(build())
        return made[0]
    return get
