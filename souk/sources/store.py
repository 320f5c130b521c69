"""The table store: one lazily read DataFrame per table of a dataset folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from souk.sources.schemas import SCHEMAS


class Store:
    """A mapping of table name to DataFrame.

    ``Store.at(spark, folder)`` reads ``<folder>/<name>.parquet`` on first use; ``Store.of(spark, ...)``
    wraps DataFrames built in memory. Reads are lazy, so only the columns and rows a query needs reach
    the scan.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, frames: dict | None = None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "Store":
        return cls(spark, folder=folder)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Store":
        return cls(spark, frames=frames)

    def path(self, name: str) -> str:
        if self.folder is None:
            raise KeyError(f"table {name} was not given and the store has no folder")
        return os.path.join(self.folder, f"{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "folder"):
            raise AttributeError(name)
        return self[name]

    def with_tables(self, **frames: DataFrame) -> "Store":
        """A store that sees ``frames`` in place of the tables of the same name."""
        merged = dict(self._frames)
        merged.update(frames)
        return Store(self.spark, folder=self.folder, frames=merged)

    def empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], SCHEMAS[name])


def as_store(spark: SparkSession, tables) -> Store:
    """Accept a dataset folder or a ready Store."""
    if isinstance(tables, Store):
        return tables
    return Store.at(spark, str(tables))
