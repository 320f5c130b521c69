"""Loading the snapshot: typed scans, schema checks, exact de-duplication and curated copies."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.session import exists, fresh_folder
from souk.sources.schemas import SCHEMAS, STATE_SCHEMAS


class SchemaMismatch(ValueError):
    """A file's column names or types differ from the declared schema."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    """Names and types, ignoring nullability (Parquet writers differ on it)."""
    def plain(dtype: T.DataType) -> str:
        if isinstance(dtype, T.StructType):
            return "struct<" + ",".join(f"{f.name}:{plain(f.dataType)}" for f in dtype.fields) + ">"
        if isinstance(dtype, T.ArrayType):
            return f"array<{plain(dtype.elementType)}>"
        return dtype.simpleString()
    return [(f.name, plain(f.dataType)) for f in schema.fields]


def scan_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema, failing when the file's schema differs."""
    declared = SCHEMAS[name]
    found = spark.read.format(fmt).load(path).schema
    if _shape(found) != _shape(declared):
        raise SchemaMismatch(f"{name} at {path}: expected {_shape(declared)}, found {_shape(found)}")
    return spark.read.format(fmt).schema(declared).load(path)


def _scans(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: scan_table(spark, name, os.path.join(folder, f"{name}.parquet")) for name in STATE_SCHEMAS}


def load_snapshot(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Write a curated copy of every state table and count rows read, kept and dropped as exact repeats.

    Each table is read with its declared schema (a mismatch fails the job). Rows equal in every column,
    NULLs and list elements included, are kept once; nothing else about a row changes. Copies go to
    ``out_folder/<name>``, which must be new, or to a new folder under the shared checkpoint folder. Rows are
    sorted within files, so a rerun on the same input writes the same tables.
    """
    out_folder = out_folder or fresh_folder(spark, "snapshot")
    if exists(spark, out_folder):
        raise FileExistsError(f"{out_folder} exists; curated copies go to a fresh folder")
    counts = []
    for name, df in _scans(spark, folder).items():
        target = os.path.join(out_folder, name)
        sortable = [c for c, t in _shape(df.schema) if not t.startswith("array")]
        df.distinct().sortWithinPartitions(*sortable).write.parquet(target)
        read = df.agg(F.count(F.lit(1)).alias("rows_read"))
        written = spark.read.parquet(target).agg(F.count(F.lit(1)).alias("rows_written"))
        counts.append(read.withColumn("table_name", F.lit(name)).join(written.withColumn("table_name", F.lit(name)),
                                                                      "table_name"))
    return reduce(DataFrame.unionByName, counts).withColumn("rows_dropped", F.col("rows_read") - F.col("rows_written"))
