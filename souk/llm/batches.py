"""Pandas batches with exact ids."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_batches(rows: DataFrame, run: Callable, schema: str, key: str = "doc_id") -> DataFrame:
    """``mapInPandas`` for rows with a bigint ``key``, which ``run`` gets and returns as text.

    Pandas turns integers beside a null into floating-point numbers, which cannot hold ids above 2**53.
    """
    columns = [F.col(key).cast("string").alias(key) if name == key else name for name in rows.columns]
    return rows.select(*columns).mapInPandas(run, schema.replace(f"{key} bigint", f"{key} string")).withColumn(key, F.col(key).cast("bigint"))
