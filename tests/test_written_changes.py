"""What change jobs write, and which form fields they read."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from souk.operators import quality
from souk.sources.schemas import STATE_SCHEMAS


def test_violations_behind_the_scorecard_are_written(spark, sf0001, tmp_path):
    summary = quality.quality_summary(spark, sf0001, folder=str(tmp_path / "rows"))
    assert summary.agg(F.sum("violations")).first()[0] == spark.read.parquet(str(tmp_path / "rows")).count() > 0
