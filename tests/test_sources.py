"""Snapshot loading, schema checks, de-duplication and the form-field parsing rule."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from souk.functions.parse import parse_integer, parse_loose_id, parse_money
from souk.sources import snapshot


def test_parse_rule(spark):
    # Raw strings as a browser might send them, including junk.
    raw = ["12", " 7 ", "-3", "", " ", "None", "null", "1.5", "abc", "+4", "\t9\n", "99999999999", None]
    df = spark.createDataFrame([(r,) for r in raw], "s string")
    got = [tuple(r) for r in df.select(parse_integer(F.col("s"), "int"), parse_loose_id(F.col("s")),
                                       parse_money(F.col("s"))).collect()]
    assert [g[0] for g in got] == [12, 7, -3, None, None, None, None, None, None, None, 9, None, None]
    assert [g[1] for g in got] == [12, 7, -3, None, None, None, None, None, None, None, 9, 99999999999, None]
    assert str(got[7][2]) == "1.50" and got[8][2] is None


def test_snapshot_counts_drop_exact_repeats(spark, data_root):
    counts = {r.table_name: (r.rows_read, r.rows_written, r.rows_dropped)
              for r in snapshot.load_snapshot(spark, f"{data_root}/odd").collect()}
    assert len(counts) == 11
    for table, (read, written, dropped) in counts.items():
        assert read - written == dropped >= 0
        assert written == spark.read.parquet(f"{data_root}/odd/{table}.parquet").distinct().count()


def test_curated_copy_is_repeatable(spark, data_root):
    out = tempfile.mkdtemp(prefix="souk-snap-")
    first = snapshot.load_snapshot(spark, f"{data_root}/sf0.001", os.path.join(out, "a"))
    second = snapshot.load_snapshot(spark, f"{data_root}/sf0.001", os.path.join(out, "b"))
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    for table in ("listings", "purchase_lines"):
        a = spark.read.parquet(os.path.join(out, "a", table))
        b = spark.read.parquet(os.path.join(out, "b", table))
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    with pytest.raises(FileExistsError):
        snapshot.load_snapshot(spark, f"{data_root}/sf0.001", os.path.join(out, "a"))


def test_schema_mismatch_fails(spark, data_root):
    folder = tempfile.mkdtemp(prefix="souk-bad-")
    spark.read.parquet(f"{data_root}/sf0.001/variants.parquet").withColumn("stock", F.col("stock").cast("string")) \
        .write.parquet(os.path.join(folder, "variants.parquet"))
    with pytest.raises(snapshot.SchemaMismatch):
        snapshot.scan_table(spark, "variants", os.path.join(folder, "variants.parquet"))
