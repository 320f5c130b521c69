"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from souk.session import build_session
from souk.sources.schemas import FORM_POSTS


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8)
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="souk-test-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def form_post(seq, actor, action, at=None, **fields):
    """A made-up form-log row for tests, with the given raw fields; other fields are NULL."""
    form = {f.name: None for f in FORM_POSTS["form"].dataType.fields}
    form.update(fields)
    return (seq, at or dt.datetime(2026, 4, 23, 9, 0) + dt.timedelta(minutes=seq), actor, action, form)


def form_log(spark, rows):
    return spark.createDataFrame(rows, FORM_POSTS)
