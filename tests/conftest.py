"""Shared fixtures: one local Spark session and helpers that build event rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from reachflow.settings import EVENT_SCHEMA

BASE = dt.datetime(2024, 1, 1, 0, 0, 0)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("reachflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def at(seconds: int) -> str:
    """created_time text ``seconds`` after 2024-01-01 00:00:00 UTC."""
    return (BASE + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


class Log:
    """Builds event_log rows; offsets count up in one partition per topic."""

    def __init__(self):
        self.rows = []

    def add(self, t: int, event: str, created_time: str | None = None, topic: str | None = None, **fields):
        row = {f.name: None for f in EVENT_SCHEMA.fields}
        row.update(
            msg_topic=topic or event,
            msg_partition=0,
            msg_offset=len(self.rows),
            msg_key=fields.get("followed_username") or fields.get("username"),
            arrival_time=BASE + dt.timedelta(seconds=t, milliseconds=500),
            event=event,
            created_time=at(t) if created_time is None else created_time,
        )
        row.update(fields)
        self.rows.append(row)
        return self

    def frame(self, spark):
        return spark.createDataFrame([tuple(r[f.name] for f in EVENT_SCHEMA.fields) for r in self.rows], EVENT_SCHEMA)
