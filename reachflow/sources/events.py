"""Clean events from the archived event log.

The log holds one row per delivered message; a redelivered message appears as
identical copies sharing (msg_topic, msg_partition, msg_offset). Every job
works on distinct messages whose created_time is valid. Because copies are
identical, de-duplicating the selected columns with ``distinct()`` equals
de-duplicating by message key, and it plans as a hash aggregation with a
map-side partial step (no sort). Filters on event type run before it and
reach the Parquet scan, shrinking the de-duplication shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachflow.functions.time import parse_event_time
from reachflow.settings import MESSAGE_KEY
from reachflow.sources.tables import read_table


def clean_events(
    raw: DataFrame,
    kinds: Iterable[str] | None = None,
    columns: Iterable[str] = (),
    require_time: bool = True,
) -> DataFrame:
    """Distinct messages of ``raw`` with ``event_time`` added.

    kinds: keep only these exact ``event`` values (None keeps all).
    columns: payload or message columns to carry besides the message key,
        ``event``, ``created_time`` and ``event_time``.
    require_time: drop messages whose created_time is not a valid
        ``yyyy-MM-dd HH:mm:ss`` time.
    """
    df = raw
    if kinds is not None:
        df = df.where(F.col("event").isin(list(kinds)))
    keep = list(MESSAGE_KEY) + ["event", "created_time"]
    keep += [c for c in columns if c not in keep]
    df = df.select(*keep).withColumn("event_time", parse_event_time("created_time"))
    if require_time:
        df = df.where(F.col("event_time").isNotNull())
    return df.distinct()


def read_events(
    spark: SparkSession,
    root: str,
    kinds: Iterable[str] | None = None,
    columns: Iterable[str] = (),
    require_time: bool = True,
) -> DataFrame:
    """Clean events of the ``event_log`` table under ``root``."""
    return clean_events(read_table(spark, root, "event_log"), kinds, columns, require_time)


def distinct_messages(raw: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per message, any event or time, with the chosen columns."""
    df = raw if columns is None else raw.select(*dict.fromkeys(list(MESSAGE_KEY) + list(columns)))
    return df.distinct()
