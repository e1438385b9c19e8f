"""Encoding events as keyed JSON messages, routed to the topic named by their type,
the way producers send them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachflow.settings import CREATE_USER, EVENT_TYPES, FIELDS_BY_TYPE, PHOTO_UPLOAD

_COMMON = ("created_time", "partition_date", "event")


def encode_messages(events: DataFrame) -> DataFrame:
    """(topic, key, value) per event of a known type.

    value is a JSON object of the type's non-NULL fields plus created_time,
    partition_date and event; key is the uploader for sign-ups and uploads and
    the target user otherwise.
    """
    df = events.where(F.col("event").isin(list(EVENT_TYPES)))
    all_fields = sorted({f for fs in FIELDS_BY_TYPE.values() for f in fs})
    members = []
    for field in all_fields:
        types = [t for t, fs in FIELDS_BY_TYPE.items() if field in fs]
        members.append(F.when(F.col("event").isin(types), F.col(field)).alias(field))
    members += [F.col(c) for c in _COMMON]
    value = F.to_json(F.struct(*members), {"ignoreNullFields": "true"})
    key = F.when(F.col("event").isin(CREATE_USER, PHOTO_UPLOAD), F.col("username")).otherwise(
        F.col("followed_username")
    )
    return df.select(
        *[c for c in ("msg_topic", "msg_partition", "msg_offset") if c in df.columns],
        F.col("event").alias("topic"),
        key.alias("key"),
        value.alias("value"),
    )


def write_messages(
    messages: DataFrame, fmt: str = "parquet", path: str | None = None, options: dict | None = None, keep=()
) -> None:
    """Send messages to a message sink. ``fmt='kafka'`` routes each row by its
    ``topic`` column to that topic, keyed by ``key``; file formats write one
    folder per topic, with the ``keep`` columns alongside."""
    opts = dict(options or {})
    if fmt == "kafka":
        messages.select("topic", "key", "value").write.format("kafka").options(**opts).save()
        return
    out = messages.select(*keep, "topic", "key", "value")
    out.write.mode("append").format(fmt).options(**opts).partitionBy("topic").save(path)
