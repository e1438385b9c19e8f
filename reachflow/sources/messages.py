"""Parsing raw JSON messages into the fixed sparse event layout.

Raw messages carry broker coordinates and a JSON text ``value``. Parsing uses
one fixed schema (every payload field as text) instead of per-batch inference,
so empty or sparse batches keep the same columns. A JSON number is kept as its
text. Messages that cannot become events go to a quarantine output with a
reason, so every distinct message lands in exactly one of the two outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachflow.functions.time import parse_event_time
from reachflow.settings import MESSAGE_COLUMNS, MESSAGE_KEY, PAYLOAD_FIELDS, PAYLOAD_SCHEMA

_CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = T.StructType(PAYLOAD_SCHEMA.fields + [T.StructField(_CORRUPT, T.StringType())])
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER_FIELD = r'("(?:%s)"\s*:\s*)(-?[0-9][0-9.eE+-]*)(?=\s*[,}])' % "|".join(PAYLOAD_FIELDS)

EVENT_COLUMNS = list(MESSAGE_COLUMNS) + list(PAYLOAD_FIELDS) + ["event_time"]
REJECT_COLUMNS = ["msg_topic", "msg_partition", "msg_offset", "arrival_time", "value", "reason"]


def classify_messages(raw: DataFrame) -> DataFrame:
    """Raw messages plus the parsed payload fields, ``event_time`` and ``reason``
    (NULL for usable events; 'not_json', 'no_event' or 'bad_time' otherwise)."""
    body = F.btrim("value", F.lit(" \t\r\n"))
    # a number becomes text before parsing, which would write it anew (46.2650 as 46.265)
    as_text = F.regexp_replace(body, _NUMBER_FIELD, '$1"$2"')
    parsed = F.from_json(as_text, _PARSE_SCHEMA, {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE", **_STRICT})
    # in brackets, a second value or anything else after the object breaks the array
    alone = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", _STRICT)
    df = raw.select(*MESSAGE_COLUMNS, "value", parsed.alias("_j"), F.size(alone).alias("_n"))
    is_object = F.coalesce(
        body.startswith("{")
        & body.endswith("}")
        & (F.col("_n") == 1)
        & F.col("_j").isNotNull()
        & F.col(f"_j.{_CORRUPT}").isNull(),
        F.lit(False),
    )
    fields = [F.when(is_object, F.col(f"_j.{f}")).alias(f) for f in PAYLOAD_FIELDS]
    df = df.select(*MESSAGE_COLUMNS, "value", is_object.alias("_is_object"), *fields)
    df = df.withColumn("event_time", parse_event_time("created_time"))
    reason = (
        F.when(~F.col("_is_object"), F.lit("not_json"))
        .when(F.col("event").isNull(), F.lit("no_event"))
        .when(F.col("event_time").isNull(), F.lit("bad_time"))
    )
    df = df.withColumn("reason", reason)
    # The archive date: the producer's partition_date when sent, else the day of
    # created_time.
    return df.withColumn(
        "partition_date", F.coalesce(F.col("partition_date"), F.substring("created_time", 1, 10))
    ).drop("_is_object")


def parse_events(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Usable events of raw messages, one row per distinct message."""
    src = raw.dropDuplicates(list(MESSAGE_KEY)) if dedupe else raw
    return classify_messages(src).where(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def reject_messages(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """The quarantine: distinct messages that cannot become events, with reason."""
    src = raw.dropDuplicates(list(MESSAGE_KEY)) if dedupe else raw
    return classify_messages(src).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
