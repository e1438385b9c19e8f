"""Data-quality reports over the message log, for sizing the streaming jobs:
how late messages arrive (watermarks, retention of the state job) and which
accounts draw the largest share of messages (skew of keyed shuffles)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachflow.functions.time import parse_event_time, utc_date_text
from reachflow.operators.reports import top_k
from reachflow.settings import TICK_SECONDS
from reachflow.sources.events import distinct_messages
from reachflow.sources.tables import read_table

# Lateness classes, by arrival_time - created_time in seconds.
LATENESS_BUCKETS = (
    ("within_tick", TICK_SECONDS),
    ("within_hour", 3600),
    ("within_day", 86400),
)


def lateness_class(delay_seconds) -> F.Column:
    """Name of the lateness class of a delay in seconds (NULL: bad time)."""
    expr = F.when(delay_seconds.isNull(), F.lit("bad_time"))
    for name, limit in LATENESS_BUCKETS:
        expr = expr.when(delay_seconds < F.lit(limit), F.lit(name))
    return expr.otherwise(F.lit("later"))


def message_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day (UTC), event value and lateness class: how many distinct
    messages arrived that late after their created_time. A message whose
    created_time is not a valid time is in class 'bad_time'; one stamped after
    its arrival counts as 'within_tick'."""
    msgs = distinct_messages(read_table(spark, root, "event_log"), ["arrival_time", "event", "created_time"])
    delay = F.unix_seconds("arrival_time") - F.unix_seconds(parse_event_time("created_time"))
    return (
        msgs.select(
            utc_date_text("arrival_time").alias("arrival_day"),
            "event",
            lateness_class(delay).alias("lateness"),
        )
        .groupBy("arrival_day", "event", "lateness")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


MESSAGE_LATENESS_SQL = """
WITH m AS (SELECT DISTINCT msg_topic, msg_partition, msg_offset, arrival_time, event, created_time FROM event_log),
d AS (
  SELECT strftime(timezone('UTC', arrival_time), '%Y-%m-%d') AS arrival_day, event,
         epoch(arrival_time)::BIGINT - epoch(CASE WHEN regexp_full_match(created_time,
             '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(created_time, '%Y-%m-%d %H:%M:%S') END)::BIGINT AS delay
  FROM m
)
SELECT arrival_day, event,
       CASE WHEN delay IS NULL THEN 'bad_time' WHEN delay < 90 THEN 'within_tick' WHEN delay < 3600 THEN 'within_hour'
            WHEN delay < 86400 THEN 'within_day' ELSE 'later' END AS lateness,
       count(*)::BIGINT AS messages
FROM d GROUP BY ALL
"""


def hot_accounts(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` message keys (the account a message is about) with most distinct
    messages, with their share of all messages: the keys that concentrate rows
    in keyed shuffles. Ties are ordered by key."""
    msgs = distinct_messages(read_table(spark, root, "event_log"), ["msg_key"])
    per_key = msgs.groupBy("msg_key").agg(F.count(F.lit(1)).alias("messages"))
    # The total is one number, summed from the per-key counts.
    total = per_key.agg(F.sum("messages")).first()[0] or 0
    ranked = top_k(per_key, [F.desc("messages"), F.asc_nulls_first("msg_key")], k)
    share = F.round(F.try_divide(F.col("messages").cast("double"), F.lit(float(total))), 6)
    return ranked.select("rank", "msg_key", "messages", share.alias("share"))


HOT_ACCOUNTS_SQL = """
WITH m AS (SELECT DISTINCT msg_topic, msg_partition, msg_offset, msg_key FROM event_log),
c AS (SELECT msg_key, count(*)::BIGINT AS messages FROM m GROUP BY msg_key),
r AS (SELECT row_number() OVER (ORDER BY messages DESC, msg_key NULLS FIRST)::INTEGER AS rank, * FROM c)
SELECT rank, msg_key, messages, round(messages / (SELECT count(*) FROM m), 6) AS share FROM r WHERE rank <= 20
"""

