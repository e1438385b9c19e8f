"""Window metrics as native streaming aggregates.

``start_window_counts`` keeps brand or influencer counts per sliding window in
Spark's state store and, in update mode, hands each micro-batch's changed
counts to ``foreachBatch``, which replaces those keys in a hash-bucketed
table. Counts are absolute, so a retried batch rewrites the same values.
Without a watermark a late message still counts in the windows of its
created_time however late it is; the price is that window state is kept for
the life of the query. ``start_watermarked_brand_counts`` is the bounded
variant: it drops messages behind a ten-minute event-time watermark and
appends each window once it closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reachflow.operators import trends
from reachflow.operators.state import replace_rows
from reachflow.settings import PHOTO_UPLOAD, SLIDE_SECONDS, WINDOW_SECONDS
from reachflow.sources.stores import merge_touched_buckets, read_bucketed, write_bucketed
from reachflow.streaming.ingest import _trigger

BRANDS = "brands"
INFLUENCERS = "influencers"


def window_counts(events: DataFrame, metric: str, length: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS) -> DataFrame:
    if metric == BRANDS:
        return trends.brand_frequency(events, length, slide)
    if metric == INFLUENCERS:
        return trends.influencer_frequency(events, length, slide)
    raise ValueError(f"unknown metric {metric!r}")


def metric_key(metric: str) -> list[str]:
    return ["window_start", "tag"] if metric == BRANDS else ["window_start", "username"]


def count_schema(metric: str) -> T.StructType:
    name = "tag" if metric == BRANDS else "username"
    return T.StructType(
        [
            T.StructField("window_start", T.TimestampType()),
            T.StructField("window_end", T.TimestampType()),
            T.StructField(name, T.StringType()),
            T.StructField("frequency", T.LongType()),
        ]
    )


def init_counts(spark: SparkSession, path: str, metric: str, buckets: int = 32) -> None:
    """Create the empty bucketed count table of a metric, once, before the first
    start of its query (not on restarts)."""
    write_bucketed(spark.createDataFrame([], count_schema(metric)), path, metric_key(metric), buckets)


def start_window_counts(
    spark: SparkSession,
    events: DataFrame,
    metric: str,
    table_path: str,
    checkpoint: str,
    buckets: int = 32,
    available_now: bool = False,
    interval: str | None = "90 seconds",
) -> StreamingQuery:
    """Continuously maintain per-window counts of ``metric`` in a bucketed table
    (created beforehand with ``init_counts``)."""
    keys = metric_key(metric)
    counts = window_counts(events, metric)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        merge_touched_buckets(
            spark, table_path, batch, keys, keys, buckets,
            lambda old, new: replace_rows(old, new, keys),
            count_schema(metric),
        )
        batch.unpersist()

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(apply)
    return _trigger(writer, available_now, interval).start()


def start_watermarked_brand_counts(
    events: DataFrame,
    output_path: str,
    checkpoint: str,
    lateness: str = "10 minutes",
    available_now: bool = False,
    interval: str | None = "90 seconds",
) -> StreamingQuery:
    """Brand counts per window that drop messages behind an event-time watermark;
    each window is appended to Parquet once the watermark passes its end.
    ``events`` are parsed, not yet de-duplicated, events (``event_stream`` with
    ``dedupe=False``): copies are dropped under the same watermark."""
    uploads = (
        events.where(F.col("event") == PHOTO_UPLOAD)
        .withWatermark("event_time", lateness)
        .dropDuplicates(["msg_topic", "msg_partition", "msg_offset", "event_time"])
    )
    w = F.window("event_time", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds")
    counts = uploads.groupBy(w.alias("w"), F.col("tags").alias("tag")).agg(F.count(F.lit(1)).alias("frequency"))
    out = counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tag", "frequency"
    )
    writer = (
        out.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


def read_counts(spark: SparkSession, table_path: str, metric: str) -> DataFrame:
    return read_bucketed(spark, table_path, count_schema(metric)).select(*count_schema(metric).names)
