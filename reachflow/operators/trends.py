"""Trending brands and influencers per sliding window, and latest-value snapshots.

Counts are plain ``groupBy(...).count()``: Spark aggregates partially on the
map side, so a popular brand or account costs one partial row per task before
the shuffle, however many events it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachflow.functions.time import sliding_window
from reachflow.settings import COMMENT, LIKE, PAGE_SIZE, PHOTO_UPLOAD, SLIDE_SECONDS, WINDOW_SECONDS

WINDOW = ["window_start", "window_end"]


def _windowed(df: DataFrame, length: int, slide: int, *cols) -> DataFrame:
    w = sliding_window("event_time", length, slide)
    return df.select(w.start.alias("window_start"), w.end.alias("window_end"), *cols)


def brand_frequency(events: DataFrame, length: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS) -> DataFrame:
    """Uploads per window and exact tag; a NULL tag is its own group."""
    uploads = events.where(F.col("event") == PHOTO_UPLOAD)
    return (
        _windowed(uploads, length, slide, F.col("tags").alias("tag"))
        .groupBy(*WINDOW, "tag")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


def influencer_activity(events: DataFrame, length: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS) -> DataFrame:
    """Per window: uploads made (source 'uploads') and likes plus comments received
    (source 'reactions'), as separate rows even when equal."""
    df = events.where(F.col("event").isin(PHOTO_UPLOAD, LIKE, COMMENT))
    is_upload = F.col("event") == PHOTO_UPLOAD
    user = F.when(is_upload, F.col("username")).otherwise(F.col("followed_username"))
    source = F.when(is_upload, F.lit("uploads")).otherwise(F.lit("reactions"))
    return (
        _windowed(df, length, slide, user.alias("username"), source.alias("source"))
        .groupBy(*WINDOW, "username", "source")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def influencer_frequency(events: DataFrame, length: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS) -> DataFrame:
    """Uploads a user made plus likes and comments they received, per window.
    The reacted photo need not exist; a NULL name is its own group."""
    df = events.where(F.col("event").isin(PHOTO_UPLOAD, LIKE, COMMENT))
    user = F.when(F.col("event") == PHOTO_UPLOAD, F.col("username")).otherwise(F.col("followed_username"))
    return (
        _windowed(df, length, slide, user.alias("username"))
        .groupBy(*WINDOW, "username")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


def latest_metrics(history: DataFrame, keys, values, expire: bool = False) -> DataFrame:
    """Each key's values from the last window in which it has a row.

    Keys that go quiet keep their last values (nothing expires) unless
    ``expire`` is set, in which case only the newest window's rows are kept.
    One aggregation with ``max_by`` on window_end; a NULL key is a key too.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    values = [values] if isinstance(values, str) else list(values)
    if expire:
        newest = history.agg(F.max("window_end").alias("_newest"))
        return history.join(newest, history["window_end"] == newest["_newest"], "left_semi").select(
            *keys, *values, "window_end"
        )
    packed = F.struct(*[F.col(v) for v in values])
    latest = history.groupBy(*keys).agg(
        F.max_by(packed, "window_end").alias("_v"), F.max("window_end").alias("window_end")
    )
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values], "window_end")


def top_per_window(df: DataFrame, order, k: int = PAGE_SIZE) -> DataFrame:
    """The first ``k`` rows of each window in ``order``, ranked 1..k. Spark plans a
    per-task top-k (WindowGroupLimit) before the shuffle, so a crowded window
    ships at most k rows per task."""
    w = Window.partitionBy(*WINDOW).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_brands_by_window(freq: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    ranked = top_per_window(freq.where(F.col("tag").isNotNull()), [F.desc("frequency"), F.asc("tag")], k)
    return ranked.select(*WINDOW, F.col("rank").cast("int").alias("rank"), "tag", "frequency")
