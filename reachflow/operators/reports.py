"""Dashboard and feed outputs: rates, top-k lists, formatted and JSON exports,
feed pages, cards, comments and map markers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachflow.functions.text import joined_lines, percent_text, rate, to_double
from reachflow.settings import PAGE_SIZE

METRIC_COLUMNS = ["tag", "reach", "comment_frequency", "like_frequency"]
RATE_COLUMNS = ["comment_rate", "like_rate", "engagement_rate"]


def engagement_rates(reach: DataFrame) -> DataFrame:
    """Comments, likes and their sum as percentages of reach, rounded half up to 4
    places; NULL when reach is 0 or NULL; may exceed 100."""
    return reach.withColumns(
        {
            "comment_rate": rate("comment_frequency", "reach"),
            "like_rate": rate("like_frequency", "reach"),
            "engagement_rate": rate(F.col("comment_frequency") + F.col("like_frequency"), "reach"),
        }
    )


def top_k(df: DataFrame, order, k: int = PAGE_SIZE) -> DataFrame:
    """Global top ``k`` with rank 1..k: Spark keeps a k-row heap per task
    (TakeOrderedAndProject), so only k rows per task reach one place."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_brands(served: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    ranked = top_k(served.where(F.col("tag").isNotNull()), [F.desc("frequency"), F.asc("tag")], k)
    return ranked.select("rank", "tag", "frequency")


def top_influencers(served: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    ranked = top_k(served, [F.desc("frequency"), F.asc("username")], k)
    return ranked.select("rank", "username", "frequency")


def top_brand_metrics(rates: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    """Brands by rounded engagement rate (NULLs last), then tag."""
    ranked = top_k(rates, [F.desc_nulls_last("engagement_rate"), F.asc("tag")], k)
    return ranked.select("rank", *METRIC_COLUMNS, *RATE_COLUMNS)


def format_rates(metrics: DataFrame) -> DataFrame:
    """The three rates as text with two decimals and a percent sign."""
    return metrics.withColumns({c: percent_text(c) for c in RATE_COLUMNS})


def metrics_json(metrics: DataFrame) -> DataFrame:
    """One JSON object per brand with the dashboard's display keys."""
    obj = F.struct(
        F.col("tag").alias("Tag"),
        F.col("reach").alias("Reach"),
        F.col("comment_frequency").alias("Comment Frequency"),
        F.col("like_frequency").alias("Like Frequency"),
        F.col("comment_rate").alias("Comment Rate"),
        F.col("like_rate").alias("Like Rate"),
        F.col("engagement_rate").alias("Engagement Rate"),
    )
    return metrics.select("rank", F.to_json(obj, {"ignoreNullFields": "false"}).alias("json"))


def dense_positions(df: DataFrame, order_col: str, tiebreak: str, buckets: int = 64) -> DataFrame:
    """Number all rows 1..n by ``order_col`` descending, without sending them to a
    single task.

    Rows are grouped by (value, hash bucket); the per-group counts are small
    (one row per distinct value and bucket), so their running offsets are cheap.
    Each row's position is its group's offset plus its row number inside the
    group. Salting the value with a bucket keeps a value shared by a large share
    of the rows (say frequency 1) spread over many tasks.
    """
    salted = df.withColumn("_b", F.pmod(F.xxhash64(tiebreak), F.lit(buckets)))
    groups = salted.groupBy(order_col, "_b").agg(F.count(F.lit(1)).alias("_n"))
    # Offsets over the small group table; its size is bounded by
    # (distinct values x buckets), not by the number of rows.
    ordered = Window.orderBy(F.desc(order_col), "_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = groups.withColumn("_off", F.coalesce(F.sum("_n").over(ordered), F.lit(0))).drop("_n")
    inner = Window.partitionBy(order_col, "_b").orderBy(tiebreak)
    numbered = salted.withColumn("_i", F.row_number().over(inner))
    return (
        numbered.join(offsets, [order_col, "_b"], "inner")
        .withColumn("position", (F.col("_off") + F.col("_i")).cast("long"))
        .drop("_b", "_i", "_off")
    )


def timeline_page(timelines: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    """Newest ``k`` rows of every home feed: photo_id descending, then
    photo_username; stub rows count toward the limit."""
    w = Window.partitionBy("timeline_username").orderBy(F.desc("photo_id"), F.asc("photo_username"))
    ranked = timelines.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    rest = [c for c in timelines.columns if c != "timeline_username"]
    return ranked.select("timeline_username", "rank", *rest)


def feed_cards(page: DataFrame) -> DataFrame:
    """Page rows that have a photo link (filtered after the limit), with like count
    and comma-joined likers."""
    cards = page.where(F.col("photo_link").isNotNull() & (F.col("photo_link") != ""))
    return cards.select(
        "timeline_username",
        "rank",
        "photo_id",
        "photo_username",
        "g_tags",
        "photo_link",
        F.size(F.coalesce("g_likes", F.array())).cast("int").alias("like_count"),
        F.array_join(F.coalesce("g_likes", F.array().cast("array<string>")), ",").alias("liked_by"),
    )


def feed_comments(page: DataFrame) -> DataFrame:
    """One row per comment of the cards kept by ``feed_cards``, in set order."""
    cards = page.where(F.col("photo_link").isNotNull() & (F.col("photo_link") != ""))
    exploded = cards.select(
        "timeline_username", "rank", "photo_id", "photo_username", F.posexplode("g_comments").alias("pos", "c")
    )
    return exploded.select(
        "timeline_username",
        "rank",
        "photo_id",
        "photo_username",
        F.col("pos").cast("int").alias("pos"),
        F.col("c.commenter").alias("commenter"),
        F.col("c.text").alias("text"),
    )


def map_markers(uploads: DataFrame) -> DataFrame:
    """Numeric position and a three-line title (user, tag, link) per upload."""
    return uploads.select(
        "msg_topic",
        "msg_partition",
        "msg_offset",
        to_double("latitude").alias("latitude"),
        to_double("longitude").alias("longitude"),
        joined_lines("username", "tags", "photo_link").alias("title"),
    )
