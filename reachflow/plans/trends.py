"""Trending brands and influencers: window counts, latest values, the served
tables and the dashboard lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachflow.operators import reports
from reachflow.operators import trends as TR
from reachflow.operators.state import replace_rows
from reachflow.settings import COMMENT, LIKE, PHOTO_UPLOAD, SLIDE_SECONDS
from reachflow.plans.sql import EVENTS_CTE
from reachflow.sources.events import read_events
from reachflow.sources.stores import write_version
from reachflow.sources.tables import new_run_dir, read_table


def _upload_events(spark, root):
    return read_events(spark, root, [PHOTO_UPLOAD], ["tags"])


def _activity_events(spark, root):
    return read_events(spark, root, [PHOTO_UPLOAD, LIKE, COMMENT], ["username", "followed_username"])


def brand_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Trending brands: uploads per tag in each 360 s window sliding every 90 s."""
    return TR.brand_frequency(_upload_events(spark, root))


BRAND_FREQUENCY_SQL = EVENTS_CTE + """
SELECT window_start, window_end, tags AS tag, count(*)::BIGINT AS frequency
FROM win WHERE event = 'photo-upload' GROUP BY ALL
"""


def influencer_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Trending influencers: uploads made plus likes and comments received."""
    return TR.influencer_frequency(_activity_events(spark, root))


INFLUENCER_FREQUENCY_SQL = EVENTS_CTE + """
SELECT window_start, window_end,
       CASE WHEN event = 'photo-upload' THEN username ELSE followed_username END AS username,
       count(*)::BIGINT AS frequency
FROM win WHERE event IN ('photo-upload', 'like', 'comment') GROUP BY ALL
"""


def influencer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per window: uploads made and reactions received as separate rows."""
    return TR.influencer_activity(_activity_events(spark, root))


INFLUENCER_ACTIVITY_SQL = EVENTS_CTE + """
SELECT window_start, window_end,
       CASE WHEN event = 'photo-upload' THEN username ELSE followed_username END AS username,
       CASE WHEN event = 'photo-upload' THEN 'uploads' ELSE 'reactions' END AS source,
       count(*)::BIGINT AS n
FROM win WHERE event IN ('photo-upload', 'like', 'comment') GROUP BY ALL
"""


def latest_brand_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Each tag's upload count from the last window in which it appeared."""
    return TR.latest_metrics(brand_frequency(spark, root), "tag", "frequency")


LATEST_BRAND_FREQUENCY_SQL = EVENTS_CTE + """
, bf AS (SELECT window_start, window_end, tags AS tag, count(*)::BIGINT AS frequency
         FROM win WHERE event = 'photo-upload' GROUP BY ALL)
SELECT tag, arg_max(frequency, window_end) AS frequency, max(window_end) AS window_end FROM bf GROUP BY tag
"""


def latest_influencer_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Each user's frequency from the last window in which they appeared."""
    return TR.latest_metrics(influencer_frequency(spark, root), "username", "frequency")


LATEST_INFLUENCER_FREQUENCY_SQL = EVENTS_CTE + """
, inf AS (SELECT window_start, window_end,
                 CASE WHEN event = 'photo-upload' THEN username ELSE followed_username END AS username,
                 count(*)::BIGINT AS frequency
          FROM win WHERE event IN ('photo-upload', 'like', 'comment') GROUP BY ALL)
SELECT username, arg_max(frequency, window_end) AS frequency, max(window_end) AS window_end FROM inf GROUP BY username
"""


def newest_window_brands(spark: SparkSession, root: str) -> DataFrame:
    """Brand counts of the newest window only (the expiring snapshot).

    The newest window with an upload starts at the slide holding the latest
    upload, so only uploads from that instant on are windowed and counted; the
    latest upload time is one number read first."""
    uploads = _upload_events(spark, root)
    newest = uploads.agg(F.max(F.unix_seconds("event_time"))).first()[0]
    if newest is None:
        return TR.latest_metrics(TR.brand_frequency(uploads), "tag", "frequency", expire=True)
    start = (int(newest) // SLIDE_SECONDS) * SLIDE_SECONDS
    recent = uploads.where(F.unix_seconds("event_time") >= F.lit(start))
    counts = TR.brand_frequency(recent).where(F.unix_seconds("window_start") == F.lit(start))
    return counts.select("tag", "frequency", "window_end")


NEWEST_WINDOW_BRANDS_SQL = EVENTS_CTE + """
, bf AS (SELECT window_start, window_end, tags AS tag, count(*)::BIGINT AS frequency
         FROM win WHERE event = 'photo-upload' GROUP BY ALL)
SELECT tag, frequency, window_end FROM bf WHERE window_end = (SELECT max(window_end) FROM bf)
"""


def top_brands_by_window(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most uploaded brands of every window, ranked."""
    return TR.top_brands_by_window(brand_frequency(spark, root))


TOP_BRANDS_BY_WINDOW_SQL = EVENTS_CTE + """
, bf AS (SELECT window_start, window_end, tags AS tag, count(*)::BIGINT AS frequency
         FROM win WHERE event = 'photo-upload' AND tags IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY frequency DESC, tag) AS rank FROM bf)
SELECT window_start, window_end, rank::INTEGER AS rank, tag, frequency FROM ranked WHERE rank <= 20
"""


def sorted_influencers(spark: SparkSession, root: str) -> DataFrame:
    """All influencers by latest frequency, highest first, numbered 1..n."""
    latest = latest_influencer_frequency(spark, root).select("username", "frequency")
    return reports.dense_positions(latest, "frequency", "username").select("username", "frequency", "position")


def merged_served_brands(spark: SparkSession, root: str) -> DataFrame:
    """The served brand table with the latest counts replacing rows by tag."""
    snapshot = latest_brand_frequency(spark, root).where(F.col("tag").isNotNull()).select("tag", "frequency")
    served = read_table(spark, root, "served_brands").select("tag", "frequency")
    return replace_rows(served, snapshot, ["tag"])


def merge_served_brands(spark: SparkSession, root: str) -> DataFrame:
    """Publish the latest brand counts into a new version of the served table."""
    path = new_run_dir(spark, "served_brands")
    write_version(merged_served_brands(spark, root), path, 1)
    return spark.read.parquet(f"{path}/v={1:012d}")


MERGE_SERVED_BRANDS_SQL = LATEST_BRAND_FREQUENCY_SQL.replace(
    "SELECT tag, arg_max(frequency, window_end) AS frequency, max(window_end) AS window_end FROM bf GROUP BY tag",
    """, snap AS (SELECT tag, arg_max(frequency, window_end) AS frequency FROM bf WHERE tag IS NOT NULL GROUP BY tag)
SELECT tag, frequency FROM snap
UNION ALL
SELECT tag, frequency FROM served_brands WHERE tag NOT IN (SELECT tag FROM snap)""",
)


def merged_served_influencers(spark: SparkSession, root: str) -> DataFrame:
    """The served influencer table with the latest counts replacing rows by username."""
    snapshot = (
        latest_influencer_frequency(spark, root).where(F.col("username").isNotNull()).select("username", "frequency")
    )
    served = read_table(spark, root, "served_influencers").select("username", "frequency")
    return replace_rows(served, snapshot, ["username"])


def merge_served_influencers(spark: SparkSession, root: str) -> DataFrame:
    """Publish the latest influencer counts into a new version of the served table."""
    path = new_run_dir(spark, "served_influencers")
    write_version(merged_served_influencers(spark, root), path, 1)
    return spark.read.parquet(f"{path}/v={1:012d}")


MERGE_SERVED_INFLUENCERS_SQL = LATEST_INFLUENCER_FREQUENCY_SQL.replace(
    "SELECT username, arg_max(frequency, window_end) AS frequency, max(window_end) AS window_end FROM inf GROUP BY username",
    """, snap AS (SELECT username, arg_max(frequency, window_end) AS frequency FROM inf WHERE username IS NOT NULL GROUP BY username)
SELECT username, frequency FROM snap
UNION ALL
SELECT username, frequency FROM served_influencers WHERE username NOT IN (SELECT username FROM snap)""",
)


def top_brands(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard list: the 20 most uploaded brands of the published table."""
    return reports.top_brands(merge_served_brands(spark, root))


TOP_BRANDS_SQL = MERGE_SERVED_BRANDS_SQL.replace(
    "SELECT tag, frequency FROM snap\nUNION ALL", ", served AS (SELECT tag, frequency FROM snap\nUNION ALL"
).rstrip() + """
)
SELECT row_number() OVER (ORDER BY frequency DESC, tag)::INTEGER AS rank, tag, frequency
FROM served WHERE tag IS NOT NULL ORDER BY frequency DESC, tag LIMIT 20
"""


def top_influencers(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard list: the 20 users with the highest published frequency."""
    return reports.top_influencers(merge_served_influencers(spark, root))


TOP_INFLUENCERS_SQL = MERGE_SERVED_INFLUENCERS_SQL.replace(
    "SELECT username, frequency FROM snap\nUNION ALL", ", served AS (SELECT username, frequency FROM snap\nUNION ALL"
).rstrip() + """
)
SELECT row_number() OVER (ORDER BY frequency DESC, username)::INTEGER AS rank, username, frequency
FROM served ORDER BY frequency DESC, username LIMIT 20
"""
