"""Ingestion jobs: routing and extracting events, ticks and windows, parsing and
quarantining raw messages, the dated archive, publishing and producer-side
columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachflow.functions.text import derive_username
from reachflow.functions.time import utc_date_text, utc_text
from reachflow.operators import extract, reports
from reachflow.plans.sql import EVENTS_CTE, WIRE_CTE
from reachflow.settings import COMMENT, CREATE_USER, LIKE, MESSAGE_KEY, PHOTO_UPLOAD, PAYLOAD_FIELDS
from reachflow.sources import archive, messages, publish
from reachflow.sources.events import distinct_messages, read_events
from reachflow.sources.tables import new_run_dir, read_table

KEY = list(MESSAGE_KEY)


def route_events(spark: SparkSession, root: str) -> DataFrame:
    """Likes and comments selected by the payload's event field, any time."""
    raw = read_table(spark, root, "event_log").where(F.col("event").isin(LIKE, COMMENT))
    cols = ["event", "created_time", "follower_username", "followed_username", "photo_id", "text"]
    return distinct_messages(raw, cols)


ROUTE_EVENTS_SQL = """
SELECT DISTINCT msg_topic, msg_partition, msg_offset, event, created_time, follower_username, followed_username, photo_id, text
FROM event_log WHERE event IN ('like', 'comment')
"""


def new_users(spark: SparkSession, root: str) -> DataFrame:
    """Sign-ups: username, full name and created_time of each create-user message."""
    return extract.new_users(read_events(spark, root, [CREATE_USER], ["username", "full_name"]))


NEW_USERS_SQL = EVENTS_CTE + """
SELECT msg_topic, msg_partition, msg_offset, username, full_name, created_time FROM evs WHERE event = 'create-user'
"""


def photo_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Uploads as photos: owner, photo_id (the upload's created_time), tag, link and coordinates."""
    cols = ["username", "tags", "photo_link", "latitude", "longitude"]
    return extract.photo_uploads(read_events(spark, root, [PHOTO_UPLOAD], cols))


PHOTO_UPLOADS_SQL = EVENTS_CTE + """
SELECT msg_topic, msg_partition, msg_offset, username, created_time AS photo_id, tags, photo_link, latitude, longitude
FROM evs WHERE event = 'photo-upload'
"""


def reactions(spark: SparkSession, root: str) -> DataFrame:
    """Likes and comments keyed by photo owner and photo id, one row per message, repeats kept."""
    cols = ["followed_username", "photo_id", "follower_username", "text"]
    return extract.reactions(read_events(spark, root, [LIKE, COMMENT], cols))


REACTIONS_SQL = EVENTS_CTE + """
SELECT msg_topic, msg_partition, msg_offset, followed_username AS username, photo_id, follower_username AS reactor,
       event, CASE WHEN event = 'comment' THEN text END AS text
FROM evs WHERE event IN ('like', 'comment')
"""


def audience_seeds(spark: SparkSession, root: str) -> DataFrame:
    """Users whose followers reach looks up: uploaders ('owner') and reactors ('reactor')."""
    ev = read_events(spark, root, [PHOTO_UPLOAD, LIKE, COMMENT], ["username", "follower_username"])
    return extract.audience_seeds(ev)


AUDIENCE_SEEDS_SQL = EVENTS_CTE + """
SELECT DISTINCT username, 'owner' AS role FROM evs WHERE event = 'photo-upload' AND username IS NOT NULL
UNION
SELECT DISTINCT follower_username, 'reactor' FROM evs WHERE event IN ('like', 'comment') AND follower_username IS NOT NULL
"""


def distinct_likes(spark: SparkSession, root: str) -> DataFrame:
    """Likes with repeats of the same liker and photo within one 90 s tick collapsed."""
    ev = read_events(spark, root, [LIKE], ["follower_username", "followed_username", "photo_id"])
    return extract.distinct_likes(ev)


DISTINCT_LIKES_SQL = EVENTS_CTE + """
SELECT DISTINCT follower_username AS liker, followed_username AS username, photo_id,
       make_timestamp(floor(es / 90)::BIGINT * 90 * 1000000) AS tick_start
FROM evs WHERE event = 'like'
"""


def distinct_comments(spark: SparkSession, root: str) -> DataFrame:
    """Comments with identical repeats within one 90 s tick collapsed; other texts kept."""
    ev = read_events(spark, root, [COMMENT], ["follower_username", "followed_username", "photo_id", "text"])
    return extract.distinct_comments(ev)


DISTINCT_COMMENTS_SQL = EVENTS_CTE + """
SELECT DISTINCT follower_username AS commenter, followed_username AS username, photo_id, text,
       make_timestamp(floor(es / 90)::BIGINT * 90 * 1000000) AS tick_start
FROM evs WHERE event = 'comment'
"""


def assign_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Each event's 90 s tumbling tick (index and start) from its created_time."""
    return extract.assign_ticks(read_events(spark, root))


ASSIGN_TICKS_SQL = EVENTS_CTE + """
SELECT msg_topic, msg_partition, msg_offset, event, et AS event_time, floor(es / 90)::BIGINT AS tick,
       make_timestamp(floor(es / 90)::BIGINT * 90 * 1000000) AS tick_start
FROM evs
"""


def sliding_windows(spark: SparkSession, root: str) -> DataFrame:
    """Each event once per 360 s window (sliding every 90 s) that holds its time."""
    return extract.sliding_windows(read_events(spark, root), keep=KEY)


SLIDING_WINDOWS_SQL = EVENTS_CTE + """
SELECT msg_topic, msg_partition, msg_offset, window_start, window_end FROM win
"""


def stamp_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Each message's arrival instant as created_time / partition_date text."""
    msgs = distinct_messages(read_table(spark, root, "event_log"), ["arrival_time"])
    return msgs.select(*KEY, utc_text("arrival_time").alias("stamped_time"), utc_date_text("arrival_time").alias("stamped_date"))


STAMP_EVENT_TIME_SQL = """
SELECT DISTINCT msg_topic, msg_partition, msg_offset,
       strftime(timezone('UTC', arrival_time), '%Y-%m-%d %H:%M:%S') AS stamped_time,
       strftime(timezone('UTC', arrival_time), '%Y-%m-%d') AS stamped_date
FROM event_log
"""


def derive_usernames(spark: SparkSession, root: str) -> DataFrame:
    """Derive usernames from full names (ASCII letters, lower-cased, plus the stored
    three-character suffix) and check them against the stored names."""
    users = read_table(spark, root, "user_profiles").where(F.col("full_name").isNotNull())
    derived = derive_username("full_name", F.substring("username", -3, 3))
    return users.select("username", "full_name", derived.alias("derived")).withColumn(
        "matches", F.col("derived") == F.col("username")
    )


DERIVE_USERNAMES_SQL = """
SELECT username, full_name,
       lower(regexp_replace(full_name, '[^A-Za-z]', '', 'g')) || right(username, 3) AS derived,
       (lower(regexp_replace(full_name, '[^A-Za-z]', '', 'g')) || right(username, 3)) = username AS matches
FROM user_profiles WHERE full_name IS NOT NULL
"""


def map_markers(spark: SparkSession, root: str) -> DataFrame:
    """Map markers for every upload message, whatever its created_time."""
    raw = read_table(spark, root, "event_log").where(F.col("event") == PHOTO_UPLOAD)
    ups = distinct_messages(raw, ["username", "tags", "photo_link", "latitude", "longitude"])
    return reports.map_markers(ups)


MAP_MARKERS_SQL = """
SELECT DISTINCT msg_topic, msg_partition, msg_offset,
       CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN trim(latitude)::DOUBLE END AS latitude,
       CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN trim(longitude)::DOUBLE END AS longitude,
       coalesce(username, '') || chr(10) || coalesce(tags, '') || chr(10) || coalesce(photo_link, '') AS title
FROM event_log WHERE event = 'photo-upload'
"""


def parse_events(spark: SparkSession, root: str) -> DataFrame:
    """Usable events of the raw live messages, one per distinct message."""
    return messages.parse_events(read_table(spark, root, "wire_messages"))


PARSE_EVENTS_SQL = WIRE_CTE + """
SELECT msg_topic, msg_partition, msg_offset, msg_key, arrival_time, event, created_time, partition_date, username,
       full_name, tags, photo_link, latitude, longitude, follower_username, followed_username, photo_id, text, event_time
FROM wev
"""


def reject_messages(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine of raw messages that cannot become events, with reason."""
    return messages.reject_messages(read_table(spark, root, "wire_messages"))


REJECT_MESSAGES_SQL = WIRE_CTE + """
SELECT msg_topic, msg_partition, msg_offset, arrival_time, value, reason FROM wr WHERE reason IS NOT NULL
"""


def publish_events(spark: SparkSession, root: str) -> DataFrame:
    """Encode the log's events as keyed JSON messages routed by type, write them to
    a topic-partitioned message folder and return what was sent."""
    raw = read_table(spark, root, "event_log").where(F.col("event").isin(
        "create-user", "photo-upload", "follow", "unfollow", "like", "comment"))
    events = distinct_messages(raw, list(PAYLOAD_FIELDS))
    path = new_run_dir(spark, "published")
    publish.write_messages(publish.encode_messages(events), "parquet", path, keep=KEY)
    return spark.read.parquet(path).select(*KEY, "topic", "key", "value")


def archive_events(spark: SparkSession, root: str) -> DataFrame:
    """Archive the log by date, then read back 2024-05-10 to 2024-05-16."""
    path = new_run_dir(spark, "archive")
    cols = [c for c in PAYLOAD_FIELDS if c not in ("event", "created_time")] + ["msg_key", "arrival_time"]
    events = read_events(spark, root, None, cols)
    archive.write_archive(archive.to_archive_rows(events), path, mode="overwrite")
    return archive.read_archive(spark, path, "2024-05-10", "2024-05-16")


ARCHIVE_EVENTS_SQL = EVENTS_CTE + """
, filed AS (
  SELECT evs.* EXCLUDE (partition_date, es, et), et AS event_time,
         coalesce(CASE WHEN regexp_full_match(partition_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(partition_date AS DATE) END, et::DATE) AS day
  FROM evs
)
SELECT msg_topic, msg_partition, msg_offset, msg_key, arrival_time, event, created_time, day AS partition_date, username, full_name, tags,
       photo_link, latitude, longitude, follower_username, followed_username, photo_id, text, event_time
FROM filed WHERE day BETWEEN DATE '2024-05-10' AND DATE '2024-05-16'
"""
