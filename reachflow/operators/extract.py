"""Per-event projections: routing by type, sign-ups, edges, uploads, reactions,
ticks and windows. Inputs are clean events (see ``sources.events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reachflow.functions.time import sliding_window, tick_of, tick_start
from reachflow.settings import (
    COMMENT,
    CREATE_USER,
    FOLLOW,
    LIKE,
    MESSAGE_KEY,
    PHOTO_UPLOAD,
    SLIDE_SECONDS,
    TICK_SECONDS,
    UNFOLLOW,
    WINDOW_SECONDS,
)

KEY = list(MESSAGE_KEY)


def route_events(events: DataFrame, *types: str) -> DataFrame:
    """Events whose payload ``event`` is exactly one of ``types``; the topic plays
    no part and unknown types are dropped."""
    return events.where(F.col("event").isin(list(types)))


def new_users(events: DataFrame) -> DataFrame:
    return route_events(events, CREATE_USER).select(*KEY, "username", "full_name", "created_time")


def self_follow_edges(events: DataFrame) -> DataFrame:
    """Each signed-up user follows themselves, so their posts reach their own feed."""
    users = route_events(events, CREATE_USER).where(F.col("username").isNotNull())
    return users.select(
        F.col("username").alias("followed_username"), F.col("username").alias("follower_username")
    ).distinct()


def follow_changes(events: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Edge additions (is_follow) and removals with the start of their tick."""
    df = route_events(events, FOLLOW, UNFOLLOW).where(
        F.col("follower_username").isNotNull() & F.col("followed_username").isNotNull()
    )
    return df.select(
        *KEY,
        "follower_username",
        "followed_username",
        (F.col("event") == FOLLOW).alias("is_follow"),
        tick_start(tick_of("event_time", tick_seconds), tick_seconds).alias("tick_start"),
    )


def photo_uploads(events: DataFrame) -> DataFrame:
    """Uploads as photos; a photo is identified by (username, photo_id), where
    photo_id is the upload's created_time. The tag is one value, never split."""
    return route_events(events, PHOTO_UPLOAD).select(
        *KEY,
        "username",
        F.col("created_time").alias("photo_id"),
        "tags",
        "photo_link",
        "latitude",
        "longitude",
    )


def reactions(events: DataFrame) -> DataFrame:
    """Likes and comments keyed by photo owner and photo id, repeats kept."""
    return route_events(events, LIKE, COMMENT).select(
        *KEY,
        F.col("followed_username").alias("username"),
        "photo_id",
        F.col("follower_username").alias("reactor"),
        "event",
        F.when(F.col("event") == COMMENT, F.col("text")).alias("text"),
    )


def audience_seeds(events: DataFrame) -> DataFrame:
    """Users whose followers are looked up for reach: uploaders ('owner') and
    reactors ('reactor')."""
    df = route_events(events, PHOTO_UPLOAD, LIKE, COMMENT)
    user = F.when(F.col("event") == PHOTO_UPLOAD, F.col("username")).otherwise(F.col("follower_username"))
    role = F.when(F.col("event") == PHOTO_UPLOAD, F.lit("owner")).otherwise(F.lit("reactor"))
    return df.select(user.alias("username"), role.alias("role")).where(F.col("username").isNotNull()).distinct()


def distinct_likes(events: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Repeated likes of one photo by one user within a tick collapse to one row."""
    return (
        route_events(events, LIKE)
        .select(
            F.col("follower_username").alias("liker"),
            F.col("followed_username").alias("username"),
            "photo_id",
            tick_start(tick_of("event_time", tick_seconds), tick_seconds).alias("tick_start"),
        )
        .distinct()
    )


def distinct_comments(events: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Repeated identical comments within a tick collapse; different text is kept."""
    return (
        route_events(events, COMMENT)
        .select(
            F.col("follower_username").alias("commenter"),
            F.col("followed_username").alias("username"),
            "photo_id",
            "text",
            tick_start(tick_of("event_time", tick_seconds), tick_seconds).alias("tick_start"),
        )
        .distinct()
    )


def assign_ticks(events: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    tick = tick_of("event_time", tick_seconds)
    return events.select(
        *KEY, "event", "event_time", tick.alias("tick"), tick_start(tick, tick_seconds).alias("tick_start")
    )


def sliding_windows(
    events: DataFrame, length: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS, keep=("*",)
) -> DataFrame:
    """Each event once per half-open window holding its time (length/slide rows)."""
    w = sliding_window("event_time", length, slide)
    return events.select(*keep, w.start.alias("window_start"), w.end.alias("window_end"))


def conform_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns in order, adding absent ones as typed NULLs; an
    empty or sparse batch keeps the full layout."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
