"""Shared inputs of the jobs: clean events, the follow graph history and matched
photo reactions, each read with only the columns and event types it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachflow.operators.graph import edge_changes, follow_history
from reachflow.operators.reach import match_reactions
from reachflow.settings import COMMENT, CREATE_USER, FOLLOW, LIKE, PHOTO_UPLOAD, UNFOLLOW
from reachflow.sources.events import read_events
from reachflow.sources.tables import read_table

GRAPH_TYPES = (CREATE_USER, FOLLOW, UNFOLLOW)
GRAPH_COLUMNS = ("username", "follower_username", "followed_username")
PHOTO_TYPES = (PHOTO_UPLOAD, LIKE, COMMENT)
PHOTO_COLUMNS = ("username", "tags", "photo_link", "latitude", "longitude", "follower_username", "followed_username", "photo_id", "text")
UPLOAD_COLUMNS = ("username", "tags")
REACTION_COLUMNS = ("follower_username", "followed_username", "photo_id")


def graph_events(spark: SparkSession, root: str) -> DataFrame:
    return read_events(spark, root, GRAPH_TYPES, GRAPH_COLUMNS)


def graph_changes(spark: SparkSession, root: str) -> DataFrame:
    return edge_changes(graph_events(spark, root))


def stored_edges(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "follow_edges").select("followed_username", "follower_username")


def history(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of every edge over the stored graph and the log."""
    return follow_history(stored_edges(spark, root), graph_changes(spark, root))


def photo_events(spark: SparkSession, root: str, columns=PHOTO_COLUMNS) -> DataFrame:
    return read_events(spark, root, PHOTO_TYPES, columns)


def pairs(spark: SparkSession, root: str) -> DataFrame:
    """Matched (upload, reaction) pairs per sliding window."""
    uploads = read_events(spark, root, [PHOTO_UPLOAD], UPLOAD_COLUMNS)
    reactions = read_events(spark, root, [LIKE, COMMENT], REACTION_COLUMNS)
    return match_reactions(uploads, reactions)
