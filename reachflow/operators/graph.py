"""The follow graph over time.

Changes are applied per tick: within a tick, additions (sign-up self-edges and
follows) come first and unfollows after them, so an unfollow wins whatever the
timestamps; across ticks the later tick wins. The graph is kept as one edge
table, ``followed_username`` being the target; reading it "outbound" is a
projection, not a second copy.

``follow_history`` turns the changes into validity intervals so that any job
can read the graph as of a tick with one equi-join on the followed user plus
an interval test (``followers_at``), instead of replaying state per tick.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachflow.functions.time import tick_of, tick_start
from reachflow.settings import CREATE_USER, FOLLOW, TICK_SECONDS, UNFOLLOW

EDGE = ["followed_username", "follower_username"]
# Ticks of stored edges sort before every real tick.
_STORED_TICK = -(2**62)


def edge_changes(events: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """One row per edge and tick that changed it: ``present`` is the edge's state
    after the tick (False when any unfollow of it fell in the tick)."""
    df = events.where(F.col("event").isin(CREATE_USER, FOLLOW, UNFOLLOW))
    is_signup = F.col("event") == CREATE_USER
    followed = F.when(is_signup, F.col("username")).otherwise(F.col("followed_username"))
    follower = F.when(is_signup, F.col("username")).otherwise(F.col("follower_username"))
    df = df.select(
        followed.alias("followed_username"),
        follower.alias("follower_username"),
        tick_of("event_time", tick_seconds).alias("tick"),
        (F.col("event") != UNFOLLOW).alias("is_add"),
    ).where(F.col("followed_username").isNotNull() & F.col("follower_username").isNotNull())
    return df.groupBy(*EDGE, "tick").agg(F.bool_and("is_add").alias("present"))


def _with_stored(stored_edges: DataFrame, changes: DataFrame) -> DataFrame:
    return changes.select(*EDGE, "tick", "present").unionByName(stored_state(stored_edges))


def stored_state(stored_edges: DataFrame) -> DataFrame:
    """Stored edges as state rows present since before every tick."""
    return stored_edges.select(*EDGE, F.lit(_STORED_TICK).cast("long").alias("tick"), F.lit(True).alias("present"))


def merge_edge_state(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Each edge's latest change over the state and new changes: the greatest tick
    wins and, within one tick, a removal wins. Removed edges stay as tombstones
    with their tick, so a late change in an older tick cannot revive them, and
    merging the same changes again gives the same state."""
    both = state.select(*EDGE, "tick", "present").unionByName(changes.select(*EDGE, "tick", "present"))
    latest = both.groupBy(*EDGE).agg(F.max(F.struct("tick", (~F.col("present")).alias("removed"))).alias("_s"))
    return latest.select(*EDGE, F.col("_s.tick").alias("tick"), (~F.col("_s.removed")).alias("present"))


def latest_edge_state(stored_edges: DataFrame, changes: DataFrame) -> DataFrame:
    return merge_edge_state(stored_state(stored_edges), changes)


def follow_graph(stored_edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Edges present after the last tick."""
    return latest_edge_state(stored_edges, changes).where("present").select(*EDGE)


def follow_history(
    stored_edges: DataFrame, changes: DataFrame, tick_seconds: int = TICK_SECONDS
) -> DataFrame:
    """Maximal runs of ticks in which each edge is present.

    ``valid_from`` is the start of the run's first tick (NULL for a stored edge
    present from the beginning); ``valid_to`` is the start of the first tick in
    which it is absent again (NULL while still present). An edge is present at
    tick k when valid_from <= start(k) < valid_to.
    """
    return history_from_changes(_with_stored(stored_edges, changes), tick_seconds)


def history_from_changes(all_changes: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """``follow_history`` over change rows that already include the stored edges
    (as ``stored_state`` rows); one row per edge and tick."""
    by_edge = Window.partitionBy(*EDGE).orderBy("tick")
    transitions = all_changes.withColumn("_prev", F.lag("present").over(by_edge)).where(
        F.col("present") != F.coalesce(F.col("_prev"), F.lit(False))
    )
    runs = transitions.withColumn("_next", F.lead("tick").over(by_edge)).where("present")
    start = F.when(F.col("tick") != F.lit(_STORED_TICK), tick_start("tick", tick_seconds))
    return runs.select(
        *EDGE,
        start.alias("valid_from"),
        tick_start("_next", tick_seconds).alias("valid_to"),
    )


def followers_at(rows: DataFrame, history: DataFrame, user_col: str, at_col: str, alias: str = "follower_username") -> DataFrame:
    """``rows`` joined with the followers ``user_col`` had at the tick starting at
    ``at_col``; one output row per row and follower.

    An equi-join on the followed user with the interval as a residual test, so
    Spark shuffles both sides by user (and adaptive execution splits a popular
    user's partition) instead of broadcasting a graph that grows with the data.
    """
    h = _intervals(history, F.col("follower_username").alias(alias))
    return rows.join(h, _follows_at(rows, h, user_col, at_col), "inner").drop("_h_user", "_h_from", "_h_to")


def having_followers(rows: DataFrame, history: DataFrame, user_col: str, at_col: str) -> DataFrame:
    """The ``rows`` whose ``user_col`` had any follower at the tick starting at ``at_col``."""
    h = _intervals(history).distinct()
    return rows.join(h, _follows_at(rows, h, user_col, at_col), "left_semi")


def _intervals(history: DataFrame, *more: Column) -> DataFrame:
    return history.select(
        F.col("followed_username").alias("_h_user"),
        *more,
        F.col("valid_from").alias("_h_from"),
        F.col("valid_to").alias("_h_to"),
    )


def _follows_at(rows: DataFrame, intervals: DataFrame, user_col: str, at_col: str) -> Column:
    at = rows[at_col]
    return (
        (rows[user_col] == intervals["_h_user"])
        & (intervals["_h_from"].isNull() | (intervals["_h_from"] <= at))
        & (intervals["_h_to"].isNull() | (at < intervals["_h_to"]))
    )
