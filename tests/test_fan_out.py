"""Delivery to followers: reactions are copied to feeds once, and never shuffled afterwards."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reachflow.operators import timelines as TL
from reachflow.operators.graph import edge_changes, follow_history
from reachflow.plans.inputs import PHOTO_COLUMNS
from reachflow.sources.events import clean_events
from tests.conftest import Log, at


def popular_owner(spark):
    """Invented events: an owner with 30 followers, one of whom left and came back, and photos
    with repeated likes and comments."""
    log = Log()
    for i in range(30):
        log.add(i, "follow", follower_username=f"fan{i:02}", followed_username="star")
    log.add(200, "unfollow", follower_username="fan00", followed_username="star")
    log.add(800, "follow", follower_username="fan00", followed_username="star")
    for t in (100, 400, 900, 1000):
        for who in ("ann", "bob"):
            log.add(t, "like", follower_username=who, followed_username="star", photo_id=at(0))
            log.add(t, "comment", follower_username=who, followed_username="star", photo_id=at(0), text=None)
    log.add(400, "like", follower_username="cat", followed_username="star", photo_id=at(0))
    log.add(400, "comment", follower_username="cat", followed_username="star", photo_id=at(0), text="hi")
    events = clean_events(log.frame(spark), None, ["username", "follower_username", "followed_username", "photo_id", "text"])
    history = follow_history(spark.createDataFrame([], "followed_username string, follower_username string"), edge_changes(events))
    return TL.reaction_deltas(events), history


@pytest.mark.parametrize(("fan_out", "who"), [(TL.fan_out_likes, "liker"), (TL.fan_out_comments, "commenter")])
@pytest.mark.parametrize("slice_items", [1, 256])
def test_each_reaction_once_and_not_shuffled(spark, monkeypatch, fan_out, who, slice_items):
    monkeypatch.setattr(TL, "SLICE_ITEMS", slice_items)
    fanned = fan_out(*popular_owner(spark))
    plan = fanned._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("Join")]
    expected = [(f"fan{i:02}", name) for i in range(30) for name in ("ann", "bob", "cat") if (i, name) != (0, "cat")]
    assert sorted((r["timeline_username"], r[who]) for r in fanned.collect()) == expected


@pytest.mark.parametrize("slice_items", [1, 256])
def test_feeds_are_not_shuffled(spark, monkeypatch, slice_items):
    """Invented events: a stored row is completed, other rows are delivered where the photo lies."""
    monkeypatch.setattr(TL, "SLICE_ITEMS", slice_items)
    log = Log()
    for i in range(5):
        log.add(0, "follow", follower_username=f"fan{i}", followed_username="star")
        log.add(100 * i, "photo-upload", username="star", tags="b")
    log.add(500, "like", follower_username="ann", followed_username="star", photo_id=at(0))
    events = clean_events(log.frame(spark), None, PHOTO_COLUMNS)
    history = follow_history(spark.createDataFrame([], "followed_username string, follower_username string"), edge_changes(events))
    stored = spark.createDataFrame([("fan0", at(0), "star", [], ["old"], None, None, None, None)], TL.TIMELINE_SCHEMA)
    feeds = TL.home_timelines(stored, events, history)
    plan = feeds._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("Join")]
    got = {(r["timeline_username"], r["photo_id"]): (r["g_likes"], r["g_tags"]) for r in feeds.collect()}
    assert feeds.count() == len(got) == 25
    assert got["fan0", at(0)] == (["ann", "old"], "b") and got["fan1", at(0)] == (["ann"], "b") and got["fan1", at(100)] == ([], "b")


def test_live_upload_comes_first(spark):
    """Invented events: the same photo in the archive and, with smaller coordinates, among live messages."""
    log = Log().add(0, "follow", follower_username="fan", followed_username="star")
    live = clean_events(log.add(0, "photo-upload", username="star", tags="live").frame(spark), None, PHOTO_COLUMNS)
    old = Log().add(0, "like").add(0, "like").add(0, "photo-upload", username="star", tags="archived")
    archived = clean_events(old.frame(spark), None, PHOTO_COLUMNS)
    history = follow_history(spark.createDataFrame([], "followed_username string, follower_username string"), edge_changes(live))
    events = archived.withColumn("live", F.lit(False)).unionByName(live.withColumn("live", F.lit(True)))
    feeds = TL.home_timelines(spark.createDataFrame([], TL.TIMELINE_SCHEMA), events, history)
    assert [(r["timeline_username"], r["g_tags"]) for r in feeds.collect()] == [("fan", "live")]
