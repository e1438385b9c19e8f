"""Feed pages: found from keys alone, with the rows that ranking whole home feeds gives."""

from __future__ import annotations

import itertools
import os
import random

import pytest

from reachflow.operators import reports
from reachflow.operators import timelines as TL
from reachflow.operators.graph import edge_changes, follow_history
from reachflow.plans import feeds, inputs
from reachflow.sources.events import clean_events
from tests.conftest import Log, at

COLUMNS = ["username", "tags", "photo_link", "latitude", "longitude", "follower_username", "followed_username", "photo_id", "text"]


@pytest.fixture(scope="module")
def network(spark):
    """Invented events of five users who follow, unfollow, post and react at random."""
    rng, log, users = random.Random(7), Log(), "abcde"
    for t in sorted(rng.sample(range(30_000), 500)):
        kind = rng.choice(["follow", "unfollow", "photo-upload", "like", "comment", "comment"])
        one, other = rng.choice(users), rng.choice(users)
        if kind == "photo-upload":
            log.add(t, kind, username=one, tags=f"tag{t}", photo_link="x")
        else:
            photos = [r["created_time"] for r in log.rows if r["event"] == "photo-upload" and r["username"] == other]
            log.add(t, kind, follower_username=one, followed_username=other, text=rng.choice(["hi", None]) if kind == "comment" else None,
                    photo_id=rng.choice([*photos, at(5)]) if kind in ("like", "comment") else None)
    events = clean_events(log.frame(spark), None, COLUMNS).persist()
    edges = spark.createDataFrame([("a", "b"), ("c", "b"), ("c", "d")], "followed_username string, follower_username string")
    stored = spark.createDataFrame(
        [("b", at(5), "a", [("z", "old")], ["z"], "t", None, None, None), ("b", at(90_000), "q", None, None, None, None, None, None)],
        TL.TIMELINE_SCHEMA,
    )
    return stored, events, follow_history(edges, edge_changes(events)).persist()


@pytest.mark.parametrize("k", [1, 3, 20])
def test_same_page_as_from_whole_feeds(network, k):
    keys = TL.newest_feed_keys(*network, k)
    page = TL.feed_rows(reports.timeline_page(keys, k), *network)
    whole = reports.timeline_page(TL.home_timelines(*network), k)
    assert page.columns == whole.columns
    assert sorted(map(str, page.collect())) == sorted(map(str, whole.collect()))


def test_old_photos_are_not_looked_up(spark):
    """A follower's page of two takes two keys of an owner, however many photos the owner has."""
    log = Log()
    for i in range(50):
        log.add(100 * i, "photo-upload", username="star")
    edges = spark.createDataFrame([("star", f"fan{i}") for i in range(9)], "followed_username string, follower_username string")
    events = clean_events(log.frame(spark), None, COLUMNS)
    empty = spark.createDataFrame([], TL.TIMELINE_SCHEMA)
    assert TL.newest_feed_keys(empty, events, follow_history(edges, edge_changes(events)), 2).count() == 18


def below(plan: str, name: str) -> str:
    """The steps of a plan that feed the first one with the name."""
    lines = plan.split("\n")
    start = next(i for i, line in enumerate(lines) if name in line)
    depth = lines[start].index("- ")
    return "\n".join(itertools.takewhile(lambda line: line.find("- ") > depth, lines[start + 1 :]))


@pytest.mark.parametrize("job", [feeds.feed_cards, feeds.feed_comments], ids=lambda job: job.__name__)
def test_ranking_carries_no_likes_or_comments(spark, data_root, job):
    plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "collect_list(" not in below(plan, "WindowGroupLimit")


@pytest.mark.parametrize("job,unread", [(feeds.feed_cards, "text"), (feeds.feed_comments, "latitude")], ids=["cards", "comments"])
def test_only_what_is_shown_is_read(spark, data_root, monkeypatch, job, unread):
    read, columns = inputs.photo_events, []
    monkeypatch.setattr(inputs, "photo_events", lambda s, root, wanted=inputs.PHOTO_COLUMNS: columns.extend(wanted) or read(s, root, wanted))
    job(spark, os.path.join(data_root, "sf0.001"))
    assert columns and unread not in columns
