"""Audience counts by window bitmaps against a plain count, also for windows that share a last tick."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from reachflow.operators import reach
from reachflow.operators.reach import audience_of, reach_counts
from reachflow.plans import reach as jobs

UTC = dt.timezone.utc


def at(seconds):
    return None if seconds is None else dt.datetime.fromtimestamp(seconds, UTC)


@pytest.mark.parametrize("length,slide,tick", [(360, 90, 90), (100, 40, 90), (7200, 3600, 90)])
def test_same_as_plain_count(spark, length, slide, tick):
    rnd = random.Random(length)
    users = [f"u{i}" for i in range(12)]
    windows = [(k * slide, k * slide + length) for k in range(-3, 60)]
    seeds = {(*rnd.choice(windows), rnd.choice("ab"), rnd.choice(users)) for _ in range(250)}
    day = 60 * slide // tick
    history = []
    for _ in range(60):
        start, end = sorted(rnd.sample(range(-5, day + 5), 2))
        span = (rnd.choice([None, start * tick]), rnd.choice([None, end * tick]))
        history.append((rnd.choice(users), rnd.choice([*users, None]), *span))
    reached = {}
    for start, end, tag, seed in seeds:
        last = (end - 1) // tick * tick
        for followed, follower, since, until in history:
            if followed == seed and (since is None or since <= last) and (until is None or last < until):
                reached.setdefault((start, end, tag), set()).add(follower)
    found = reach_counts(
        spark.createDataFrame([(at(s), at(e), t, u) for s, e, t, u in seeds], "window_start timestamp, window_end timestamp, tag string, seed string"),
        spark.createDataFrame(
            [(a, b, at(s), at(e)) for a, b, s, e in history],
            "followed_username string, follower_username string, valid_from timestamp, valid_to timestamp",
        ),
        tick_seconds=tick,
    ).selectExpr("unix_seconds(window_start)", "unix_seconds(window_end)", "tag", "reach")
    assert {tuple(r[:3]): r[3] for r in found.collect()} == {k: len(v) for k, v in reached.items()}


@pytest.fixture(scope="module")
def star(spark):
    """Made-up seeds of 40 windows: a star whom 300 users follow, some only for a while, and someone with ten followers."""
    tick = 90
    seeds = [(at(k * tick), at((k + 4) * tick), tag, who) for k in range(40) for tag in ("a", None) for who in ("star", "other")]
    fans = [("star", f"u{i}", None if i % 3 else at(i % 20 * tick), at((20 + i % 20) * tick) if i % 5 == 0 else None) for i in range(300)]
    few = [("other", f"u{i}", None, None) for i in range(295, 305)]
    crowd = [(f"known{n}", f"v{i}", None, None) for n in range(7) for i in range(20)]
    return (
        spark.createDataFrame(seeds, "window_start timestamp, window_end timestamp, tag string, seed string"),
        spark.createDataFrame(fans + few + crowd, "followed_username string, follower_username string, valid_from timestamp, valid_to timestamp"),
    )


def expected(star):
    seeds, history = (df.collect() for df in star)
    last = dt.timedelta(seconds=90)
    return {
        (s.window_start, s.tag, h.follower_username)
        for s in seeds for h in history
        if h.followed_username == s.seed and (h.valid_from is None or h.valid_from <= s.window_end - last)
        and (h.valid_to is None or s.window_end - last < h.valid_to)
    }


def test_followers_of_popular_accounts_are_not_listed_to_count_them(star):
    listed = reach._reached_by_others(*reach._by_popularity(*star, 90))
    assert listed.count() < 100


def test_estimate_with_popular_accounts(star):
    counts = {}
    for start, tag, _ in expected(star):
        counts[start, tag] = counts.get((start, tag), 0) + 1
    found = {(r.window_start, r.tag): r.reach for r in reach_counts(*star, exact=False).collect()}
    assert found.keys() == counts.keys()
    assert all(abs(found[k] - n) <= 0.01 * n for k, n in counts.items())


def test_audience_lists_each_viewer_once(star):
    rows = [(r.window_start, r.tag, r.viewer) for r in audience_of(*star).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == expected(star)


@pytest.mark.parametrize("job", [jobs.unique_reach, jobs.brand_reach_approx, jobs.top_engagement_by_window], ids=lambda job: job.__name__)
def test_log_is_not_read_again_for_each_count(spark, data_root, job):
    found = job(spark, os.path.join(data_root, "sf0.001"))
    assert not [f for f in found.inputFiles() if "event_log" in f or "follow_edges" in f]


def test_repeated_seeds_count_once(star):
    seeds, history = star
    once, twice = ({(r.window_start, r.tag): r.reach for r in reach_counts(s, history).collect()} for s in (seeds, seeds.union(seeds)))
    assert once == twice
