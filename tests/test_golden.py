"""A small hand-checked scenario: 90 s ticks, 360 s windows, t in seconds after
2024-01-01 00:00:00 UTC. The users and photos are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import BASE, Log, at
from reachflow.operators import graph as G
from reachflow.operators import reach as R
from reachflow.operators import reports
from reachflow.operators import timelines as TL
from reachflow.operators import trends as TR
from reachflow.sources.events import clean_events


def scenario(spark):
    log = Log()
    for t, name in ((1, "ann"), (2, "bob"), (3, "cat"), (4, "dan")):
        log.add(t, "create-user", username=name, full_name=name.title())
    log.add(10, "follow", follower_username="bob", followed_username="ann")
    log.add(11, "follow", follower_username="dan", followed_username="bob")
    log.add(20, "unfollow", follower_username="fay", followed_username="ann")
    log.add(21, "follow", follower_username="fay", followed_username="ann")
    log.add(30, "photo-upload", username="ann", tags="Acme", photo_link="l/ann30", latitude="1", longitude="2")
    log.add(40, "follow", follower_username="cat", followed_username="ann")
    log.add(100, "like", follower_username="bob", followed_username="ann", photo_id=at(30))
    log.add(101, "like", follower_username="bob", followed_username="ann", photo_id=at(30))
    log.add(110, "comment", follower_username="cat", followed_username="ann", photo_id=at(30), text="nice")
    log.add(120, "photo-upload", username="bob", tags="Bolt", photo_link="l/bob120", latitude="3", longitude="4")
    log.add(130, "like", follower_username="cat", followed_username="bob", photo_id=at(120))
    log.add(140, "photo-upload", username="cat", tags=None, photo_link="l/cat140", latitude="5", longitude="6")
    log.add(190, "unfollow", follower_username="bob", followed_username="ann")
    log.add(200, "follow", follower_username="eve", followed_username="ann")
    log.add(210, "like", follower_username="dan", followed_username="ann", photo_id=at(30))
    log.add(360, "comment", follower_username="dan", followed_username="ann", photo_id=at(30), text="late")
    return clean_events(log.frame(spark), columns=[
        "username", "full_name", "tags", "photo_link", "latitude", "longitude",
        "follower_username", "followed_username", "photo_id", "text",
    ])


def end(seconds: int) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def events(spark):
    return scenario(spark).cache()


@pytest.fixture(scope="module")
def history(spark, events):
    empty = spark.createDataFrame([], "followed_username string, follower_username string")
    return G.follow_history(empty, G.edge_changes(events)).cache()


def by_window(rows, key):
    out = {}
    for r in rows:
        out.setdefault(r["window_end"], {})[r[key]] = r["frequency"]
    return out


def test_brand_frequency(events):
    got = by_window(TR.brand_frequency(events).collect(), "tag")
    assert got[end(90)] == {"Acme": 1}
    for e in (180, 270, 360):
        assert got[end(e)] == {"Acme": 1, "Bolt": 1, None: 1}
    assert got[end(450)] == {"Bolt": 1, None: 1}
    assert end(540) not in got


def test_influencer_frequency(events):
    got = by_window(TR.influencer_frequency(events).collect(), "username")
    assert got[end(90)] == {"ann": 1}
    assert got[end(180)] == {"ann": 4, "bob": 2, "cat": 1}
    assert got[end(270)] == got[end(360)] == got[end(450)] == {"ann": 5, "bob": 2, "cat": 1}
    assert got[end(540)] == {"ann": 2}
    assert got[end(630)] == got[end(720)] == {"ann": 1}


def test_latest_influencers_keep_stale_values(events):
    latest = TR.latest_metrics(TR.influencer_frequency(events), "username", "frequency")
    top = {r["username"]: (r["rank"], r["frequency"]) for r in reports.top_influencers(latest).collect()}
    assert top == {"bob": (1, 2), "ann": (2, 1), "cat": (3, 1)}


@pytest.mark.parametrize("exact", [True, False])
def test_brand_reach(events, history, exact):
    rows = R.brand_reach(R.photo_reactions(events), history, exact=exact).collect()
    got = {r["window_end"]: (r["tag"], r["reach"], r["comment_frequency"], r["like_frequency"]) for r in rows}
    assert got == {
        end(180): ("Acme", 4, 1, 2),
        end(270): ("Acme", 5, 1, 3),
        end(360): ("Acme", 5, 1, 3),
    }


def test_top_brand_metrics_rates(spark, events, history):
    reach = TR.latest_metrics(R.brand_reach(R.photo_reactions(events), history), "tag",
                              ["reach", "comment_frequency", "like_frequency"])
    row = reports.top_brand_metrics(reports.engagement_rates(reach)).collect()[0]
    assert (row["tag"], row["comment_rate"], row["like_rate"], row["engagement_rate"]) == ("Acme", 20.0, 60.0, 80.0)
    brands = TR.latest_metrics(TR.brand_frequency(events), "tag", "frequency")
    assert [(r["tag"], r["frequency"]) for r in reports.top_brands(brands).collect()] == [("Acme", 1), ("Bolt", 1)]


def test_follow_graph(spark, events):
    empty = spark.createDataFrame([], "followed_username string, follower_username string")
    edges = {(r[1], r[0]) for r in G.follow_graph(empty, G.edge_changes(events)).collect()}
    selfs = {(u, u) for u in ("ann", "bob", "cat", "dan")}
    assert edges == selfs | {("cat", "ann"), ("dan", "bob"), ("eve", "ann")}


def test_home_timelines(spark, events, history):
    empty = spark.createDataFrame([], TL.TIMELINE_SCHEMA)
    rows = TL.home_timelines(empty, events, history).collect()
    got = {
        (r["timeline_username"], r["photo_username"], r["photo_id"]): (
            r["photo_link"] is not None, list(r["g_likes"]), [tuple(c) for c in r["g_comments"]]
        )
        for r in rows
    }
    ann30, bob120, cat140 = ("ann", at(30)), ("bob", at(120)), ("cat", at(140))
    both = [("cat", "nice"), ("dan", "late")]
    assert got == {
        ("ann", *ann30): (True, ["bob", "dan"], both),
        ("bob", *bob120): (True, ["cat"], []),
        ("bob", *ann30): (True, ["bob"], [("cat", "nice")]),
        ("cat", *cat140): (True, [], []),
        ("cat", *ann30): (True, ["bob", "dan"], both),
        ("dan", *bob120): (True, ["cat"], []),
        ("eve", *ann30): (False, ["dan"], [("dan", "late")]),
    }
    cards = reports.feed_cards(reports.timeline_page(TL.home_timelines(empty, events, history)))
    assert "eve" not in {r["timeline_username"] for r in cards.collect()}


def test_user_posts_equal_own_timeline_rows(spark, events):
    empty = spark.createDataFrame([], TL.POST_SCHEMA)
    posts = {(r["username"], r["photo_id"]): (list(r["g_likes"]), len(r["g_comments"])) for r in TL.user_posts(empty, events).collect()}
    assert posts == {
        ("ann", at(30)): (["bob", "dan"], 2),
        ("bob", at(120)): (["cat"], 0),
        ("cat", at(140)): ([], 0),
    }


def test_follow_history_intervals(history):
    rows = {(r["follower_username"], r["followed_username"]): (r["valid_from"], r["valid_to"]) for r in history.collect()}
    assert rows[("bob", "ann")] == (end(0), end(180))
    assert ("fay", "ann") not in rows
    assert rows[("eve", "ann")] == (end(180), None)


def test_reach_uses_graph_at_window_end(events, history):
    pairs = R.photo_reactions(events).where((F.col("window_end") == F.lit(end(270))) & (F.col("tag") == "Acme"))
    first = {r["viewer"] for r in R.first_degree_audience(pairs, history).collect()}
    second = {r["viewer"] for r in R.second_degree_audience(pairs, history).collect()}
    assert first == {"ann", "cat", "eve"}
    assert second == {"bob", "dan", "cat"}
