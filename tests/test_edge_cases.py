"""Edge cases of parsing, extraction, graph, feeds and reports, on rows built in
the tests (names, tags and texts are made up)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Row
from pyspark.sql import functions as F

from conftest import Log, at
from reachflow.functions.text import derive_username, percent_text
from reachflow.functions.time import utc_text
from reachflow.operators import extract
from reachflow.operators import graph as G
from reachflow.operators import reach as R
from reachflow.operators import reports
from reachflow.operators import timelines as TL
from reachflow.operators import trends as TR
from reachflow.settings import WIRE_SCHEMA
from reachflow.sources import archive
from reachflow.sources.events import clean_events
from reachflow.sources.messages import parse_events, reject_messages

ALL = ["username", "full_name", "tags", "photo_link", "latitude", "longitude",
       "follower_username", "followed_username", "photo_id", "text", "partition_date", "msg_key", "arrival_time"]


def events_of(spark, log):
    return clean_events(log.frame(spark), columns=ALL)


def wire(spark, values):
    rows = [("like", 0, i, "k", dt.datetime(2024, 5, 29, 0, 0, i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, WIRE_SCHEMA)


def test_rejects_and_reasons(spark):
    # Made-up raw messages, some deliberately broken.
    values = [
        "{bad", "{}", "", None, "null", "[]", '{"event": "like"',
        '{"event": "like", "created_time": "2024-05-29T10:00:00Z"}',
        '{"event": "like", "created_time": "29/05/2024 10:00:00"}',
        '{"event": "like", "created_time": "2024-02-30 10:00:00"}',
        '{"event": "like", "created_time": ""}',
        '{"event": "share", "created_time": "2024-05-29 10:00:00"}',
        '{"event": "photo-upload", "created_time": "2024-05-29 10:00:01", "latitude": 46.265, '
        '"longitude": 7.0, "tags": "Acme, Inc.", "extra": 1, "text": "caf\\u00e9"}',
    ]
    raw = wire(spark, values)
    reasons = {r["msg_offset"]: r["reason"] for r in reject_messages(raw).collect()}
    assert reasons == {
        0: "not_json", 1: "no_event", 2: "not_json", 3: "not_json", 4: "not_json", 5: "not_json",
        6: "not_json", 7: "bad_time", 8: "bad_time", 9: "bad_time", 10: "bad_time",
    }
    kept = {r["msg_offset"]: r for r in parse_events(raw).collect()}
    assert set(kept) == {11, 12}
    assert kept[11]["event"] == "share"
    up = kept[12]
    assert (up["latitude"], up["longitude"], up["tags"], up["text"]) == ("46.265", "7.0", "Acme, Inc.", "café")
    assert up["partition_date"] == "2024-05-29"
    assert up["event_time"] == dt.datetime(2024, 5, 29, 10, 0, 1)


def test_redelivered_copies_give_one_row(spark):
    raw = wire(spark, ['{"event": "like", "created_time": "2024-05-29 10:00:00"}'])
    doubled = raw.unionByName(raw)
    assert parse_events(doubled).count() == 1
    bad = wire(spark, ["{bad"])
    assert reject_messages(bad.unionByName(bad)).count() == 1


def test_empty_and_sparse_batches_keep_layouts(spark):
    empty = events_of(spark, Log())
    history = G.follow_history(spark.createDataFrame([], "followed_username string, follower_username string"),
                               G.edge_changes(empty))
    out = R.brand_reach(R.photo_reactions(empty), history)
    assert out.columns == ["window_start", "window_end", "tag", "reach", "comment_frequency", "like_frequency"]
    assert out.count() == 0
    likes_only = events_of(spark, Log().add(5, "like", follower_username="a", followed_username="b", photo_id=at(1)))
    assert R.brand_reach(R.photo_reactions(likes_only), history).count() == 0
    assert TR.influencer_frequency(likes_only).count() == 4
    assert parse_events(wire(spark, [])).columns[-1] == "event_time"


def test_unknown_types_ignored_by_routing_kept_by_archive(spark):
    ev = events_of(spark, Log().add(1, "share", username="a").add(2, "Like", follower_username="a")
                   .add(3, "like", follower_username="a", followed_username="b", photo_id=at(0)))
    assert [r["event"] for r in extract.route_events(ev, "like", "comment").collect()] == ["like"]
    rows = archive.to_archive_rows(ev.withColumn("partition_date", F.lit(None).cast("string")))
    assert sorted(r["event"] for r in rows.collect()) == ["Like", "like", "share"]


def test_uploads_in_one_second(spark):
    log = (
        Log()
        .add(10, "photo-upload", username="a", tags="T1", photo_link="x1")
        .add(10, "photo-upload", username="b", tags="T2", photo_link="x2")
        .add(10, "photo-upload", username="a", tags="T1", photo_link="x3")
        .add(20, "like", follower_username="c", followed_username="a", photo_id=at(10))
    )
    ev = events_of(spark, log)
    freq = {(r["tag"]): r["frequency"] for r in TR.brand_frequency(ev).where(F.col("window_start") == F.lit(dt.datetime(2024, 1, 1))).collect()}
    assert freq == {"T1": 2, "T2": 1}
    pairs = R.photo_reactions(ev).where(F.col("window_start") == F.lit(dt.datetime(2024, 1, 1))).collect()
    assert {(p["username"], p["tag"]) for p in pairs} == {("a", "T1")} and len(pairs) == 2
    posts = TL.user_posts(spark.createDataFrame([], TL.POST_SCHEMA), ev).collect()
    assert sorted((p["username"], p["photo_id"]) for p in posts) == [("a", at(10)), ("b", at(10))]


def test_self_unfollow_and_absent_unfollow(spark):
    log = (
        Log()
        .add(1, "create-user", username="a")
        .add(100, "unfollow", follower_username="a", followed_username="a")
        .add(101, "unfollow", follower_username="x", followed_username="a")
        .add(200, "photo-upload", username="a", tags="T", photo_link="l")
    )
    ev = events_of(spark, log)
    empty_edges = spark.createDataFrame([], "followed_username string, follower_username string")
    changes = G.edge_changes(ev)
    assert G.follow_graph(empty_edges, changes).count() == 0
    history = G.follow_history(empty_edges, changes)
    feeds = TL.home_timelines(spark.createDataFrame([], TL.TIMELINE_SCHEMA), ev, history)
    assert feeds.count() == 0
    assert TL.user_posts(spark.createDataFrame([], TL.POST_SCHEMA), ev).count() == 1


def test_reaction_to_unknown_photo(spark):
    ev = events_of(spark, Log().add(5, "comment", follower_username="c", followed_username="o", photo_id="2023-01-01 00:00:00", text=" hi\n"))
    assert {r["username"] for r in TR.influencer_frequency(ev).collect()} == {"o"}
    post = TL.user_posts(spark.createDataFrame([], TL.POST_SCHEMA), ev).collect()
    assert len(post) == 1 and post[0]["photo_link"] is None and post[0]["g_comments"][0]["text"] == " hi\n"
    assert R.photo_reactions(ev).count() == 0


def test_top_brands_ties_cut_by_tag(spark):
    served = spark.createDataFrame([(f"B{i:02d}", 5) for i in range(21)] + [(None, 9)], "tag string, frequency bigint")
    top = reports.top_brands(served).collect()
    assert [r["tag"] for r in top] == [f"B{i:02d}" for i in range(20)]
    assert [r["rank"] for r in top] == list(range(1, 21))


def test_page_limit_counts_stub_rows(spark):
    rows = [Row(timeline_username="v", photo_id=at(i), photo_username="o", g_comments=[], g_likes=["z", "y"],
                g_tags="T", photo_latitude="1", photo_link=("l" if i < 20 else None), photo_longitude="2")
            for i in range(21)]
    feeds = spark.createDataFrame(rows, TL.TIMELINE_SCHEMA)
    page = reports.timeline_page(feeds)
    assert page.count() == 20
    cards = reports.feed_cards(page).collect()
    assert len(cards) == 19 and cards[0]["like_count"] == 2 and cards[0]["liked_by"] == "z,y"


def test_rates_and_formats(spark):
    reach = spark.createDataFrame([("A", 3, 1, 0), ("B", 0, 1, 1), ("C", 2, 1, 2)],
                                  "tag string, reach bigint, comment_frequency bigint, like_frequency bigint")
    rates = {r["tag"]: r for r in reports.engagement_rates(reach).collect()}
    assert rates["A"]["comment_rate"] == 33.3333
    assert rates["B"]["engagement_rate"] is None
    assert rates["C"]["engagement_rate"] == 150.0
    text = spark.createDataFrame([(33.3333,), (150.0,), (None,), (0.005,)], "r double").select(percent_text("r").alias("t"))
    assert [r["t"] for r in text.collect()] == ["33.33%", "150.00%", None, "0.01%"]
    top = reports.top_brand_metrics(reports.engagement_rates(reach))
    assert [r["tag"] for r in top.collect()] == ["C", "A", "B"]
    js = [json.loads(r["json"]) for r in reports.metrics_json(top).collect()]
    assert js[0] == {"Tag": "C", "Reach": 2, "Comment Frequency": 1, "Like Frequency": 2,
                     "Comment Rate": 50.0, "Like Rate": 100.0, "Engagement Rate": 150.0}
    assert js[2]["Engagement Rate"] is None


def test_derive_username(spark):
    df = spark.createDataFrame([("Dr. Zoë O'Neil", 7), ("Anne-Marie  Du Pont", 12)], "n string, s int")
    got = [r[0] for r in df.select(derive_username("n", "s")).collect()]
    assert got == ["drzooneil007", "annemariedupont012"]


def test_utc_text_drops_fraction(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 5, 1, 23, 59, 59, 999000),)], "t timestamp")
    assert df.select(utc_text("t")).first()[0] == "2024-05-01 23:59:59"


def test_map_markers(spark):
    ups = spark.createDataFrame(
        [("photo-upload", 0, 1, "u", None, "l", " 46.5 ", ""), ("photo-upload", 0, 2, None, "T", None, "abc", "-7")],
        "msg_topic string, msg_partition int, msg_offset bigint, username string, tags string, photo_link string, "
        "latitude string, longitude string",
    )
    got = {r["msg_offset"]: (r["latitude"], r["longitude"], r["title"]) for r in reports.map_markers(ups).collect()}
    assert got == {1: (46.5, None, "u\n\nl"), 2: (None, -7.0, "\nT\n")}


def test_dense_positions_match_a_full_sort(spark):
    rows = [(f"u{i:03d}", (i * 7) % 5) for i in range(300)]
    df = spark.createDataFrame(rows, "username string, frequency bigint")
    got = reports.dense_positions(df, "frequency", "username", buckets=4).collect()
    positions = sorted(r["position"] for r in got)
    assert positions == list(range(1, 301))
    by_pos = sorted(got, key=lambda r: r["position"])
    freqs = [r["frequency"] for r in by_pos]
    assert freqs == sorted(freqs, reverse=True)


def test_window_sharing_is_half_open(spark):
    ev = events_of(spark, Log().add(0, "photo-upload", username="o", tags="T")
                   .add(359, "like", follower_username="r", followed_username="o", photo_id=at(0))
                   .add(360, "comment", follower_username="r", followed_username="o", photo_id=at(0), text="x"))
    pairs = R.photo_reactions(ev).collect()
    assert {(p["event"], p["window_start"]) for p in pairs} == {("like", dt.datetime(2024, 1, 1))}
