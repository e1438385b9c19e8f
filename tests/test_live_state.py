"""Live feeds and state tables equal their replay, however the stream is cut into batches,
when follows arrive late and when the job is killed while it writes. Events are made up."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import Log, at
from reachflow.operators import graph as G
from reachflow.operators import timelines as TL
from reachflow.settings import TIMELINE_COLUMNS
from reachflow.sources import stores
from reachflow.sources.events import clean_events
from reachflow.sources.messages import EVENT_COLUMNS
from reachflow.streaming.state import LiveStateJob, StoredState

EDGES = "followed_username string, follower_username string"


def parsed(spark, log):
    columns = [c for c in EVENT_COLUMNS if c not in ("event", "created_time", "event_time")]
    return clean_events(log.frame(spark), columns=columns).select(*EVENT_COLUMNS)


def feeds(df):
    return sorted((tuple(map(str, r)) for r in df.select(*TIMELINE_COLUMNS).collect()))


def replay(spark, stored, edges, archive, live):
    """The feeds that one batch job gives."""
    changes = G.edge_changes(archive.unionByName(live))
    history = G.follow_history(edges, changes)
    return TL.home_timelines(TL.home_timelines(stored, archive, history), live, history)


def start(spark, archive, edges, stored, parts=("timelines",)):
    job = LiveStateJob(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), parts=parts, buckets=3, spread=2)
    job.initialize(StoredState(follow_edges=edges, archive_events=archive, timeline_state=stored, post_state=spark.createDataFrame([], TL.POST_SCHEMA)))
    return job


@pytest.fixture
def stored(spark):
    row = ("bob", at(-500), "ann", [("x", "old")], ["bob"], "Acme", "1", "l", "2")
    return spark.createDataFrame([row, ("zed", at(-500), "ann", None, None, None, None, None, None)], TL.TIMELINE_SCHEMA)


def test_late_follows_and_unfollows_correct_delivered_feeds(spark, stored):
    log = Log().add(100, "photo-upload", username="ann", tags="Acme", photo_link="l")
    first = parsed(spark, log)
    log = Log().add(95, "follow", follower_username="bob", followed_username="ann").add(50, "unfollow", follower_username="cat", followed_username="ann")
    late = parsed(spark, log)
    edges = spark.createDataFrame([("ann", "ann"), ("ann", "cat")], EDGES)
    nothing = first.limit(0)
    job = start(spark, nothing, edges, stored)
    viewers = lambda: {r["timeline_username"] for r in job.read("timelines").where(F.col("photo_id") == at(100)).collect()}
    job.process(first, 0)
    assert viewers() == {"ann", "cat"}
    job.process(late, 1)
    assert viewers() == {"ann", "bob"}
    assert feeds(job.read("timelines")) == feeds(replay(spark, stored, edges, nothing, first.unionByName(late)))


def random_log(r, n, first_offset):
    names, log = ["ann", "bob", "cat", "dan"], Log()
    photos = [("ann", at(-500)), ("ann", at(30))]
    for _ in range(n):
        a, b, t = r.choice(names), r.choice(names), r.randrange(0, 900, 30)
        kind = r.choice(["follow", "unfollow", "photo-upload", "like", "comment"])
        if kind == "photo-upload":
            photos.append((a, at(t)))
            log.add(t, kind, username=a, tags=r.choice(["Acme", None]), photo_link=f"l{r.random():.3f}")
        elif kind in ("like", "comment"):
            owner, photo = r.choice(photos)
            log.add(t, kind, follower_username=a, followed_username=owner, photo_id=photo, text="hi" if kind == "comment" else None)
        else:
            log.add(t, kind, follower_username=a, followed_username=b)
    for i, row in enumerate(log.rows):
        row["msg_offset"] = first_offset + i
    return log


@pytest.mark.parametrize("seed", [1])
def test_any_batch_split_gives_the_replayed_feeds(spark, stored, seed):
    r = random.Random(seed)
    archive, live = parsed(spark, random_log(r, 25, 0)).cache(), parsed(spark, random_log(r, 30, 1000)).cache()
    edges = spark.createDataFrame([("ann", "bob"), ("ann", "ann"), ("dan", "cat")], EDGES)
    job = start(spark, archive, edges, stored)
    cuts = sorted(r.sample(range(1001, 1029), 2))
    for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, 9999], strict=True)):
        job.process(live.where(F.col("msg_offset").between(a, b - 1)), i)
    assert feeds(job.read("timelines")) == feeds(replay(spark, stored, edges, archive, live))


@pytest.mark.parametrize("survives", [1, 4])
def test_a_killed_batch_is_made_up_for(spark, stored, monkeypatch, survives):
    """The job dies at one of its table changes; the next start repeats the batch."""
    r = random.Random(7)
    archive, live = parsed(spark, random_log(r, 15, 0)).cache(), parsed(spark, random_log(r, 20, 1000)).cache()
    edges = spark.createDataFrame([("ann", "bob")], EDGES)
    parts = ("graph", "posts", "timelines")
    job = start(spark, archive, edges, stored, parts)
    commit, done = stores._commit, []

    def killed(*args):
        if len(done) == survives:
            raise KeyboardInterrupt
        done.append(commit(*args))

    monkeypatch.setattr(stores, "_commit", killed)
    with pytest.raises(KeyboardInterrupt):
        job.process(live, 0)
    monkeypatch.setattr(stores, "_commit", commit)
    again = LiveStateJob(spark, job.root, parts=parts, buckets=3, spread=2)
    again.process(live, 0)
    assert feeds(again.read("timelines")) == feeds(replay(spark, stored, edges, archive, live))
    graph = G.follow_graph(edges, G.edge_changes(archive.unionByName(live)))
    assert set(map(tuple, again.read("graph").where("present").select(*G.EDGE).collect())) == set(map(tuple, graph.select(*G.EDGE).collect()))
    posts = TL.user_posts(TL.user_posts(spark.createDataFrame([], TL.POST_SCHEMA), archive), live)
    assert sorted(map(str, again.read("posts").select(*posts.columns).collect())) == sorted(map(str, posts.collect()))
