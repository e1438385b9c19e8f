"""Influence jobs on small made-up graphs against plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import Log, at
from reachflow.operators import brands, network
from reachflow.operators import graph as G
from reachflow.sources.events import clean_events

EDGES = "followed_username string, follower_username string"


def made_up_edges(seed, users=40, edges=200):
    """(followed, follower) pairs with one very popular account, one that follows everybody,
    self-edges, and users who follow nobody or have no followers."""
    r = random.Random(seed)
    names = [f"u{i:02d}" for i in range(users)] + ["U00", " u00"]
    pairs = {(r.choice(names[:25]), r.choice(names[5:])) for _ in range(edges)}
    pairs |= {("hub", n) for n in names} | {(n, "fan") for n in names[:30]} | {(n, n) for n in names[::3]} | {("lone", "lone")}
    return sorted(pairs)


def exact_scores(edges):
    """The solution of the linear equations."""
    users = sorted({u for e in edges for u in e})
    n, place = len(users), {u: i for i, u in enumerate(users)}
    follows = Counter(b for a, b in edges if a != b)
    m = np.zeros((n, n))
    for a, b in edges:
        if a != b:
            m[place[a], place[b]] = 1 / follows[b]
    m[:, [i for i, u in enumerate(users) if not follows[u]]] = 1 / n
    return dict(zip(users, np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n)), strict=True))


@pytest.mark.parametrize("edges", [made_up_edges(1), [("a", "b"), ("b", "a"), ("c", "a")], [("a", "a")]], ids=["graph", "cycle", "alone"])
def test_scores_solve_the_equations(spark, edges):
    rows = network.influencer_rank(spark.createDataFrame(edges, EDGES)).collect()
    want = exact_scores(edges)
    followers = Counter(a for a, b in edges if a != b)
    assert {r["username"]: r["followers"] for r in rows} == {u: followers[u] for u in want}
    assert all(abs(r["score"] / want[r["username"]] - 1) <= 1e-3 for r in rows)
    assert abs(sum(r["score"] for r in rows) - 1) <= 1e-3


def test_no_graph(spark):
    empty = spark.createDataFrame([], EDGES)
    uploads = spark.createDataFrame([("Acme", "ann")], "tag string, username string")
    assert network.influencer_rank(empty).collect() == network.follow_suggestions(empty).collect() == []
    assert network.campaign_influencers(uploads, empty).collect() == []


@pytest.mark.parametrize("hub_slice", [3, 5000])
def test_suggestions(spark, hub_slice):
    edges = made_up_edges(2)
    follows = defaultdict(set)
    for a, b in edges:
        if a != b:
            follows[b].add(a)
    want = []
    for u in list(follows):
        shared = Counter(w for v in follows[u] for w in follows[v] if w != u and w not in follows[u])
        best = sorted(shared.items(), key=lambda x: (-x[1], x[0]))[:5]
        want += [(u, i + 1, w, n) for i, (w, n) in enumerate(best)]
    got = network.follow_suggestions(spark.createDataFrame(edges, EDGES), 5, hub_slice).collect()
    assert sorted(map(tuple, got)) == sorted(want)


@pytest.mark.parametrize("bits", [2, 62])
def test_campaigns_take_the_greatest_gain(spark, bits):
    """With two bits most choices need their counts renewed."""
    edges = made_up_edges(3)
    r = random.Random(4)
    uploads = [(tag, r.choice(edges)[0]) for tag, n in (("Acme", 60), ("acme", 9), ("One", 1)) for _ in range(n)]
    uploads += [("Nobody", "unknown"), (None, "u01"), ("Acme", None)]
    audience = defaultdict(set)
    for a, b in edges:
        audience[a].add(b)
    want = []
    for tag in {t for t, u in uploads if t and u}:
        left = {u: set(audience[u]) for t, u in uploads if t == tag and u}
        total = 0
        for rank in range(1, 7):
            best = min(left, key=lambda u: (-len(left[u]), u))
            if not (new := set(left[best])):
                break
            total += len(new)
            want.append((tag, rank, best, len(new), total))
            left = {u: s - new for u, s in left.items()}
    got = network.campaign_influencers(spark.createDataFrame(uploads, "tag string, username string"), spark.createDataFrame(edges, EDGES), 6, bits).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_adoption(spark):
    log = Log()
    log.add(0, "follow", follower_username="bob", followed_username="ann")
    log.add(0, "follow", follower_username="ann", followed_username="ann")
    log.add(100, "photo-upload", username="ann", tags="Acme")
    log.add(200, "follow", follower_username="cat", followed_username="ann")  # too late to see it
    log.add(300, "photo-upload", username="bob", tags="Acme")
    log.add(400, "photo-upload", username="cat", tags="Acme")
    log.add(500, "photo-upload", username="ann", tags="Acme")
    log.add(600, "photo-upload", username="ann", tags="Bolt")
    log.add(600, "photo-upload", username="bob", tags="Bolt")  # at the same time, so not prompted
    log.add(700, "photo-upload", username="dan", tags="Solo")
    log.rows.append(dict(log.rows[4]))  # delivered twice
    events = clean_events(log.frame(spark), columns=["username", "tags", "follower_username", "followed_username"])
    history = G.follow_history(spark.createDataFrame([("ann", "eve")], EDGES), G.edge_changes(events))
    rows = brands.brand_adoption(events.where(F.col("event") == "photo-upload"), history).collect()
    assert {tuple(r) for r in rows} == {("Acme", 2, 1, 2, 50.0), ("Bolt", 2, 0, 2, 0.0), ("Solo", 0, 0, 1, None)}
    assert at(0) == "2024-01-01 00:00:00"


def test_brand_rules(spark):
    catalogue = [("Acme", "l/1"), ("ACME ", "l/2"), ("Bolt, Inc", "l/3"), (None, "l/4"), ("", "l/6"), ("Acme", "l/1"), ("Zed", "l/1"), ("Ünit", None)]
    uploads = [("Acme", None), ("ACME ", "l/3"), ("acme", None), (" bolt, inc ", None), ("bolt,inc", None), (None, "l/1"), ("?", "l/3"), ("  ", "l/4"), ("", "l/5"), ("ünit", ""), (None, None)]
    want = [("Acme", "tag"), ("ACME ", "tag"), ("ACME ", "spelling"), ("Bolt, Inc", "spelling"), (None, "none"), ("Acme", "link"), ("Bolt, Inc", "link"),
            (None, "none"), (None, "none"), ("Ünit", "spelling"), (None, "none")]
    frame = spark.createDataFrame([("t", 0, i, *u) for i, u in enumerate(uploads)], "msg_topic string, msg_partition int, msg_offset long, tags string, photo_link string")
    rows = brands.resolve_brands(frame, spark.createDataFrame(catalogue, "tag string, link string")).collect()
    assert [(r["brand"], r["matched_by"]) for r in sorted(rows, key=lambda r: r["msg_offset"])] == want


def test_rank_passes_no_names_between_rounds(spark, monkeypatch):
    kept, store = {}, network.store
    monkeypatch.setattr(network, "store", lambda df, label: kept.update({label: dict(df.dtypes)}) or store(df, label))
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("a", "c")], "followed_username string, follower_username string")
    assert {r.username for r in network.influencer_rank(edges).collect()} == {"a", "b", "c"}
    assert "string" not in {*kept["rank-links"].values(), *kept["rank-round"].values()}
