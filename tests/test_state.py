"""Keyed-state merges: idempotent, independent of batch order, and equal to
replaying everything at once. Edges, users and posts are made up."""

from __future__ import annotations

import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reachflow.operators import graph as G
from reachflow.operators import reach as R
from reachflow.operators.state import append_to_set, delete_rows, replace_rows, upsert_rows
from reachflow.sources.stores import merge_touched_buckets, read_bucketed, read_keys, scan_by_key, write_bucketed

EDGE_DDL = "followed_username string, follower_username string, tick bigint, present boolean"
names = st.sampled_from(["a", "b", "c", "d"])
change = st.tuples(names, names, st.integers(0, 5), st.booleans())


def rows_of(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@settings(max_examples=15, deadline=None)
@given(st.lists(change, max_size=12), st.lists(change, max_size=12))
def test_edge_state_merge_is_idempotent_and_order_free(spark, first, second):
    a = spark.createDataFrame(first, EDGE_DDL).groupBy("followed_username", "follower_username", "tick").agg({"present": "bool_and"}).withColumnRenamed("bool_and(present)", "present")
    b = spark.createDataFrame(second, EDGE_DDL).groupBy("followed_username", "follower_username", "tick").agg({"present": "bool_and"}).withColumnRenamed("bool_and(present)", "present")
    stored = spark.createDataFrame([("a", "b")], "followed_username string, follower_username string")
    cols = ["followed_username", "follower_username", "tick", "present"]
    state_ab = G.merge_edge_state(G.merge_edge_state(G.stored_state(stored), a), b)
    state_ba = G.merge_edge_state(G.merge_edge_state(G.stored_state(stored), b), a)
    twice = G.merge_edge_state(state_ab, b)
    assert rows_of(state_ab, cols) == rows_of(state_ba, cols) == rows_of(twice, cols)
    # The incremental state agrees with the graph of all changes at once.
    both = a.unionByName(b).groupBy("followed_username", "follower_username", "tick").agg({"present": "bool_and"}).withColumnRenamed("bool_and(present)", "present")
    graph = G.follow_graph(stored, both)
    assert rows_of(state_ab.where("present"), cols[:2]) == rows_of(graph, cols[:2])
    # The history's open intervals are the final graph.
    hist = G.follow_history(stored, both)
    assert rows_of(hist.where("valid_to IS NULL"), cols[:2]) == rows_of(graph, cols[:2])


def test_upsert_replace_delete_and_sets(spark):
    target = spark.createDataFrame([("k1", "x", 1), ("k2", "y", 2), (None, "n", 3)], "k string, a string, b int")
    updates = spark.createDataFrame([("k2", "Y"), ("k3", "Z")], "k string, a string")
    up = upsert_rows(target, updates, ["k"]).select("k", "a", "b").collect()
    assert sorted(map(tuple, up), key=repr) == sorted(
        [("k1", "x", 1), ("k2", "Y", 2), ("k3", "Z", None), (None, "n", 3)], key=repr
    )
    repl = spark.createDataFrame([(None, "m", 9)], "k string, a string, b int")
    replaced = replace_rows(target, repl, ["k"])
    assert sorted(rows_of(replaced, ["k", "a", "b"]), key=repr) == sorted([("k1", "x", 1), ("k2", "y", 2), (None, "m", 9)], key=repr)
    assert rows_of(replace_rows(replaced, repl, ["k"]), ["k", "a"]) == rows_of(replaced, ["k", "a"])
    gone = delete_rows(target, spark.createDataFrame([("k1",), ("zz",)], "k string"), ["k"])
    assert sorted(r["k"] or "" for r in gone.collect()) == ["", "k2"]
    sets = spark.createDataFrame([("p1", ["b"]), ("p2", None)], "k string, likes array<string>")
    deltas = spark.createDataFrame([("p1", ["a", "b"]), ("p3", ["c"]), ("p1", ["c"])], "k string, likes array<string>")
    merged = {r["k"]: r["likes"] for r in append_to_set(sets, deltas, ["k"], "likes").collect()}
    assert merged == {"p1": ["a", "b", "c"], "p2": [], "p3": ["c"]}


def test_bucketed_merge_rewrites_only_touched_buckets(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    table = spark.createDataFrame([(f"u{i}", i) for i in range(40)], "k string, v int")
    write_bucketed(table, path, ["k"], 8)
    before = {b: set(read_bucketed(spark, path, only=[b]).inputFiles()) for b in range(8)}
    batch = spark.createDataFrame([("u3", 300), ("new", 7)], "k string, v int")
    for _ in range(2):  # a retried batch changes nothing
        touched = merge_touched_buckets(spark, path, batch, ["k"], ["k"], 8, lambda old, new: replace_rows(old, new, ["k"]))
        after = {b: set(read_bucketed(spark, path, only=[b]).inputFiles()) for b in range(8)}
        assert 0 < len(touched) < 8 and all((before[b] == after[b]) == (b not in touched) for b in range(8))
        got = {r["k"]: r["v"] for r in read_bucketed(spark, path).collect()}
        assert len(got) == 41 and got["u3"] == 300 and got["new"] == 7 and got["u5"] == 5


def test_a_bucket_that_loses_its_last_rows_becomes_empty(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    write_bucketed(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), path, ["k"], 64)
    gone = spark.createDataFrame([("a",)], "k string")
    for _ in range(2):
        merge_touched_buckets(spark, path, gone, ["k"], ["k"], 64, lambda old, b: delete_rows(old, b, ["k"]))
        assert rows_of(read_bucketed(spark, path), ["k", "v"]) == [("b", 2)]


def test_keyed_lookups_read_only_their_buckets(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    rows = [(f"u{i}", str(i), i) for i in range(60)] + [(None, "1", 99)]
    write_bucketed(spark.createDataFrame(rows, "u string, p string, v int"), path, ["u", "p"], 16)
    keys = spark.createDataFrame([("u7", "7"), ("u7", "7"), ("u7", "8"), (None, "1")], "u string, p string")
    found = read_keys(spark, path, keys, ["u", "p"], 16, ["v"])
    assert [r["v"] for r in found.collect()] == [7]
    assert len({f.rpartition("/")[0] for f in found.inputFiles()}) <= 2 < len(read_bucketed(spark, path).inputFiles())


def test_estimated_reach_within_bounds(spark):
    sizes = [1, 2, 3, 7, 50, 300, 1000, 8000, 100_000]
    group = F.explode(F.array(*map(F.lit, sizes))).alias("size")
    audience = spark.range(max(sizes)).select("id", group).where("id < size").select(
        F.lit("2024-01-01 00:00:00").alias("window_start"), F.lit("2024-01-01 00:06:00").alias("window_end"),
        F.col("size").cast("string").alias("tag"), F.concat(F.lit("v"), "id").alias("viewer"),
    )
    got = {int(r["tag"]): r["reach"] for r in R.count_viewers(audience.unionByName(audience), exact=False).collect()}
    errors = [abs(got[n] - n) / n for n in sizes]
    assert max(errors) <= 0.08 and sum(errors) / len(errors) <= 0.05
    assert [got[n] for n in sizes[:5]] == sizes[:5]


def test_scan_by_key(spark):
    table = spark.createDataFrame([("a", "1", 1), ("a", "2", 2), ("b", "1", 3), (None, "1", 4)], "u string, p string, v int")
    keys = spark.createDataFrame([("a", "2"), ("b", "1"), ("b", "1"), (None, "1"), ("c", "9")], "u string, p string")
    assert sorted(r["v"] for r in scan_by_key(table, keys, ["u", "p"], ["v"]).collect()) == [2, 3]
