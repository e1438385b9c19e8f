"""Streaming jobs equal their batch forms, including across a stop and restart.
Input: small made-up raw messages written as several files in arrival order."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time

import pytest
from reachflow.settings import WIRE_SCHEMA
from reachflow.sources.archive import read_archive, to_archive_rows, write_archive
from reachflow.sources.messages import parse_events, reject_messages
from reachflow.streaming.state import LiveStateJob, StoredState

T0 = dt.datetime(2024, 5, 29, 0, 0, 0)


def message(i, payload):
    value = payload if isinstance(payload, str) or payload is None else json.dumps(payload)
    topic = payload.get("event", "x") if isinstance(payload, dict) else "x"
    return (topic, i % 3, i, "k", T0 + dt.timedelta(seconds=10 * i), value)


def t(seconds):
    return (T0 + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def payloads():
    out = []
    users = ["ann", "bob", "cat"]
    for n, u in enumerate(users):
        out.append({"event": "create-user", "username": u, "full_name": u.title(), "created_time": t(n)})
    out.append({"event": "follow", "follower_username": "bob", "followed_username": "ann", "created_time": t(20)})
    out.append({"event": "photo-upload", "username": "ann", "tags": "Acme", "photo_link": "l", "created_time": t(30),
                "latitude": 1.5})
    out.append({"event": "like", "follower_username": "bob", "followed_username": "ann", "photo_id": t(30),
                "created_time": t(100)})
    out.append({"event": "comment", "follower_username": "cat", "followed_username": "ann", "photo_id": t(30),
                "text": "ok", "created_time": t(120)})
    out.append("{bad")
    out.append({"event": "unfollow", "follower_username": "bob", "followed_username": "ann", "created_time": t(200)})
    # A late upload and its like, sent long after their created_time.
    out.append({"event": "photo-upload", "username": "bob", "tags": "Bolt", "photo_link": "m", "created_time": t(-5000)})
    out.append({"event": "like", "follower_username": "ann", "followed_username": "bob", "photo_id": t(-5000),
                "created_time": t(-4990)})
    out.append({"event": "comment", "follower_username": "ann", "followed_username": "bob", "photo_id": t(-5000),
                "text": "late", "created_time": t(-4980)})
    out.append({"created_time": t(300)})
    return out


@pytest.fixture(scope="module")
def folder(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [message(i, p) for i, p in enumerate(payloads())]
    rows.insert(6, rows[5])  # a redelivered copy in the same file
    chunks = [rows[0:4], rows[4:8], rows[8:12], rows[12:] + [rows[7]]]  # and one in a later file
    for n, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, WIRE_SCHEMA).coalesce(1).write.parquet(os.path.join(root, f"part={n:03d}"))
        time.sleep(0.05)
    all_rows = spark.createDataFrame(rows + [rows[7]], WIRE_SCHEMA)
    return f"{root}/*", all_rows


def as_set(df, cols):
    return {tuple(r) for r in df.select(*cols).collect()}


def test_only_json_objects_are_events_and_numbers_stay_as_sent(spark):
    time_and_type = '"event": "photo-upload", "created_time": "2024-05-29 00:00:00"'
    good = {
        0: ('{%s, "latitude": 46.2650}' % time_and_type, "46.2650"),
        1: ('\n\t{%s, "latitude":1e2 , "text": "\\"latitude\\": 5.0"} \r\n' % time_and_type, "1e2"),
        2: ('{%s, "latitude": "7.10"}' % time_and_type, "7.10"),
    }
    bad = ["{'event': 'like'}", "{%s}{}" % time_and_type, "{%s} trailing}" % time_and_type, "NaN", '{%s, "latitude": NaN}' % time_and_type,
           "{%s},{}" % time_and_type, "null", "", None, "[{%s}]" % time_and_type]
    values = [v for v, _ in good.values()] + bad
    raw = spark.createDataFrame([("x", 0, i, "k", T0, v) for i, v in enumerate(values)], WIRE_SCHEMA)
    assert {r["msg_offset"]: r["latitude"] for r in parse_events(raw).collect()} == {i: lat for i, (_, lat) in good.items()}
    assert {(r["msg_offset"], r["reason"]) for r in reject_messages(raw).collect()} == {(i, "not_json") for i in range(3, 13)}


def test_late_unfollow_removes_reach(spark):
    """The brand's whole audience had left before its windows, but the message comes after."""
    job = LiveStateJob(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), parts=("graph", "reach"), buckets=4)
    job.initialize(StoredState(follow_edges=spark.createDataFrame(
        [("ann", "zed")], "followed_username string, follower_username string")))
    reaction = {"follower_username": "bob", "followed_username": "ann", "photo_id": t(30), "created_time": t(60)}
    first = [{"event": "photo-upload", "username": "ann", "tags": "Acme", "created_time": t(30)},
             {"event": "like", **reaction}, {"event": "comment", "text": "ok", **reaction}]
    late = [{"event": "unfollow", "follower_username": "zed", "followed_username": "ann", "created_time": t(-600)}]
    for n, (sent, tags) in enumerate([(first, {("Acme",)}), (late, set())]):
        job.process(parse_events(spark.createDataFrame([message(i, p) for i, p in enumerate(sent)], WIRE_SCHEMA)), n)
        assert as_set(job.read("reach"), ["tag"]) == tags
