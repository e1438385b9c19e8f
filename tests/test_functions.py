"""Column functions against brute-force Python versions."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reachflow.functions.text import rate
from reachflow.functions.time import last_tick_start, parse_event_time, shared_window_starts, tick_of, utc_text

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
times = st.integers(min_value=1_700_000_000, max_value=1_700_002_000)


def brute_shared(t1: int, t2: int, length: int = 360, slide: int = 90) -> list[int]:
    lo = min(t1, t2) // slide - length // slide - 2
    hi = max(t1, t2) // slide + 2
    return [k for k in range(lo, hi + 1) if k * slide <= t1 < k * slide + length and k * slide <= t2 < k * slide + length]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(times, times), min_size=1, max_size=40))
def test_shared_windows_match_enumeration(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long").select(
        "a", "b", shared_window_starts(F.timestamp_seconds("a"), F.timestamp_seconds("b")).alias("k")
    )
    for r in df.collect():
        assert list(r["k"]) == brute_shared(r["a"], r["b"])


@settings(max_examples=10, deadline=None)
@given(st.lists(times, min_size=1, max_size=40))
def test_ticks_and_text_round_trip(spark, secs):
    df = spark.createDataFrame([(s,) for s in secs], "s long").select(
        "s",
        tick_of(F.timestamp_seconds("s")).alias("tick"),
        utc_text(F.timestamp_seconds("s")).alias("text"),
        last_tick_start(F.timestamp_seconds(F.col("s"))).alias("last"),
    )
    for r in df.collect():
        s = r["s"]
        assert r["tick"] == s // 90
        assert r["text"] == (EPOCH + dt.timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S")
    parsed = spark.createDataFrame([(t,) for t in [r["text"] for r in df.collect()]], "t string").select(
        F.unix_seconds(parse_event_time("t")).alias("s")
    )
    assert sorted(r["s"] for r in parsed.collect()) == sorted(secs)


def test_parse_event_time_rejects_other_forms(spark):
    # Made-up created_time values in forms producers should not send.
    bad = ["2024-05-16 01:25", "2024-05-06T23:08:49Z", "28/05/2024 08:24:08", "2024-02-30 00:00:00", "", None,
           " 2024-05-01 00:00:00", "2024-5-01 00:00:00"]
    df = spark.createDataFrame([(b,) for b in bad], "t string").select(parse_event_time("t").alias("e"))
    assert all(r["e"] is None for r in df.collect())


def test_rates_round_exact_halves_up(spark):
    """Every count and reach up to 4,000 whose rate ends in an exact half of the last digit."""
    ties = [(n, r) for r in range(1, 4001) for n in range(r) if n * 2_000_000 % r == 0 and n * 2_000_000 // r % 2]
    rows = spark.createDataFrame([*ties, (1, 3), (5, 0), (None, 4), (2, None)], "n long, reach long")
    got = {(r["n"], r["reach"]): r["rate"] for r in rows.withColumn("rate", rate("n", "reach")).collect()}
    assert got[23, 640] == 3.5938 and got[1, 3] == 33.3333
    assert got[5, 0] is None and got[None, 4] is None and got[2, None] is None
    assert all(got[n, r] == (n * 2_000_000 // r + 1) // 2 / 10_000 for n, r in ties)
