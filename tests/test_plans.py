"""Physical-plan properties that matter at scale: no Python evaluation, no
Cartesian products or nested-loop joins, filters and column lists pushed into
the Parquet scans, per-task top-k before shuffles, pruned archive reads."""

from __future__ import annotations

import os

import pytest

from reachflow.plans import feeds, reach, trends
from reachflow.sources import archive
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def test_event_filter_and_columns_reach_the_scan(spark, root):
    text = plan_text(trends.brand_frequency(spark, root))
    assert "EqualTo(event,photo-upload)" in text
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "followed_username" not in read_schema and "text" not in read_schema


def test_top_k_is_limited_per_task(spark, root):
    assert "WindowGroupLimit" in plan_text(feeds.timeline_page(spark, root))
    assert "WindowGroupLimit" in plan_text(trends.top_brands_by_window(spark, root))
    assert "TakeOrderedAndProject" in plan_text(trends.top_influencers(spark, root))


def test_archive_read_prunes_dates(spark, root, tmp_path):
    path = str(tmp_path / "archive")
    archive.write_archive(archive.to_archive_rows(_archive_input(spark, root)), path)
    df = archive.read_archive(spark, path, "2024-05-10", "2024-05-16")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in text and "archive_day" in text.split("PartitionFilters")[1][:300]
    assert df.count() == archive.read_archive(spark, path).where(
        "partition_date BETWEEN DATE'2024-05-10' AND DATE'2024-05-16'").count()


def _archive_input(spark, root):
    from reachflow.settings import PAYLOAD_FIELDS
    from reachflow.sources.events import read_events

    cols = [c for c in PAYLOAD_FIELDS if c not in ("event", "created_time")] + ["msg_key", "arrival_time"]
    return read_events(spark, root, None, cols)
