"""Every job that has a DuckDB statement beside it (``NAME_SQL`` next to
``name``) must return the same rows as that statement over the same tables,
on the smallest scale and on the table copy with nulls, repeats and
duplicate keys."""

from __future__ import annotations

import os

import pytest

import oracle
from reachflow.plans import  reach


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_estimated_brand_reach_tolerance(spark, data_root, scale):
    """Same rows and counts as the exact flagship; reach within the stated error."""
    root = os.path.join(data_root, scale)
    key = ["window_start", "tag"]
    est = reach.brand_reach_approx(spark, root).withColumnRenamed("reach", "est")
    exact = reach.brand_reach(spark, root)
    rows = est.join(exact, key + ["comment_frequency", "like_frequency"], "full_outer").collect()
    assert rows and all(r["est"] is not None and r["reach"] is not None for r in rows)
    errors = [abs(r["est"] - r["reach"]) / r["reach"] for r in rows]
    assert max(errors) <= 0.25 and sum(errors) / len(errors) <= 0.05 and min(r["est"] for r in rows) >= 1
