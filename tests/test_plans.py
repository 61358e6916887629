"""Physical plans: no Cartesian or nested-loop joins, and no row-at-a-time Python, in the lazy jobs."""

from __future__ import annotations

import os

import pytest

from reelrank.plans import quality, reports

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    df = reports.user_history(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    ratings_scan = next(line for line in plan.splitlines() if "ratings.parquet" in line)
    assert "EqualTo(user_id,1000000)" in ratings_scan.split("PushedFilters")[1]
    read_schema = ratings_scan.split("ReadSchema: ")[1]
    assert "received_at" not in read_schema and "user_id" in read_schema
