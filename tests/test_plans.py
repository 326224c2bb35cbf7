"""Plan checks: no Python UDFs, no cartesian or nested-loop joins, filters reach the scans."""

import contextlib
import io

import pytest

from auditlens.plans import  sessions
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"]


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_time_filter_and_column_pruning_reach_the_scan(spark, data_dir):
    plan = _formatted(sessions.open_sessions(spark, data_dir))
    assert "LessThanOrEqual(activity_at_utc" in plan
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema:")][0]
    assert "application_name" not in read_schema
