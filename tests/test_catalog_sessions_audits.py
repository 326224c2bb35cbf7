"""Catalog, session and audit jobs against their reference SQL over the sf0.01 tables."""

import pytest

from auditlens.plans import audits, catalog, reference_sql, sessions

JOBS = {
    "owned_objects": (catalog, None),
    "orphan_objects": (catalog, None),
    "student_tables": (catalog, [(0, False), (1, False), (2, False)]),
    "student_table_count": (catalog, None),
    "list_tables": (catalog, None),
    "describe_tables": (catalog, [(0, False), (1, False), (3, False)]),
    "open_sessions": (sessions, None),
    "connection_limit_audit": (sessions, None),
    "stray_sessions": (sessions, None),
    "session_durations": (sessions, None),
    "connection_limit_breaches": (sessions, None),
    "schema_drop_audit": (audits, None),
    "schema_access_report": (audits, None),
    "registry_consistency_audit": (audits, None),
    "activity_batch_validate": (audits, None),
}


def test_quantiles_within_rank_error(spark, data_dir):
    """Each estimate is a duration whose rank lies within 1% of the group size of the target rank."""
    durations = sessions_durations_by_app(spark, data_dir)
    est = sessions.session_duration_quantiles_approx(spark, data_dir).collect()
    assert est
    for row in est:
        values = sorted(durations[row["application_name"]])
        n = len(values)
        assert row["sessions"] == n
        for q, got in ((0.5, row["p50_seconds"]), (0.95, row["p95_seconds"])):
            ranks = [i for i, v in enumerate(values) if abs(v - got) < 1e-9]
            assert ranks, f"{got} is not a duration of the group"
            target = q * n
            assert min(abs(r - target) for r in ranks) <= max(1.0, 0.01 * n) + 1


def sessions_durations_by_app(spark, data_dir):
    from auditlens.operators import sessions as ops
    from auditlens.sources.tables import Tables
    out = {}
    for r in ops.session_durations(Tables(spark, data_dir).connection_activity).collect():
        out.setdefault(r["application_name"], []).append(r["duration_seconds"])
    return out


def test_breach_periods_touching_end_to_end_are_one_and_open_ended_ones_have_no_end(spark):
    import datetime as dt
    from auditlens.operators import sessions as ops
    t = dt.datetime(2024, 1, 1, 9)
    h = dt.timedelta(hours=1)
    rows = [("s", f"a{i}", t, t + 2 * h) for i in range(5)]          # five sessions 9:00-11:00
    rows += [("s", f"b{i}", t + 2 * h, t + 4 * h) for i in range(5)]  # five more start as those end
    rows += [("s", "c0", t + 3 * h, None)]                            # one never ends: peak 6 at 12:00
    rows += [("s", f"d{i}", t + 10 * h, None) for i in range(4)]      # later, with c0 open: 5 from 19:00 on
    intervals = spark.createDataFrame(rows, "user_name string, session_id string, opened_at timestamp_ntz, "
                                            "closed_at timestamp_ntz")
    got = sorted(tuple(r) for r in ops.connection_limit_breaches(intervals).collect())
    assert got == [("s", t, t + 4 * h, 6), ("s", t + 10 * h, None, 5)]
