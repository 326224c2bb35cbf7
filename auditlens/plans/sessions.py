"""Session jobs over the stored connection log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlens.config import CONNECTION_LIMIT
from auditlens.operators import membership, sessions
from auditlens.plans import deployment as dep
from auditlens.sources.tables import Tables


def open_sessions(spark: SparkSession, data_dir: str, as_of=dep.AUDIT_AS_OF) -> DataFrame:
    """Sessions open at ``as_of`` according to the stored connection log."""
    return sessions.open_sessions(Tables(spark, data_dir).connection_activity, as_of)


def connection_limit_audit(spark: SparkSession, data_dir: str, as_of=dep.AUDIT_AS_OF,
                           limit: int = CONNECTION_LIMIT) -> DataFrame:
    """Per student: sessions open at ``as_of``, the oldest start, and whether the limit is reached."""
    t = Tables(spark, data_dir)
    return sessions.connection_limit_audit(sessions.open_sessions(t.connection_activity, as_of),
                                           membership.students(t.role_base, t.role_grants), limit)


def stray_sessions(spark: SparkSession, data_dir: str, as_of=dep.AUDIT_AS_OF,
                   threshold_hours: float = dep.STRAY_SESSION_HOURS) -> DataFrame:
    """Students' sessions open at ``as_of`` for longer than the threshold."""
    t = Tables(spark, data_dir)
    return sessions.stray_sessions(sessions.open_sessions(t.connection_activity, as_of),
                                   membership.students(t.role_base, t.role_grants), as_of, threshold_hours)


def session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session with a connection and a disconnection, and how long it lasted."""
    return sessions.session_durations(Tables(spark, data_dir).connection_activity).drop("application_name")


def session_duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile session length per application."""
    durations = sessions.session_durations(Tables(spark, data_dir).connection_activity)
    return sessions.session_duration_quantiles(durations)


def connection_limit_breaches(spark: SparkSession, data_dir: str, limit: int = CONNECTION_LIMIT) -> DataFrame:
    """Every period in which a student held at least ``limit`` sessions at once."""
    t = Tables(spark, data_dir)
    studs = membership.students(t.role_base, t.role_grants)
    intervals = sessions.session_intervals(t.connection_activity).join(studs, "user_name", "left_semi")
    return sessions.connection_limit_breaches(intervals, limit)
