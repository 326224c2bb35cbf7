"""Activity timelines: schema changes, connections and both, per user, newest first, in local time.

The timelines read the logs alone, so removed users still show; the student variants keep
only current students with a semi-join. Sorting happens once, at the end of each report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.names import fold_text, matches_like
from auditlens.functions.text import strip_schema
from auditlens.functions.times import to_local
from auditlens.operators import membership

TIMELINE_COLUMNS = ["user_name", "activity_at", "activity_type", "session_id", "application_name",
                    "ddl_operation", "ddl_object"]


def _pattern(df: DataFrame, user_pattern: str | None) -> DataFrame:
    if user_pattern is None:
        return df
    return df.where(matches_like("user_name", fold_text(user_pattern)))


def ddl_rows(ddl_activity: DataFrame, tz: str = "UTC", user_pattern: str | None = None) -> DataFrame:
    """Unsorted schema-change rows: user_name, statement_started_at (local), session_id, operation, object."""
    return _pattern(ddl_activity, user_pattern).select(
        "user_name", to_local("statement_started_at_utc", tz).alias("statement_started_at"), "session_id",
        "ddl_operation", "ddl_object")


def connection_rows(connection_activity: DataFrame, tz: str = "UTC", user_pattern: str | None = None) -> DataFrame:
    """Unsorted connection rows with a readable type ('Connection' or 'Disconnection')."""
    kind = (F.when(F.col("activity_type") == "C", "Connection")
            .when(F.col("activity_type") == "D", "Disconnection"))
    return _pattern(connection_activity, user_pattern).select(
        "user_name", to_local("activity_at_utc", tz).alias("activity_at"), kind.alias("activity_type"),
        "session_id", "application_name")


def activity_rows(ddl_activity: DataFrame, connection_activity: DataFrame, tz: str = "UTC",
                  user_pattern: str | None = None) -> DataFrame:
    """Unsorted combined timeline in the seven timeline columns; duplicates kept."""
    ddl = ddl_rows(ddl_activity, tz, user_pattern).select(
        "user_name", F.col("statement_started_at").alias("activity_at"), F.lit("DDL Query").alias("activity_type"),
        "session_id", F.lit(None).cast("string").alias("application_name"), "ddl_operation", "ddl_object")
    conn = connection_rows(connection_activity, tz, user_pattern).select(
        "user_name", "activity_at", "activity_type", "session_id", "application_name",
        F.lit(None).cast("string").alias("ddl_operation"), F.lit(None).cast("string").alias("ddl_object"))
    return ddl.unionByName(conn)


def user_ddl_activity(ddl_activity: DataFrame, tz: str = "UTC", user_pattern: str | None = None) -> DataFrame:
    return ddl_rows(ddl_activity, tz, user_pattern).orderBy("user_name", F.desc("statement_started_at"))


def user_connection_activity(connection_activity: DataFrame, tz: str = "UTC",
                             user_pattern: str | None = None) -> DataFrame:
    return connection_rows(connection_activity, tz, user_pattern).orderBy("user_name", F.desc("activity_at"))


def user_activity(ddl_activity: DataFrame, connection_activity: DataFrame, tz: str = "UTC",
                  user_pattern: str | None = None) -> DataFrame:
    return activity_rows(ddl_activity, connection_activity, tz, user_pattern).orderBy(
        "user_name", F.desc("activity_at"))


def student_activity(ddl_activity: DataFrame, connection_activity: DataFrame, role_base: DataFrame,
                     role_grants: DataFrame, tz: str = "UTC", user_pattern: str | None = None) -> DataFrame:
    """The combined timeline of current students only."""
    studs = membership.students(role_base, role_grants)
    rows = activity_rows(ddl_activity.join(studs, "user_name", "left_semi"),
                         connection_activity.join(studs, "user_name", "left_semi"), tz, user_pattern)
    return rows.orderBy("user_name", F.desc("activity_at"))


def student_activity_anon(ddl_activity: DataFrame, connection_activity: DataFrame, role_base: DataFrame,
                          role_grants: DataFrame, tz: str = "UTC", user_pattern: str | None = None) -> DataFrame:
    """Student timeline without names, objects cut after their first dot. Masking, not anonymity."""
    studs = membership.students(role_base, role_grants)
    rows = activity_rows(ddl_activity.join(studs, "user_name", "left_semi"),
                         connection_activity.join(studs, "user_name", "left_semi"), tz, user_pattern)
    return (rows.orderBy("user_name", F.desc("activity_at"))
            .select("activity_at", "activity_type", "session_id", "application_name", "ddl_operation",
                    strip_schema("ddl_object").alias("ddl_object")))


def my_ddl_activity(ddl_activity: DataFrame, caller: str, tz: str = "UTC") -> DataFrame:
    """The caller's schema changes (exact name match), newest first."""
    return (ddl_rows(ddl_activity.where(F.col("user_name") == F.lit(caller)), tz)
            .orderBy(F.desc("statement_started_at")).drop("user_name"))


def my_connection_activity(connection_activity: DataFrame, caller: str, tz: str = "UTC") -> DataFrame:
    return (connection_rows(connection_activity.where(F.col("user_name") == F.lit(caller)), tz)
            .orderBy(F.desc("activity_at")).drop("user_name"))


def my_activity(ddl_activity: DataFrame, connection_activity: DataFrame, caller: str, tz: str = "UTC") -> DataFrame:
    rows = activity_rows(ddl_activity.where(F.col("user_name") == F.lit(caller)),
                         connection_activity.where(F.col("user_name") == F.lit(caller)), tz)
    return rows.orderBy(F.desc("activity_at")).drop("user_name")
