"""What instructors ask of the logs: work by session, tables at a deadline, errors and failed logins, effects of
team changes, and log lines whose time cannot be trusted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.config import PLACEHOLDER_SESSION
from auditlens.functions.times import ntz_literal, parse_log_time, to_local
from auditlens.operators import audits

FAILED_LOGIN = "28P01"
CREATES = ("CREATE TABLE", "CREATE TABLE AS", "SELECT INTO")


def session_work(connection_activity: DataFrame, ddl_activity: DataFrame) -> DataFrame:
    """Per (session, user) of either log: when it was connected and what schema work falls in and out of that time.

    Work before the earliest connection or after the latest disconnection, or in a session without a logged
    connection, is ``unmatched_ddl_count``. A session without a disconnection has no end. The placeholder
    session of migrated rows is left out.
    """
    def of_session(rows: DataFrame) -> DataFrame:
        return rows.where(~F.col("session_id").eqNullSafe(F.lit(PLACEHOLDER_SESSION)))

    def when_type(kind: str) -> Column:
        return F.when(F.col("activity_type") == kind, F.col("activity_at_utc"))

    connected = (of_session(connection_activity).groupBy(F.col("session_id").alias("_session"), F.col("user_name").alias("_user"))
                 .agg(F.min(when_type("C")).alias("connected_at"), F.max(when_type("D")).alias("disconnected_at")))
    work = of_session(ddl_activity).select("session_id", "user_name", F.col("statement_started_at_utc").alias("_at"),
                                           F.lit(1).alias("_work"))
    same = F.col("_session").eqNullSafe(F.col("session_id")) & F.col("_user").eqNullSafe(F.col("user_name"))
    rows = connected.join(work, same, "full")
    known = F.col("_work").isNull() | F.col("connected_at").isNotNull()
    outside = ~known | (F.col("_at") < F.col("connected_at")) | (F.col("_at") > F.col("disconnected_at"))
    return (rows.groupBy(F.coalesce("session_id", "_session").alias("session_id"),
                         F.coalesce("user_name", "_user").alias("user_name"))
            .agg(F.min("connected_at").alias("connected_at"), F.max("disconnected_at").alias("disconnected_at"),
                 F.count("_work").alias("ddl_count"), F.min("_at").alias("first_ddl_at"), F.max("_at").alias("last_ddl_at"),
                 F.count_if(F.col("_work").isNotNull() & outside).alias("unmatched_ddl_count")))


def tables_at(ddl_activity: DataFrame, deadline) -> DataFrame:
    """The tables that existed at ``deadline`` by the schema-change log, who made them and when they last changed.

    A table exists if it was created later than it, or its schema, was last dropped. Renames are not followed.
    """
    rows = ddl_activity.where(F.col("statement_started_at_utc") < ntz_literal(deadline)).select(
        F.upper("ddl_operation").alias("_operation"), "ddl_object", "user_name", F.col("statement_started_at_utc").alias("_at"),
        F.substring_index("ddl_object", ".", 1).alias("schema_name"))
    at = lambda *operations: F.when(F.col("_operation").isin(*operations), F.col("_at"))
    created = F.col("_operation").isin(*CREATES)
    # the latest creation, and of several at that time the smallest user
    until_end = ntz_literal("9999-12-31 00:00:00") - F.col("_at")
    latest = F.min(F.when(created, F.struct(until_end.alias("_order"), "user_name", "_at")))
    tables = (rows.where(F.contains("ddl_object", F.lit(".")) & (F.col("_operation") != "DROP SCHEMA"))
              .groupBy("schema_name", F.expr("substr(ddl_object, instr(ddl_object, '.') + 1)").alias("table_name"))
              .agg(latest.alias("_made"), F.max(at("DROP TABLE")).alias("_dropped"),
                   F.max(at(*CREATES, "ALTER TABLE")).alias("last_changed_at"))
              .where("_made IS NOT NULL"))
    schemas = rows.where("_operation = 'DROP SCHEMA'").groupBy("schema_name").agg(F.max("_at").alias("_schema_dropped"))
    ended = F.greatest("_dropped", "_schema_dropped")
    return (tables.join(schemas, "schema_name", "left").where(ended.isNull() | (F.col("_made._at") > ended))
            .select("schema_name", "table_name", F.col("_made.user_name").alias("created_by"),
                    F.col("_made._at").alias("created_at"), "last_changed_at"))


def student_errors(lines: DataFrame, students: DataFrame, database: str) -> DataFrame:
    """Per (student, error code): how many errors, in how many sessions, and the latest time (UTC).

    A line logged twice is one error; lines without a number are one each. Errors whose time cannot be read count.
    """
    errors = (lines.where((F.col("database_name") == database) & (F.col("error_severity") == "ERROR"))
              .groupBy("user_name", "sql_state_code", "session_id", "session_line_num")
              .agg(F.count("*").alias("_rows"), F.max(parse_log_time("log_time")).alias("_at")))
    return (errors.groupBy("user_name", "sql_state_code")
            .agg(F.sum(F.when(F.col("session_line_num").isNull(), F.col("_rows")).otherwise(1)).alias("error_count"),
                 F.count_distinct("session_id").alias("session_count"), F.max("_at").alias("last_error_at"))
            .join(students.select("user_name"), "user_name", "left_semi"))


def failing_logins(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Users who failed to log in since their last success (or never succeeded): how often, since when, until when."""
    failed, success = F.col("sql_state_code") == FAILED_LOGIN, F.col("message").startswith("connection authorized")
    attempts = (lines.where(failed | success)
                .select("user_name", "session_id", F.coalesce(failed, F.lit(False)).alias("_failed"),
                        parse_log_time("log_time").alias("_at"))
                .where(F.col("_at").isNotNull()))
    last = (attempts.where(~F.col("_failed")).groupBy(F.col("user_name").alias("_user"))
            .agg(F.max("_at").alias("last_success_at")))
    later = (attempts.where("_failed").join(last, F.col("user_name") == F.col("_user"), "left")
             .where(F.col("last_success_at").isNull() | (F.col("_at") > F.col("last_success_at"))))
    return (later.groupBy("user_name")
            .agg(F.count_distinct("session_id").alias("failed_attempts"), F.min("_at").alias("first_failed_at"),
                 F.max("_at").alias("last_failed_at"), F.max("last_success_at").alias("last_success_at"))
            .join(users.select(F.col("role_name").alias("user_name")), "user_name", "left_semi"))


def wrong_time_zones(logs: list[DataFrame], tz: str, summer: tuple[str, int], winter: tuple[str, int]) -> DataFrame:
    """Log lines whose zone abbreviation was not in force at their time, with the one that was.

    ``summer`` and ``winter`` are the abbreviations of ``tz`` and their offsets from UTC in hours. Lines with
    another zone, or a time that cannot be read, are not judged.
    """
    columns = ["log_file", "session_id", "session_line_num", "log_time"]
    zone = F.regexp_extract("log_time", "([A-Z]+)$", 1)
    lines = reduce(DataFrame.unionByName, (log.select(*columns) for log in logs)).where(zone.isin(summer[0], winter[0]))
    at = parse_log_time("log_time")
    in_force = lambda name, hours: to_local(at, tz) == F.timestamp_add("HOUR", F.lit(hours), at)
    expected = F.when(in_force(*summer), summer[0]).when(in_force(*winter), winter[0])
    return lines.withColumn("expected_zone", expected).where(F.col("expected_zone") != zone)


def schema_access_changes(role_base: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """(user, schema) pairs whose intended access differs between two sets of role grants; null is no access."""
    access = [audits.schema_access_report(role_base, grants).withColumnRenamed("access", name)
              for grants, name in ((before, "access_before"), (after, "access_after"))]
    return (access[0].join(access[1], ["user_name", "schema_name"], "full")
            .where(~F.col("access_before").eqNullSafe(F.col("access_after"))))
