"""Teaching jobs: work by session, tables at a deadline, errors, failed logins, team changes and log time zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlens.operators import membership, registry, teaching
from auditlens.plans import deployment as dep
from auditlens.sources.tables import Tables


def session_work_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What schema work each user did in each session, and work outside any logged connection."""
    t = Tables(spark, data_dir)
    return teaching.session_work(t.connection_activity, t.ddl_activity)


def tables_at_deadline(spark: SparkSession, data_dir: str, deadline=dep.DEADLINE) -> DataFrame:
    """Tables that existed at an assignment's deadline, who made them and when they last changed."""
    return teaching.tables_at(Tables(spark, data_dir).ddl_activity, deadline)


def student_error_report(spark: SparkSession, data_dir: str, database: str = dep.COURSE_DATABASE) -> DataFrame:
    """Which SQL errors each student runs into, how often, and when last."""
    t = Tables(spark, data_dir)
    return teaching.student_errors(t.server_log, membership.students(t.role_base, t.role_grants), database)


def password_reset_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered users who keep failing to log in since their last success."""
    t = Tables(spark, data_dir)
    return teaching.failing_logins(t.server_log, membership.registered_users(t.role_base))


def log_time_zone_audit(spark: SparkSession, data_dir: str, tz: str = dep.LOCAL_ZONE) -> DataFrame:
    """Lines of the current and the archived log whose time is an hour off because of a wrong zone abbreviation."""
    t = Tables(spark, data_dir)
    return teaching.wrong_time_zones([t.server_log, t.archived_log_lines], tz, dep.SUMMER_ZONE, dep.WINTER_ZONE)


def team_schema_access_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which users would gain or lose access to which schemas if the team requests were applied."""
    t = Tables(spark, data_dir)
    after = registry.change_teams(t.team_requests, t.role_base, t.role_grants, t.catalog_objects).role_grants.checkpoint()
    return teaching.schema_access_changes(t.role_base, t.role_grants, after)
