"""Membership, summary and timeline jobs over the registry and the two activity logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.operators import membership, summaries, timelines
from auditlens.plans import deployment as dep
from auditlens.sources.tables import Tables


def membership_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (member, role) pair for which membership holds, reflexively and through chains of grants."""
    t = Tables(spark, data_dir)
    return membership.membership_closure(t.role_base, t.role_grants, t.server_roles)


def role_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry, group and server flags for every name in the registry or the activity logs."""
    t = Tables(spark, data_dir)
    names = (t.role_base.select(F.col("role_name").alias("name"))
             .unionByName(t.ddl_activity.select(F.col("user_name").alias("name")))
             .unionByName(t.connection_activity.select(F.col("user_name").alias("name"))))
    return membership.role_flags(names, t.role_base, t.role_grants, t.server_roles)


def team_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered user with each registered team they belong to, nested teams included."""
    t = Tables(spark, data_dir)
    return membership.team_members(t.role_base, t.role_grants).orderBy("team_name", "member_name")


def team_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered team with its number of registered members."""
    t = Tables(spark, data_dir)
    return membership.team_summary(t.role_base, t.role_grants)


def user_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per registered user with group flags and a UTC summary of schema changes and connections."""
    t = Tables(spark, data_dir)
    return summaries.user_overview(t.role_base, t.role_grants, t.ddl_activity, t.connection_activity)


def users_by_role(spark: SparkSession, data_dir: str, group: str = "student") -> DataFrame:
    """The user overview restricted to one group ('student', 'instructor' or 'dbmanager')."""
    return summaries.users_by_role(user_overview(spark, data_dir), group)


def user_activity_summary(spark: SparkSession, data_dir: str, tz: str = dep.LOCAL_ZONE,
                          user_pattern: str | None = None) -> DataFrame:
    """Activity summary of every registered user, last times in local time, sorted by name."""
    t = Tables(spark, data_dir)
    return summaries.user_activity_summary(t.role_base, t.ddl_activity, t.connection_activity, tz, user_pattern)


def student_activity_summary(spark: SparkSession, data_dir: str, tz: str = dep.LOCAL_ZONE,
                             user_pattern: str | None = None) -> DataFrame:
    """Local-time activity summary of the current students."""
    t = Tables(spark, data_dir)
    return summaries.student_activity_summary(t.role_base, t.role_grants, t.ddl_activity, t.connection_activity,
                                              tz, user_pattern)


def student_activity_summary_anon(spark: SparkSession, data_dir: str, tz: str = dep.LOCAL_ZONE,
                                  user_pattern: str | None = None) -> DataFrame:
    """Masked student summary: no names, objects stripped of their schema."""
    return summaries.mask_summary(student_activity_summary(spark, data_dir, tz, user_pattern))


def my_activity_summary(spark: SparkSession, data_dir: str, caller: str = dep.CALLER,
                        tz: str = dep.LOCAL_ZONE) -> DataFrame:
    """The calling user's own summary in local time."""
    t = Tables(spark, data_dir)
    return summaries.my_activity_summary(t.role_base, t.ddl_activity, t.connection_activity, caller, tz)


def user_ddl_activity(spark: SparkSession, data_dir: str, tz: str = dep.LOCAL_ZONE,
                      user_pattern: str | None = None) -> DataFrame:
    """Every stored schema change per user, newest first, in local time."""
    return timelines.user_ddl_activity(Tables(spark, data_dir).ddl_activity, tz, user_pattern)


def user_connection_activity(spark: SparkSession, data_dir: str, tz: str = dep.LOCAL_ZONE,
                             user_pattern: str | None = None) -> DataFrame:
    """Every stored connection and disconnection per user, newest first, in local time."""
    return timelines.user_connection_activity(Tables(spark, data_dir).connection_activity, tz, user_pattern)


def user_activity(spark: SparkSession, data_dir: str, tz: str = dep.LOCAL_ZONE) -> DataFrame:
    """The combined local-time timeline of all users."""
    t = Tables(spark, data_dir)
    return timelines.user_activity(t.ddl_activity, t.connection_activity, tz)


def user_activity_for_pattern(spark: SparkSession, data_dir: str, pattern: str = dep.INSTRUCTOR_USER_PATTERN,
                              tz: str = dep.LOCAL_ZONE) -> DataFrame:
    """The combined timeline of the users matching a folded LIKE pattern."""
    t = Tables(spark, data_dir)
    return timelines.user_activity(t.ddl_activity, t.connection_activity, tz, pattern)


def student_activity(spark: SparkSession, data_dir: str, tz: str = dep.LOCAL_ZONE,
                     user_pattern: str | None = None) -> DataFrame:
    """The combined timeline of current students."""
    t = Tables(spark, data_dir)
    return timelines.student_activity(t.ddl_activity, t.connection_activity, t.role_base, t.role_grants, tz, user_pattern)


def student_activity_anon(spark: SparkSession, data_dir: str, tz: str = dep.LOCAL_ZONE,
                          user_pattern: str | None = None) -> DataFrame:
    """Masked student timeline."""
    t = Tables(spark, data_dir)
    return timelines.student_activity_anon(t.ddl_activity, t.connection_activity, t.role_base, t.role_grants, tz, user_pattern)


def my_ddl_activity(spark: SparkSession, data_dir: str, caller: str = dep.CALLER, tz: str = dep.LOCAL_ZONE) -> DataFrame:
    return timelines.my_ddl_activity(Tables(spark, data_dir).ddl_activity, caller, tz)


def my_connection_activity(spark: SparkSession, data_dir: str, caller: str = dep.CALLER,
                           tz: str = dep.LOCAL_ZONE) -> DataFrame:
    return timelines.my_connection_activity(Tables(spark, data_dir).connection_activity, caller, tz)


def my_activity(spark: SparkSession, data_dir: str, caller: str = dep.CALLER, tz: str = dep.LOCAL_ZONE) -> DataFrame:
    t = Tables(spark, data_dir)
    return timelines.my_activity(t.ddl_activity, t.connection_activity, caller, tz)


def daily_activity_counts(spark: SparkSession, data_dir: str, tz: str = dep.LOCAL_ZONE) -> DataFrame:
    """Schema changes, connections and disconnections per user and local day."""
    t = Tables(spark, data_dir)
    return summaries.daily_activity_counts(t.ddl_activity, t.connection_activity, tz)


def daily_active_users_approx(spark: SparkSession, data_dir: str, tz: str = dep.LOCAL_ZONE) -> DataFrame:
    """Estimated distinct active users per local day (HyperLogLog++), with exact row counts."""
    t = Tables(spark, data_dir)
    return summaries.daily_active_users_approx(t.ddl_activity, t.connection_activity, tz)


def removed_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity still stored for names that are no longer registered."""
    t = Tables(spark, data_dir)
    return summaries.removed_user_activity(t.role_base, t.ddl_activity, t.connection_activity)


def team_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team: members, schema changes in the team schema, active members, last change."""
    t = Tables(spark, data_dir)
    return summaries.team_activity_summary(t.role_base, t.role_grants, t.ddl_activity)


def inactive_students(spark: SparkSession, data_dir: str, since=dep.INACTIVE_SINCE) -> DataFrame:
    """Current students with no schema change and no connection since ``since``."""
    t = Tables(spark, data_dir)
    return summaries.inactive_students(t.role_base, t.role_grants, t.ddl_activity, t.connection_activity, since)
