"""Session reports over the stored connection log: open sessions, durations, limit breaches.

A session is identified by its session id. Connection rows ('C') open it and disconnection
rows ('D') close it; the placeholder session of migrated rows is never a real session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.config import CONNECTION_LIMIT, PLACEHOLDER_SESSION
from auditlens.functions.text import pid_from_session
from auditlens.functions.times import ntz_literal
from auditlens.session import checkpoint_root


def _real(connection_activity: DataFrame) -> DataFrame:
    return connection_activity.where(F.col("session_id") != PLACEHOLDER_SESSION)


def open_sessions(connection_activity: DataFrame, as_of) -> DataFrame:
    """Sessions open at ``as_of``: a 'C' at or before it and no 'D' of that session at or before it.

    One row per session: user and start from its earliest 'C' row, and the pid decoded from the id.
    """
    rows = _real(connection_activity).where(F.col("activity_at_utc") <= ntz_literal(as_of))
    agg = rows.groupBy("session_id").agg(
        F.min(F.when(F.col("activity_type") == "C",
                     F.struct(F.col("activity_at_utc").alias("at"), F.col("user_name").alias("user")))).alias("_c"),
        F.bool_or(F.col("activity_type") == "D").alias("_closed"))
    return (agg.where(F.col("_c").isNotNull() & ~F.col("_closed"))
            .select(F.col("_c.user").alias("user_name"), "session_id", pid_from_session("session_id").alias("pid"),
                    F.col("_c.at").alias("session_started_at")))


def connection_limit_audit(open_now: DataFrame, student_names: DataFrame, limit: int = CONNECTION_LIMIT) -> DataFrame:
    """Per student with open sessions: how many, the oldest start, and whether the limit is reached."""
    return (open_now.join(student_names.select("user_name"), "user_name", "left_semi")
            .groupBy("user_name")
            .agg(F.count(F.lit(1)).alias("open_sessions"), F.min("session_started_at").alias("oldest_start"))
            .withColumn("at_limit", F.col("open_sessions") >= limit))


def stray_sessions(open_now: DataFrame, student_names: DataFrame, as_of, threshold_hours: float) -> DataFrame:
    """Students' sessions open at ``as_of`` for more than ``threshold_hours``, with their open-session count."""
    mine = open_now.join(student_names.select("user_name"), "user_name", "left_semi")
    counts = mine.groupBy("user_name").agg(F.count(F.lit(1)).alias("open_sessions"))
    hours = F.timestamp_diff("MICROSECOND", F.col("session_started_at"), ntz_literal(as_of)) / F.lit(3_600_000_000.0)
    return (mine.withColumn("open_hours", hours)
            .where(F.col("open_hours") > F.lit(threshold_hours))
            .join(counts, "user_name")
            .select("user_name", "session_id", "pid", "session_started_at", "open_hours", "open_sessions"))


def session_durations(connection_activity: DataFrame) -> DataFrame:
    """Sessions with both a 'C' and a 'D' row: earliest connect, latest disconnect, seconds between."""
    c = F.col("activity_type") == "C"
    d = F.col("activity_type") == "D"
    agg = _real(connection_activity).groupBy("session_id").agg(
        F.min(F.when(c, F.struct(F.col("activity_at_utc").alias("at"), F.col("user_name").alias("user"))))
        .alias("_c"),
        F.max(F.when(d, F.col("activity_at_utc"))).alias("disconnected_at"),
        F.max(F.when(d, F.struct(F.col("activity_at_utc").alias("at"),
                                 F.col("application_name").alias("app")))).alias("_d"))
    seconds = F.timestamp_diff("MICROSECOND", F.col("_c.at"), F.col("disconnected_at")) / F.lit(1_000_000.0)
    return (agg.where(F.col("_c").isNotNull() & F.col("disconnected_at").isNotNull())
            .select(F.col("_c.user").alias("user_name"), "session_id", F.col("_c.at").alias("connected_at"),
                    "disconnected_at", seconds.alias("duration_seconds"), F.col("_d.app").alias("application_name")))


def session_duration_quantiles(durations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per application: exact session count and approximate median and 95th percentile durations.

    ``percentile_approx`` keeps a bounded-size quantile summary per group and merges the
    partial summaries, so no group is ever collected whole; the rank error is at most
    1/``accuracy`` of the group size, and the values returned are durations that occur.
    """
    q = F.percentile_approx("duration_seconds", [0.5, 0.95], accuracy)
    return (durations.groupBy("application_name")
            .agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
            .select("application_name", "sessions", F.col("_q")[0].cast("double").alias("p50_seconds"),
                    F.col("_q")[1].cast("double").alias("p95_seconds")))


def session_intervals(connection_activity: DataFrame) -> DataFrame:
    """Per real session with a 'C' row: user, opened_at = earliest 'C', closed_at = latest 'D' or null."""
    c = F.col("activity_type") == "C"
    d = F.col("activity_type") == "D"
    agg = _real(connection_activity).groupBy("session_id").agg(
        F.min(F.when(c, F.struct(F.col("activity_at_utc").alias("at"), F.col("user_name").alias("user"))))
        .alias("_c"),
        F.max(F.when(d, F.col("activity_at_utc"))).alias("closed_at"))
    return (agg.where(F.col("_c").isNotNull())
            .select(F.col("_c.user").alias("user_name"), "session_id", F.col("_c.at").alias("opened_at"),
                    "closed_at"))


def day_offsets(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Per (key, ``_day``): the sum of ``value`` over the key's earlier days, as ``out``.

    One row per key and day, so the window that orders a key's days is small even for a key
    holding a large share of all rows.
    """
    totals = df.groupBy(key, "_day").agg(F.sum(value).alias("_day_total"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(key, "_day", F.coalesce(F.sum("_day_total").over(earlier), F.lit(0)).alias(out))


def running_sum(df: DataFrame, key: str, order: str, value: str, out: str) -> DataFrame:
    """Inclusive running sum of ``value`` per ``key`` in ``order``, without one task per key.

    A plain window partitioned by ``key`` sends every row of a key to one task, so one very
    active key would serialise the job. Here rows are bucketed by the calendar day of
    ``order``: per-day totals give each day its starting offset, and the running sum inside a
    day runs in a window partitioned by (key, day), which spreads a hot key over as many tasks
    as it has days. ``order`` must be unique within a key.
    """
    with_day = df.withColumn("_day", F.to_date(F.col(order)))
    within = Window.partitionBy(key, "_day").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (with_day.join(day_offsets(with_day, key, value, "_offset"), [key, "_day"])
            .withColumn(out, F.col("_offset") + F.sum(value).over(within))
            .drop("_day", "_offset"))


def connection_limit_breaches(intervals: DataFrame, limit: int = CONNECTION_LIMIT) -> DataFrame:
    """Maximal periods in which a user held at least ``limit`` sessions at once.

    Sessions are half-open [opened_at, closed_at); one that never closes stays open. Each
    contributes +1 at its start and -1 at its end, netted per (user, instant), so a session
    ending exactly when another starts does not break a period. The running sum gives the open
    count after each instant; a period starts where the count rises to the limit and ends
    where it falls below it (``breach_end`` null if it never does). Periods are numbered by a
    running count of starts, so one aggregation per (user, period) finds its start, its end
    and ``peak_sessions``, the highest count inside it.
    """
    live = intervals.where(F.col("closed_at").isNull() | (F.col("closed_at") > F.col("opened_at")))
    ev = (live.select("user_name", F.col("opened_at").alias("at"), F.lit(1).alias("delta"))
          .unionByName(live.where(F.col("closed_at").isNotNull())
                       .select("user_name", F.col("closed_at").alias("at"), F.lit(-1).alias("delta"))))
    # one shuffle by (user, day): the netting, the day totals and the in-day window all reuse it
    net = (ev.withColumn("_day", F.to_date("at")).repartition("user_name", "_day")
           .groupBy("user_name", "_day", "at").agg(F.sum("delta").cast("bigint").alias("delta"))
           .where("delta <> 0"))
    within = Window.partitionBy("user_name", "_day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    before = F.col("open_count") - F.col("delta")
    checkpoint_root(intervals.sparkSession)
    # one pass per (user, day): open count, period start and end flags, starts so far that day;
    # materialised because the day totals of starts and the final aggregation both read it
    counted = (net.join(day_offsets(net, "user_name", "delta", "_open_before"), ["user_name", "_day"])
               .withColumn("open_count", F.col("_open_before") + F.sum("delta").over(within))
               .withColumn("is_start", ((F.col("open_count") >= limit) & (before < limit)).cast("int"))
               .withColumn("is_end", ((F.col("open_count") < limit) & (before >= limit)).cast("int"))
               .withColumn("_starts_today", F.sum("is_start").over(within))
               .checkpoint())
    numbered = (counted.join(day_offsets(counted, "user_name", "is_start", "_starts_before"), ["user_name", "_day"])
                .withColumn("breach_no", F.col("_starts_before") + F.col("_starts_today")))
    per = (numbered.where(F.col("breach_no") > 0).groupBy("user_name", "breach_no")
           .agg(F.min(F.when(F.col("is_start") == 1, F.col("at"))).alias("breach_start"),
                F.min(F.when(F.col("is_end") == 1, F.col("at"))).alias("breach_end"),
                F.max(F.when(F.col("open_count") >= limit, F.col("open_count"))).alias("peak_sessions")))
    return per.select("user_name", "breach_start", "breach_end", F.col("peak_sessions").cast("bigint"))
