"""Streaming jobs: connection import from day files, DDL capture, open sessions, live summaries
and connection-limit alerts.

Each job states what it keeps per key (:meth:`KeyedJob.keep`, a streaming aggregation), and Spark's state store holds
it. A micro-batch updates the keys it brings rows for and writes their new rows to a change log, so its cost
follows what it brings, not what the stream has seen; rows may arrive in any order. After a stop, the checkpoint
restores the state before the unfinished batch and the batch is run again. Start a job with :func:`run_stream`, which
uses an ``availableNow`` trigger by default: it processes everything that has arrived, in as many micro-batches as
the source's rate limit asks for, then stops; run it again (same checkpoint) to pick up later arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlens import schemas
from auditlens.config import CONNECTION_LIMIT, DEFAULT_DATABASE, PLACEHOLDER_SESSION
from auditlens.functions.text import pid_from_session, session_id_from
from auditlens.operators import ingest, membership, sessions
from auditlens.operators.audits import validate_ddl_rows
from auditlens.streaming.sinks import BatchFolder, ChangeLog

KEYS = ["session_id", "activity_type"]


class KeyedJob:
    """A stream kept as one row a key in the state store; ``log`` receives the rows that change."""

    log: ChangeLog

    def keep(self, stream: DataFrame) -> DataFrame:
        """The streaming aggregation with one row a key."""
        raise NotImplementedError

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        self.log.write(changed, batch_id)

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict) -> list:
        return [self.keep(stream).writeStream.outputMode("update").foreachBatch(self)
                .option("checkpointLocation", checkpoint).trigger(**trigger).start()]


def run_stream(stream: DataFrame, job: KeyedJob, checkpoint: str, available_now: bool = True,
               processing_time: str | None = None) -> list:
    """Start ``job`` on ``stream`` and, for ``availableNow``, wait for it; returns its streaming queries."""
    queries = job.start(stream, checkpoint, {"availableNow": True} if available_now else {"processingTime": processing_time})
    if available_now:
        for query in queries:
            query.awaitTermination()
    return queries


# ---------------------------------------------------------------------------------------------
# Connection import from day files
# ---------------------------------------------------------------------------------------------

REFUSED_FILE = T.StructType([T.StructField("log_file", T.StringType()), T.StructField("line_count", T.LongType()),
                             T.StructField("status", T.StringType())])


class ConnectionImport(KeyedJob):
    """Imports the connection events of newly arrived day files.

    A first query judges each file whole (a file never spans micro-batches), records refused files with their reason,
    and passes on the events of the others. A second one keeps the earliest event per (session_id, activity_type).
    There is no time mark, so late files are imported too.
    """

    def __init__(self, spark: SparkSession, folder: str, role_base: DataFrame, stored: DataFrame,
                 database: str = DEFAULT_DATABASE):
        self.spark = spark
        self.role_base = role_base
        self.stored = stored
        self.database = database
        self.refused = BatchFolder(spark, f"{folder}/refused_files", REFUSED_FILE)
        self.events = BatchFolder(spark, f"{folder}/events", schemas.CONNECTION_ACTIVITY)
        self.log = ChangeLog(spark, f"{folder}/added", schemas.CONNECTION_ACTIVITY, KEYS)

    def judge(self, lines: DataFrame, batch_id: int) -> None:
        lines = lines.persist()
        status = ingest.file_status(lines).persist()
        self.refused.write(status.where(F.col("status").isNotNull()), batch_id)
        loaded = lines.join(status.where(F.col("status").isNull()).select("log_file"), "log_file", "left_semi")
        self.events.write(ingest.connection_events(loaded, self.role_base, self.database), batch_id)
        status.unpersist()
        lines.unpersist()

    def keep(self, stream: DataFrame) -> DataFrame:
        return ingest.one_row_per_key(stream)

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict) -> list:
        judging = (stream.writeStream.foreachBatch(self.judge).option("checkpointLocation", f"{checkpoint}/files")
                   .trigger(**trigger).start())
        if "availableNow" in trigger:
            judging.awaitTermination()
        # Files of a batch that was run again replace earlier ones and are read again, which changes nothing: the
        # state has one row a key.
        self.events.create()
        events = (self.spark.readStream.schema(schemas.CONNECTION_ACTIVITY)
                  .options(recursiveFileLookup="true", ignoreMissingFiles="true").parquet(self.events.folder))
        return [judging, *super().start(events, f"{checkpoint}/events", trigger)]

    def appended(self) -> DataFrame:
        """The imported rows whose key the stored log lacks."""
        return ingest.not_stored(self.log.current(), self.stored, KEYS).select(*schemas.CONNECTION_ACTIVITY.fieldNames())

    def refused_files(self) -> DataFrame:
        return self.refused.read()


# ---------------------------------------------------------------------------------------------
# DDL capture
# ---------------------------------------------------------------------------------------------

FIRING = ["user_name", "session_started_at_utc", "pid", "statement_id", "trigger_event"]
CAPTURED = T.StructType([f for f in schemas.DDL_COMMAND_EVENTS.fields if f.name in FIRING]
                        + [f for f in schemas.DDL_ACTIVITY.fields if f.name != "user_name"] + [T.StructField("reason", T.StringType())])


class DdlCapture(KeyedJob):
    """Captures trigger payloads into the DDL log exactly once.

    Rows of one firing may arrive in different batches; the state holds the smallest object of each firing of a
    registered user. Each batch validates the firings it changed and stores them, refused ones with their reason.
    """

    def __init__(self, spark: SparkSession, folder: str, role_base: DataFrame, stored: DataFrame):
        self.role_base = role_base
        self.stored = stored
        self.log = ChangeLog(spark, f"{folder}/firings", CAPTURED, FIRING)

    def keep(self, stream: DataFrame) -> DataFrame:
        users = membership.registered_users(self.role_base).select(F.col("role_name").alias("user_name"))
        smallest = F.min(F.struct("object_identity", "command_tag", "statement_started_at_utc")).alias("first")
        return stream.where(F.col("object_identity").isNotNull()).join(users, "user_name", "left_semi").groupBy(*FIRING).agg(smallest)

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        rows = changed.select(*FIRING, F.col("first.statement_started_at_utc").alias("statement_started_at_utc"),
                              F.col("first.command_tag").alias("ddl_operation"), F.col("first.object_identity").alias("ddl_object"),
                              session_id_from("session_started_at_utc", "pid").alias("session_id"))
        self.log.write(validate_ddl_rows(rows, membership.registered_users(self.role_base)), batch_id)

    def appended(self) -> DataFrame:
        """The captured rows, each once, that differ from every row of the stored log."""
        columns = schemas.DDL_ACTIVITY.fieldNames()
        rows = self.log.current().where(F.col("reason").isNull()).select(*columns).distinct()
        return ingest.not_stored(rows, self.stored, columns).select(*columns)

    def rejected(self) -> DataFrame:
        return self.log.current().where(F.col("reason").isNotNull()).select(*schemas.DDL_ACTIVITY.fieldNames(), "reason")


# ---------------------------------------------------------------------------------------------
# Session state
# ---------------------------------------------------------------------------------------------

SESSION = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("first_c", T.StructType([T.StructField("at", T.TimestampNTZType()),
                                           T.StructField("user", T.StringType())])),
    T.StructField("last_d", T.TimestampNTZType()),
    T.StructField("has_d", T.BooleanType()),
])


class SessionTracker(KeyedJob):
    """Keeps the sessions of a stream of connection rows that may arrive in any order.

    The state holds each session's earliest connection, its latest disconnection and whether it has one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.log = ChangeLog(spark, f"{folder}/sessions", SESSION, "session_id")

    def keep(self, stream: DataFrame) -> DataFrame:
        c, d = F.col("activity_type") == "C", F.col("activity_type") == "D"
        return (stream.where(F.col("session_id") != PLACEHOLDER_SESSION).groupBy("session_id")
                .agg(F.min(F.when(c, F.struct(F.col("activity_at_utc").alias("at"), F.col("user_name").alias("user")))).alias("first_c"),
                     F.max(F.when(d, F.col("activity_at_utc"))).alias("last_d"), F.bool_or(d).alias("has_d")))

    def open_sessions(self) -> DataFrame:
        """A session is open once it has a connection and no disconnection."""
        return (self.log.current().where(F.col("first_c").isNotNull() & ~F.col("has_d"))
                .select(F.col("first_c.user").alias("user_name"), "session_id",
                        pid_from_session("session_id").alias("pid"), F.col("first_c.at").alias("session_started_at")))


# ---------------------------------------------------------------------------------------------
# Live activity summary
# ---------------------------------------------------------------------------------------------

SUMMARY = T.StructType([
    T.StructField("user_name", T.StringType()), T.StructField("ddl_count", T.LongType()),
    T.StructField("last_ddl_operation", T.StringType()), T.StructField("last_ddl_object", T.StringType()),
    T.StructField("last_ddl_activity_at", T.TimestampNTZType()), T.StructField("connection_count", T.LongType()),
    T.StructField("last_connection_at", T.TimestampNTZType())])


def activity_events(ddl_rows: DataFrame, connection_rows: DataFrame) -> DataFrame:
    """Both logs as one stream of (user_name, kind, at, ddl_operation, ddl_object); kind is 'DDL', 'C' or 'D'."""
    ddl = ddl_rows.select("user_name", F.lit("DDL").alias("kind"), F.col("statement_started_at_utc").alias("at"),
                          "ddl_operation", "ddl_object")
    conn = connection_rows.select("user_name", F.col("activity_type").alias("kind"), F.col("activity_at_utc").alias("at"),
                                  F.lit(None).cast("string").alias("ddl_operation"),
                                  F.lit(None).cast("string").alias("ddl_object"))
    return ddl.unionByName(conn)


class SummaryKeeper(KeyedJob):
    """Keeps every user's activity summary current as both logs stream in (see :func:`activity_events`)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.log = ChangeLog(spark, f"{folder}/summary", SUMMARY, "user_name")

    def keep(self, stream: DataFrame) -> DataFrame:
        ddl, conn = F.col("kind") == "DDL", F.col("kind") == "C"
        last = F.max(F.when(ddl, F.struct("at", F.col("ddl_operation").alias("op"), F.col("ddl_object").alias("obj"))))
        return (stream.groupBy("user_name")
                .agg(F.count_if(ddl).alias("ddl_count"), last.alias("last"), F.count_if(conn).alias("connection_count"),
                     F.max(F.when(conn, F.col("at"))).alias("last_connection_at"))
                .select("user_name", "ddl_count", F.col("last.op").alias("last_ddl_operation"), F.col("last.obj").alias("last_ddl_object"),
                        F.col("last.at").alias("last_ddl_activity_at"), "connection_count", "last_connection_at"))

    def summary(self) -> DataFrame:
        return self.log.current()


# ---------------------------------------------------------------------------------------------
# Connection-limit alerts
# ---------------------------------------------------------------------------------------------

BREACH = T.StructType([T.StructField("breach_start", T.TimestampNTZType()), T.StructField("breach_end", T.TimestampNTZType()),
                       T.StructField("peak_sessions", T.LongType())])
ALERTS = T.StructType([T.StructField("user_name", T.StringType()), T.StructField("breaches", T.ArrayType(BREACH))])


class LimitAlerts(SessionTracker):
    """Raises connection-limit breach alerts for students as connection rows stream in.

    Each batch recomputes the breaches of the students whose sessions changed, so late rows revise earlier
    alerts, and stores each such student's alerts, none included.
    """

    def __init__(self, spark: SparkSession, folder: str, student_names: DataFrame, limit: int = CONNECTION_LIMIT):
        super().__init__(spark, f"{folder}/state")
        self.alerts = ChangeLog(spark, f"{folder}/alerts", ALERTS, "user_name")
        self.students = student_names.select("user_name")
        self.limit = limit

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        self.log.write(changed, batch_id)
        changed = self.log.changed(batch_id)
        owner = F.col("first_c.user").alias("user_name")
        # an earlier connection under another name moves a session from one student to another: both change
        before = self.log.current(before_batch=batch_id).join(changed.select("session_id"), "session_id", "left_semi")
        touched = (changed.select(owner).unionByName(before.select(owner)).distinct()
                   .join(self.students, "user_name", "left_semi"))
        intervals = (self.log.current(before_batch=batch_id + 1)
                     .select(owner, "session_id", F.col("first_c.at").alias("opened_at"), F.col("last_d").alias("closed_at"))
                     .join(touched, "user_name", "left_semi"))
        breaches = (sessions.connection_limit_breaches(intervals, self.limit).groupBy("user_name")
                    .agg(F.collect_list(F.struct(*BREACH.fieldNames())).alias("breaches")))
        self.alerts.write(touched.join(breaches, "user_name", "left"), batch_id)

    def current(self) -> DataFrame:
        return self.alerts.current().select("user_name", F.inline("breaches"))
