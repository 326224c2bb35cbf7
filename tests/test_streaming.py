"""Streaming jobs fed file by file: late and out-of-order rows, split firings, stops and replays."""

import datetime as dt
from pathlib import Path

import pytest

from auditlens import schemas
from auditlens.streaming import jobs
from auditlens.streaming.sinks import FOLD_AFTER, ChangeLog

T0 = dt.datetime(2024, 1, 1)


class Feed:
    """A stream of files under a temporary folder; each call of ``send`` is one more arrival and one run of the job."""

    def __init__(self, spark, folder, schema):
        self.spark, self.folder, self.schema, self.sent = spark, folder, schema, 0
        (folder / "in").mkdir()

    def send(self, job, *arrivals):
        for rows in arrivals:
            self.spark.createDataFrame(rows, self.schema).coalesce(1).write.parquet(f"{self.folder}/in/{self.sent:03}")
            self.sent += 1
        self.run(job)

    def run(self, job):
        stream = (self.spark.readStream.schema(self.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
                  .parquet(f"{self.folder}/in"))
        jobs.run_stream(stream, job, f"{self.folder}/checkpoint")

    def forget_last_commit(self, part=""):
        """Leave the checkpoint as a stop after the last batch's output, but before its commit, leaves it."""
        commits = self.folder / "checkpoint" / part / "commits"
        last = max(int(f.name) for f in commits.iterdir() if f.name.isdigit())
        for name in (str(last), f".{last}.crc"):
            (commits / name).unlink(missing_ok=True)


def _registry(spark):
    return spark.createDataFrame([("ada", "Ada L", False, "ada", None)], schemas.ROLE_BASE)


def test_imported_lines_are_added_once_whatever_is_replayed(spark, tmp_path):
    # made-up log lines for the test
    def line(session, number=1, time="2024-01-09 10:00:00.125 EST", file="postgresql-01.09.csv"):
        return (time, "ada", "coursedb", 4660, "[local]", session, number, "authentication", "2024-01-09 10:00:00 EST", None, 0, "LOG",
                "00000", "connection authorized: user=ada", None, None, None, None, None, None, None, None, None, file)
    feed = Feed(spark, tmp_path, schemas.SERVER_LOG)
    stored = spark.createDataFrame([("ada", T0, "C", "659d5fa0.9999", None)], schemas.CONNECTION_ACTIVITY)
    job = jobs.ConnectionImport(spark, str(tmp_path / "out"), _registry(spark), stored)
    feed.send(job, [line("659d5fa0.1234"), line("659d5fa0.9999", 2)])
    for part in ("files", "events"):
        feed.forget_last_commit(part)
        feed.run(job)
        assert [r.session_id for r in job.appended().collect()] == ["659d5fa0.1234"]
    # a repeated line refuses its file; an earlier line of a known session arrives late and counts
    feed.send(job, [line("659d5fa0.5555", file="postgresql-01.10.csv")] * 2, [line("659d5fa0.1234", time="2024-01-09 09:00:00 EST")])
    assert [(r.session_id, r.activity_at_utc.hour) for r in job.appended().collect()] == [("659d5fa0.1234", 14)]
    assert [(r.log_file, r.status) for r in job.refused_files().collect()] == [("postgresql-01.10.csv", "duplicate_key")]


def test_firing_split_across_batches_keeps_the_smallest_object(spark, tmp_path):
    def event(obj, statement=7, user="ada"):
        return (user, T0, 4660, statement, T0, "sql_drop", "DROP TABLE", obj)
    stored = spark.createDataFrame([("ada", T0, "DROP TABLE", "s.old", "65920080.1234")], schemas.DDL_ACTIVITY)
    feed = Feed(spark, tmp_path, schemas.DDL_COMMAND_EVENTS)
    job = jobs.DdlCapture(spark, str(tmp_path / "out"), _registry(spark), stored)
    feed.send(job, [event("s.b"), event(None), event("s.old", 8), event("x", user="eve")], [event("s.a"), event(None, 9), event("", 10)])
    feed.forget_last_commit()
    feed.run(job)
    assert [(r.ddl_object, r.session_id) for r in job.appended().collect()] == [("s.a", "65920080.1234")]
    assert [r.ddl_object for r in job.rejected().collect()] == [""]


def test_disconnection_before_connection_closes_the_session(spark, tmp_path):
    later = T0 + dt.timedelta(hours=1)
    feed = Feed(spark, tmp_path, schemas.CONNECTION_ACTIVITY)
    job = jobs.SessionTracker(spark, str(tmp_path / "out"))
    feed.send(job, [("ada", later, "D", "s.1", "psql"), ("ada", T0, "C", "s.2", None)])
    feed.send(job, [("ada", T0, "C", "s.1", None)])
    assert [r.session_id for r in job.open_sessions().collect()] == ["s.2"]


def test_summary_counts_rows_of_a_replayed_batch_once(spark, tmp_path):
    feed = Feed(spark, tmp_path, "user_name string, kind string, at timestamp_ntz, ddl_operation string, ddl_object string")
    job = jobs.SummaryKeeper(spark, str(tmp_path / "out"))
    feed.send(job, [("ada", "DDL", T0, "CREATE TABLE", "s.z"), (None, "C", T0, None, None)])
    feed.send(job, [("ada", "DDL", T0, "DROP TABLE", "s.a"), ("ada", "C", T0, None, None), ("ada", "D", T0, None, None)])
    for _ in range(2):
        rows = {r.user_name: tuple(r)[1:] for r in job.summary().collect()}
        assert rows == {"ada": (2, "DROP TABLE", "s.a", T0, 1, T0), None: (0, None, None, None, 1, T0)}
        feed.forget_last_commit()
        feed.run(job)


def test_alert_follows_a_session_to_its_earlier_owner(spark, tmp_path):
    at = lambda minute: dt.datetime(2024, 2, 1, 8, minute)
    students = spark.createDataFrame([("ann",), ("bob",)], "user_name string")
    feed = Feed(spark, tmp_path, schemas.CONNECTION_ACTIVITY)
    alerts = jobs.LimitAlerts(spark, str(tmp_path / "out"), students, limit=2)
    feed.send(alerts, [("ann", at(5), "C", "a.1", None), ("ann", at(6), "C", "a.2", None)])
    assert [r.user_name for r in alerts.current().collect()] == ["ann"]
    feed.send(alerts, [("bob", at(1), "C", "a.1", None)])
    assert alerts.current().count() == 0
    feed.send(alerts, [("bob", at(2), "C", "a.2", None)])
    feed.forget_last_commit()
    feed.run(alerts)
    assert [tuple(r) for r in alerts.current().collect()] == [("bob", at(2), None, 2)]


@pytest.fixture
def change_log(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path), spark.createDataFrame([], "id int, value int").schema, "id")
    return log, lambda batch, *rows: log.write(spark.createDataFrame(rows, "id int, value int"), batch), tmp_path


def test_changes_are_folded_and_the_last_of_each_key_counts(change_log):
    log, write, folder = change_log
    for batch in range(2 * FOLD_AFTER + 3):
        write(batch, (batch % 5, batch), (100 + batch, 0))
        write(batch, (batch % 5, batch), (100 + batch, 0))  # replayed
    last = 2 * FOLD_AFTER + 2
    expected = {batch % 5: batch for batch in range(last + 1)} | {100 + batch: 0 for batch in range(last + 1)}
    assert dict(map(tuple, log.current().collect())) == expected
    assert len(list((folder / "folded").glob("batch=*"))) == 2
    write(last, (1, -1))  # replayed with other rows: its earlier output is gone
    assert 100 + last not in dict(map(tuple, log.current().collect()))


def test_an_unfinished_write_or_fold_is_ignored(change_log):
    log, write, folder = change_log
    for batch in range(FOLD_AFTER + 1):
        write(batch, (batch, batch))
    # what a stop leaves: a folder with temporary files, or with some of its files but no mark that it is whole
    fold = next((folder / "folded").glob("batch=*"))
    (fold / "_SUCCESS").unlink()
    (folder / "folded" / "batch=99" / "_temporary").mkdir(parents=True)
    partial: Path = folder / "changes" / "batch=50"
    partial.mkdir()
    assert sorted(map(tuple, log.current().collect())) == [(k, k) for k in range(FOLD_AFTER + 1)]
    write(FOLD_AFTER + 1, (0, -1))
    assert dict(map(tuple, log.current().collect())) == {k: k for k in range(1, FOLD_AFTER + 1)} | {0: -1}
