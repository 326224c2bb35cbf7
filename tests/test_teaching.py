"""Teaching jobs against reference SQL over the sf0.01 tables, and small cases made up for the tests."""

import datetime as dt

import pytest

from auditlens import schemas
from auditlens.operators import registry as maintenance, teaching
from auditlens.plans import reference_sql
from auditlens.plans import teaching as jobs
from tests.helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("name", ["session_work_report", "tables_at_deadline", "student_error_report", "password_reset_candidates", "log_time_zone_audit"])
def test_job_matches_reference_sql(spark, data_dir, name):
    df = getattr(jobs, name)(spark, data_dir)
    actual = rows_of_spark(df)
    assert actual
    assert_same_rows(actual, rows_of_duck(duck(data_dir), reference_sql(name)), df.columns)


REGISTRY = [("ann", False, "ann"), ("bob", False, "bob"), ("eve", False, "public"), ("ins", False, "ins"), ("red", True, "red"), ("sub", True, "sub")]
GRANTS = [("ann", "grp_student"), ("bob", "grp_student"), ("ins", "grp_instructor"), ("red", "grp_team"), ("sub", "red"), ("bob", "sub"), ("ins", "red")]


def registry(spark):
    return (spark.createDataFrame([(n, None, t, s, None) for n, t, s in REGISTRY], "role_name string, full_name string, is_team boolean, schema_name string, extra_info string"),
            spark.createDataFrame(GRANTS, "member_name string, role_name string"))


def test_team_requests_change_access(spark):
    base, grants = registry(spark)
    requests = spark.createDataFrame([(1, "add", "ANN", "red"), (2, "remove", "bob", "sub"), (3, "add", "ann", "Sub"), (4, "remove", '"ann"', "sub"), (5, "add", " ann", "sub"),
                                      (6, "add", "ins", "sub"), (7, None, "bob", "red"), (8, "add", None, "red")], "seq long, action string, student_name string, team_name string")
    objects = spark.createDataFrame([], schemas.CATALOG_OBJECTS)
    after = maintenance.change_teams(requests, base, grants, objects).role_grants
    changes = teaching.schema_access_changes(base, grants, after).select("user_name", "schema_name", "access_before", "access_after")
    assert sorted(map(tuple, changes.collect())) == [("ann", "red", None, "full"), ("bob", "red", "full", None), ("bob", "sub", "full", None)]


def test_tables_end_with_their_schema_and_start_again(spark):
    at = lambda h: dt.datetime(2024, 2, 1, h)
    rows = [("u", at(1), "create table", "s.a", "x"), ("b", at(3), "CREATE TABLE", "s.a", "x"), ("a", at(3), "Select Into", "s.a", "x"), ("u", at(2), "DROP SCHEMA", "s", "x"),
            ("u", at(4), "ALTER TABLE", "s.a", "x"), ("u", at(1), "CREATE TABLE", "s.gone", "x"), ("u", at(5), "CREATE TABLE", "t.same", "x"), ("u", at(5), "DROP TABLE", "t.same", "x"),
            ("u", at(9), "CREATE TABLE", "t.late", "x"), ("u", at(1), "CREATE TABLE", "nodot", "x")]
    ddl = spark.createDataFrame(rows, "user_name string, statement_started_at_utc timestamp_ntz, ddl_operation string, ddl_object string, session_id string")
    assert [tuple(r) for r in teaching.tables_at(ddl, at(8)).collect()] == [("s", "a", "a", at(3), at(4))]
