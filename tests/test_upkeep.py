"""Reports in SQL, request reruns, membership upkeep and the nightly refresh."""

import random

import pytest

from auditlens import schemas
from auditlens.operators import membership
from auditlens.plans import reference_sql, registry, reports, views
from tests.helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("name", ["registry_rerun_log", "membership_upkeep"])
def test_job_matches_reference_sql(spark, data_dir, name):
    df = getattr(registry, name)(spark, data_dir)
    actual = rows_of_spark(df)
    assert actual
    assert_same_rows(actual, rows_of_duck(duck(data_dir), reference_sql(name)), df.columns)


def test_refreshed_memberships_equal_those_worked_out_anew(spark):
    rng = random.Random(6)
    edge = lambda: (f"r{rng.randrange(16)}", f"r{rng.randrange(16)}")
    for _ in range(2):
        old = {edge() for _ in range(16)}  # cycles included
        new = set(rng.sample(sorted(old), len(old) - 3)) | {edge() for _ in range(4)}
        frames = [spark.createDataFrame(sorted(g), schemas.ROLE_GRANTS) for g in (old, new)]
        base = spark.createDataFrame([(f"r{k}", None, False, "s", None) for k in range(16)], schemas.ROLE_BASE)
        server = spark.createDataFrame([], schemas.SERVER_ROLES)
        before, after = (set(map(tuple, membership.membership_closure(base, g, server).collect())) for g in frames)
        refreshed, changes = membership.refresh_closure(membership.membership_closure(base, frames[0], server), *frames)
        assert sorted(map(tuple, refreshed.collect())) == sorted(after)
        assert sorted(map(tuple, changes.collect())) == sorted([(*p, "gained") for p in after - before] + [(*p, "lost") for p in before - after])


def test_reports_can_be_queried_by_name(spark, data_dir):
    listed = {r.report_name: (r.row_count, r.matching_count) for r in views.report_views(spark, data_dir).collect()}
    assert len(listed) == 20
    assert listed["user_activity"] == (reports.user_activity(spark, data_dir).count(), reports.user_activity_for_pattern(spark, data_dir, " L%").count())
    assert listed["student_activity_anon"] == listed["student_activity"] and listed["student_activity_anon"][1] > 0
    assert listed["students"] == (reports.users_by_role(spark, data_dir).count(), None)
    assert "user_name" not in spark.sql("SELECT * FROM student_activity_summary_anon('l%')").columns
    user = reports.user_ddl_activity(spark, data_dir).first().user_name
    found = spark.sql(f"SELECT DISTINCT user_name FROM user_ddl_activity(' {user.upper()} ')").collect()
    assert [r.user_name for r in found] == [user]


def test_long_chains_of_grants_take_few_rounds(spark, monkeypatch):
    joins = []
    chained = membership._chained
    monkeypatch.setattr(membership, "_chained", lambda *pairs: joins.append(1) or chained(*pairs))
    length = 200
    # r0 belongs to r1, r1 to r2 and so on
    grants = spark.range(length).selectExpr("'r' || id AS member_name", "'r' || (id + 1) AS role_name")
    nobody = [spark.createDataFrame([], s) for s in (schemas.ROLE_BASE, schemas.SERVER_ROLES)]
    pairs = membership.membership_closure(nobody[0], grants, nobody[1]).distinct()
    upwards = "int(substr(role_name, 2)) >= int(substr(member_name, 2))"
    assert pairs.count() == pairs.where(upwards).count() == (length + 1) * (length + 2) // 2
    assert len(joins) <= 2 * length.bit_length()
    top = spark.createDataFrame([(f"r{length}",)], "role_name string")
    members = [r.member_name for r in membership.reach_roles(grants, top).collect()]
    assert sorted(members) == sorted(f"r{k}" for k in range(length + 1))
