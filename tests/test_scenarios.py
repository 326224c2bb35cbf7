"""Small hand-built scenarios: pattern matching, ties, daylight saving, masking, closure."""

import datetime as dt
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from auditlens import schemas
from auditlens.functions.names import fold_name, fold_text
from auditlens.functions.times import to_local
from auditlens.operators import membership, timelines


def _ddl(spark, rows):
    return spark.createDataFrame(rows, schemas.DDL_ACTIVITY)


def _conn(spark, rows):
    return spark.createDataFrame(rows, schemas.CONNECTION_ACTIVITY)


def test_pattern_underscore_is_a_wildcard_but_caller_match_is_exact(spark):
    at = dt.datetime(2024, 1, 15, 12)
    ddl = _ddl(spark, [("a_b", at, "CREATE TABLE", "a_b.t", "s.1"), ("axb", at, "CREATE TABLE", "axb.t", "s.2")])
    conn = _conn(spark, [])
    assert {r["user_name"] for r in timelines.user_activity(ddl, conn, user_pattern="A_B").collect()} == {"a_b", "axb"}
    assert timelines.my_activity(ddl, conn, "a_b").count() == 1


def test_local_time_follows_daylight_saving_per_row(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 15, 12),), (dt.datetime(2024, 7, 15, 12),)], "t timestamp_ntz")
    got = [r[0] for r in df.select(to_local("t", "America/New_York")).collect()]
    assert got == [dt.datetime(2024, 1, 15, 7), dt.datetime(2024, 7, 15, 8)]


def test_folding_matches_client_side_rule(spark):
    values = ["Ada", '"ada"', '"Ada"', '""Ada""', "  MiXed ", '"', "", None]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v string").select(fold_name("v")).collect()]
    assert got == [fold_text(v) for v in values]
    assert got[:4] == ["ada", "ada", "Ada", '"Ada"']


def test_nested_teams_and_cycles(spark):
    grants = spark.createDataFrame([("u", "team_a"), ("team_a", "team_b"), ("x", "y"), ("y", "x")],
                                   schemas.ROLE_GRANTS)
    registry = spark.createDataFrame([("u", "U", False, "u", None), ("team_a", None, True, "team_a", None),
                                      ("team_b", None, True, "team_b", None)], schemas.ROLE_BASE)
    server = spark.createDataFrame([], schemas.SERVER_ROLES)
    pairs = {tuple(r) for r in membership.membership_closure(registry, grants, server).collect()}
    assert {("u", "team_a"), ("u", "team_b"), ("x", "y"), ("y", "x"), ("x", "x")} <= pairs
    members = {tuple(r) for r in membership.team_members(registry, grants).collect()}
    assert members == {("team_a", "u"), ("team_b", "u")}


def _brute_force_closure(edges, names):
    out = defaultdict(set)
    for n in names:
        seen, todo = {n}, [n]
        while todo:
            cur = todo.pop()
            for m, r in edges:
                if m == cur and r not in seen:
                    seen.add(r)
                    todo.append(r)
        out[n] = seen
    return {(m, r) for m, rs in out.items() for r in rs}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 7), st.integers(0, 7)), max_size=20))
def test_closure_equals_brute_force_on_random_graphs(spark, edges):
    named = [(f"r{a}", f"r{b}") for a, b in edges]
    grants = spark.createDataFrame(named or [], schemas.ROLE_GRANTS)
    names = [f"r{i}" for i in range(8)]
    registry = spark.createDataFrame([(n, n, False, n, None) for n in names], schemas.ROLE_BASE)
    server = spark.createDataFrame([], schemas.SERVER_ROLES)
    got = {tuple(r) for r in membership.membership_closure(registry, grants, server).collect()}
    assert got == _brute_force_closure(set(named), names)


def test_group_flags_need_registration_and_membership(spark):
    grants = spark.createDataFrame([("s", "grp_student"), ("ghost", "grp_student"), ("t", "grp_student")],
                                   schemas.ROLE_GRANTS)
    registry = spark.createDataFrame([("s", "S", False, "s", None), ("t", None, True, "t", None)], schemas.ROLE_BASE)
    server = spark.createDataFrame([("s", False, False, False, True)], schemas.SERVER_ROLES)
    names = spark.createDataFrame([("s",), ("ghost",), ("t",), ("nobody",)], "name string")
    flags = {r["name"]: r for r in membership.role_flags(names, registry, grants, server).collect()}
    assert flags["s"]["is_student"] and flags["s"]["can_login"]
    assert not flags["ghost"]["is_student"] and flags["ghost"]["has_group_role"]
    assert not flags["t"]["is_student"] and flags["t"]["is_team"]
    assert not flags["nobody"]["is_known"] and flags["nobody"]["schema_name"] is None
