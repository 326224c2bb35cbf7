"""Tables published together: complete or not at all, whoever reads or writes meanwhile."""

import pytest

from auditlens import schemas
from auditlens.operators import registry as ops
from auditlens.plans import registry
from auditlens.sources import versions
from auditlens.sources.tables import Tables


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "n int")


def content(spark, folder, *names):
    t = Tables(spark, folder)
    return [sorted(r.n for r in getattr(t, name).collect()) for name in names]


def test_all_tables_switch_at_once(spark, tmp_path, monkeypatch):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    for name, value in (("a", 1), ("b", 2), ("log", 3)):
        numbers(spark, value).write.parquet(f"{source}/{name}.parquet")
    versions.publish(spark, out, {"a": numbers(spark, 10)}, Tables(spark, source).version, appended={"log": numbers(spark, 4)})
    assert content(spark, out, "a", "b", "log") == [[10], [2], [3, 4]]
    assert content(spark, source, "a", "b", "log") == [[1], [2], [3]]

    reader = Tables(spark, out)
    bad = numbers(spark, 0).selectExpr("CAST(1 / n AS int) AS n")  # fails while it is written
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        versions.publish(spark, out, {"a": numbers(spark, 11), "b": bad})
    assert content(spark, out, "a", "b", "log") == [[10], [2], [3, 4]]

    # a stop after all data is written, but before the switch
    with monkeypatch.context() as stopped:
        stopped.setattr(versions, "_switch", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            versions.publish(spark, out, {"a": numbers(spark, 12), "b": numbers(spark, 13)})
    assert content(spark, out, "a", "b") == [[10], [2]]

    versions.publish(spark, out, {"a": numbers(spark, 14), "b": numbers(spark, 15)}, appended={"log": numbers(spark, 5)})
    assert content(spark, out, "a", "b", "log") == [[14], [15], [3, 4, 5]]
    assert [r.n for r in reader.a.collect()] == [10]  # a job goes on with the version it started with
    with pytest.raises(Exception, match="already exists|FileAlreadyExists"):
        versions.publish(spark, out, {"a": numbers(spark, 16)}, reader.version)
    assert content(spark, out, "a") == [[14]]


@pytest.fixture
def server(spark, tmp_path):
    """A small made-up server: two students, a team that one of them is in, and what they own."""
    folder = str(tmp_path / "server")
    rows = {
        "role_base": [("ann", "Ann A", False, "ann", "1"), ("bob", "Bob B", False, "bob", None), ("ins", "I", False, "ins", None),
                      ("team_a", None, True, "team_a", None)],
        "role_grants": [("ann", "grp_student"), ("bob", "grp_student"), ("bob", "team_a"), ("team_a", "grp_team"), ("ins", "grp_instructor")],
        "server_roles": [(n, False, False, False, n != "team_a") for n in ("ann", "bob", "ins", "team_a")],
        "catalog_schemas": [(n, n) for n in ("ann", "bob", "ins", "team_a")],
        "catalog_objects": [("ann", "t", "r", "ann", None, None), ("team_a", "plan", "r", "bob", None, None)],
        "role_requests": [(1, "eve", "First", False, "student", None, None, True, True), (2, "eve", "Second", False, "student", None, None, False, True),
                          (3, "ann", "Ann A", False, "student", None, "1", True, True), (4, "", "x", False, "student", None, None, True, True)],
        "offboard_requests": [("ann", "student", True, True, "drop-c", None), ("nobody", "student", False, True, None, None)],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    teams = [(1, "add", "EVE", "team_a"), (2, "remove", "bob", "team_a"), (3, "add", "nobody", "team_a"), (4, "join", "eve", "team_a"),
             (5, "add", "eve", "bob")]
    spark.createDataFrame(teams, "seq long, action string, student_name string, team_name string").write.parquet(f"{folder}/team_requests.parquet")
    return folder


def test_a_batch_of_registrations_sent_twice_changes_nothing(spark, server):
    tables = ("role_base", "role_grants", "server_roles", "catalog_schemas", "refused_requests", "decided_requests")
    registry.registry_register(spark, server, out_folder=server)
    first = [sorted(map(str, getattr(Tables(spark, server), name).collect())) for name in tables]
    assert "full_name='Second'" in "".join(first[0])
    registry.registry_register(spark, server, out_folder=server)
    assert [sorted(map(str, getattr(Tables(spark, server), name).collect())) for name in tables] == first


def test_change_of_term(spark, server, tmp_path):
    out = str(tmp_path / "out")
    changes = registry.term_changeover(spark, server, out, acting_user="ins")
    # ann leaves, and registers again with the same details; eve joins the team that bob leaves
    assert sorted(map(tuple, changes.collect())) == [("ann", "kept", 0), ("bob", "kept", 0), ("eve", "added", 1), ("ins", "kept", 0), ("team_a", "kept", 0)]
    t = Tables(spark, out)
    assert {tuple(r) for r in t.role_grants.collect()} == {
        ("ann", "grp_student"), ("bob", "grp_student"), ("eve", "grp_student"), ("eve", "team_a"), ("team_a", "grp_team"), ("ins", "grp_instructor")}
    # ann's table is dropped, and bob's in the team's schema belongs to the team
    assert [(r.object_name, r.owner_name) for r in t.catalog_objects.collect()] == [("plan", "team_a")]
    assert [(r.role_name, r.status) for r in t.refused_removals.collect()] == [("nobody", "unknown_role")]
    assert [(r.seq, r.reason) for r in t.refused_registrations.collect()] == [(4, "blank_name")]
    assert sorted((r.seq, r.reason) for r in t.refused_team_changes.collect()) == [(3, "not_student"), (4, "bad_action"), (5, "not_team")]


def test_changes_of_a_registry(spark):
    before = spark.createDataFrame([("a", None, False, "a", None), ("b", "B", False, "b", None), ("c", "C", False, "c", "1")], schemas.ROLE_BASE)
    after = spark.createDataFrame([("a", None, False, "a", None), ("b", "B", False, "b", "2"), ("t", None, True, "t", None)], schemas.ROLE_BASE)
    grants = spark.createDataFrame([("a", "t"), ("a", "t"), ("c", "t"), ("a", "grp_student")], schemas.ROLE_GRANTS)
    assert sorted(map(tuple, ops.registry_changes(before, after, grants).collect())) == [
        ("a", "kept", 1), ("b", "updated", 0), ("c", "removed", 0), ("t", "added", 0)]
