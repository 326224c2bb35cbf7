"""Registry jobs against reference SQL, snapshot round trips, and small scenarios."""

import tempfile

import pytest
from pyspark.sql import functions as F

from auditlens import schemas
from auditlens.operators import registry as ops
from auditlens.plans import reference_sql, registry
from auditlens.sources.tables import Tables
from tests.helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark


def test_register_rerun_changes_nothing(spark, data_dir):
    first = tempfile.mkdtemp(prefix="auditlens-reg-")
    registry.registry_register(spark, data_dir, out_folder=first)
    # the second run reads the first run's output, with the same requests
    second_in = tempfile.mkdtemp(prefix="auditlens-reg-in-")
    t1 = Tables(spark, first)
    src = Tables(spark, data_dir)
    for name in ("role_base", "role_grants", "server_roles", "catalog_schemas"):
        getattr(t1, name).write.mode("overwrite").parquet(f"{second_in}/{name}.parquet")
    src.role_requests.write.mode("overwrite").parquet(f"{second_in}/role_requests.parquet")
    second = tempfile.mkdtemp(prefix="auditlens-reg-")
    registry.registry_register(spark, second_in, out_folder=second)
    t2 = Tables(spark, second)
    for name in ("role_base", "role_grants", "server_roles", "catalog_schemas"):
        assert_same_rows(rows_of_spark(getattr(t2, name)), rows_of_spark(getattr(t1, name)))


def _registry(spark, rows):
    return spark.createDataFrame(rows, schemas.ROLE_BASE)


def test_folding_and_collision(spark):
    # made-up registration requests for the test
    reqs = spark.createDataFrame([
        (1, '"Bob"', "Bob B", False, "student", None, None, True, True),
        (2, "  ADA ", "Ada L", False, "student", None, None, True, True),
        (3, '"ada"', "Ada L", False, "student", None, None, True, True),
        (4, '""Ada""', "Ada Q", False, "student", None, None, True, True),
        (5, "bob", "bob b", False, "student", None, None, True, True),
        (6, "grp_team", "x", False, "student", None, None, True, True),
        (7, "", "x", False, "student", None, None, True, True),
        (8, "eve", None, False, "student", None, None, True, True),
        (9, "eve", "Eve", None, "student", None, None, True, True),
        (10, "eve", "Eve", False, "student", "  ", None, True, True),
    ], schemas.ROLE_REQUESTS)
    base = _registry(spark, [("Bob", "Bob B", False, "Bob", None)])
    server = spark.createDataFrame([("Bob", False, False, False, True)], schemas.SERVER_ROLES)
    cats = spark.createDataFrame([("Bob", "Bob")], schemas.CATALOG_SCHEMAS)
    got = {r["seq"]: (r["role_name"], r["reason"]) for r in ops.validate_requests(reqs, base, server, cats).collect()}
    assert got[1] == ("Bob", None)
    assert got[2] == ("ada", None)
    assert got[3] == ("ada", None)
    assert got[4] == ('"Ada"', None)
    assert got[5] == ("bob", "name_collision")
    assert got[6] == ("grp_team", "reserved_name")
    assert got[7][1] == "blank_name"
    assert got[8][1] == "blank_full_name"
    assert got[9][1] == "null_team_flag"
    assert got[10][1] == "empty_schema"


def test_later_valid_request_wins_even_without_extra_info(spark):
    reqs = spark.createDataFrame([
        (1, "ada", "Ada L", False, "student", None, "A1", True, True),
        (2, "ada", "Ada Lovelace", False, "student", None, None, True, True),
    ], schemas.ROLE_REQUESTS)
    base = _registry(spark, [])
    grants = spark.createDataFrame([], schemas.ROLE_GRANTS)
    server = spark.createDataFrame([], schemas.SERVER_ROLES)
    cats = spark.createDataFrame([], schemas.CATALOG_SCHEMAS)
    result = ops.register(reqs, base, grants, server, cats)
    assert [tuple(r) for r in result.role_base.collect()] == [("ada", "Ada Lovelace", False, "ada", None)]
    assert [tuple(r) for r in result.role_grants.collect()] == [("ada", "grp_student")]
    assert [tuple(r) for r in result.server_roles.collect()] == [("ada", False, False, False, True)]
    assert [tuple(r) for r in result.catalog_schemas.collect()] == [("ada", "ada")]


def test_second_role_keeps_both_flags(spark):
    from auditlens.operators.membership import user_group_flags
    base = _registry(spark, [("mgr", "Old Name", False, "mgr", None)])
    grants = spark.createDataFrame([("mgr", "grp_dbmanager")], schemas.ROLE_GRANTS)
    server = spark.createDataFrame([("mgr", False, False, False, True)], schemas.SERVER_ROLES)
    cats = spark.createDataFrame([("mgr", "mgr")], schemas.CATALOG_SCHEMAS)
    reqs = spark.createDataFrame([(1, "mgr", "New Name", False, "student", None, None, True, True)],
                                 schemas.ROLE_REQUESTS)
    result = ops.register(reqs, base, grants, server, cats)
    flags = user_group_flags(result.role_base, result.role_grants).collect()
    assert len(flags) == 1
    assert flags[0]["full_name"] == "New Name" and flags[0]["is_student"] and flags[0]["is_dbmanager"]


def test_leaving_a_team_hands_objects_over_and_repeats_as_no_op(spark):
    base = _registry(spark, [("stu", "S", False, "stu", None), ("team_a", None, True, "team_a", None),
                             ("team_b", None, True, "team_b", None)])
    grants = spark.createDataFrame([("stu", "grp_student"), ("stu", "team_a"), ("stu", "team_b"),
                                    ("team_a", "grp_team"), ("team_b", "grp_team")], schemas.ROLE_GRANTS)
    objs = spark.createDataFrame([("team_a", "t1", "r", "stu", None, None), ("team_a", "f1", "f", "stu", None, None),
                                  ("stu", "t2", "r", "stu", None, None)], schemas.CATALOG_OBJECTS)
    req = spark.createDataFrame([("stu", "team_a")], "student_name string, team_name string")
    change = ops.team_remove(req, base, grants, objs)
    assert [tuple(r) for r in change.ownership.collect()] == [("team_a", "t1", "r", None, "stu", "team_a")]
    left = {tuple(r) for r in change.role_grants.collect()}
    assert ("stu", "team_a") not in left and ("stu", "team_b") in left
    again = ops.team_remove(req, base, change.role_grants, change.catalog_objects)
    assert again.ownership.count() == 0
    assert [r["status"] for r in again.status.collect()] == ["not_member"]


def test_reassign_schema_moves_index_and_overloads_but_not_foreign_tables(spark):
    objs = spark.createDataFrame([
        ("s1", "t", "r", "old", None, None), ("s1", "t_pkey", "i", "old", None, "t"),
        ("s1", "f", "function", "old", "f(int)", None), ("s1", "f", "function", "old", "f(text)", None),
        ("s1", "ft", "f", "old", None, None), ("s2", "t", "r", "old", None, None),
    ], schemas.CATALOG_OBJECTS)
    req = spark.createDataFrame([("s1", "old", "new")], "schema_name string, old_owner string, new_owner string")
    change = ops.reassign_in_schema(req, objs)
    assert sorted((r["object_name"], r["kind_code"]) for r in change.moved.collect()) == [
        ("f", "function"), ("f", "function"), ("t", "r"), ("t_pkey", "i")]
    assert [r["reason"] for r in change.rejected.collect()] == ["foreign_table"]
    owners = {(r["schema_name"], r["object_name"], r["signature"]): r["owner_name"]
              for r in change.catalog_objects.collect()}
    assert owners[("s2", "t", None)] == "old" and owners[("s1", "ft", None)] == "old"
    assert owners[("s1", "f", "f(text)")] == "new"


def test_offboard_default_and_options(spark):
    base = _registry(spark, [("s1", "S", False, "s1", None), ("s2", "S", False, "s2", None),
                             ("s3", "S", False, "s3", None), ("ins", "I", False, "ins", None)])
    grants = spark.createDataFrame([("s1", "grp_student"), ("s2", "grp_student"), ("s2", "grp_dbmanager"),
                                    ("s3", "grp_student"), ("ins", "grp_instructor")], schemas.ROLE_GRANTS)
    server = spark.createDataFrame([(n, False, False, False, True) for n in ("s1", "s2", "ins")], schemas.SERVER_ROLES)
    objs = spark.createDataFrame([("s1", "t", "r", "s1", None, None)], schemas.CATALOG_OBJECTS)
    cats = spark.createDataFrame([("s1", "s1"), ("s2", "s2"), ("s3", "s3")], schemas.CATALOG_SCHEMAS)
    reqs = spark.createDataFrame([
        ("s1", "student", None, None, None, None),
        ("s2", "student", False, False, "assign", None),
        ("s3", "student", False, True, " Drop-C ", None),
        ("zz", "student", False, True, None, None),
        ("s1", "student", True, True, "as_is", None),
    ], schemas.OFFBOARD_REQUESTS)
    result = ops.offboard(reqs, base, grants, server, objs, cats, "ins")
    status = sorted(tuple(r) for r in result.status.collect())
    assert status == sorted([("s1", "assign", "ins", "done"), ("s2", "assign", "ins", "remains_member"),
                             ("s3", "drop_c", None, "registry_only"), ("zz", "assign", "ins", "unknown_role"),
                             ("s1", "as_is", None, "conflicting_options")])
    assert {r["role_name"] for r in result.role_base.collect()} == {"s2", "ins"}
    assert [tuple(r) for r in result.object_actions.select("object_name", "action", "new_owner").collect()] == [
        ("t", "reassign", "ins")]
    assert result.catalog_schemas.where(F.col("schema_name") == "s1").first()["owner_name"] == "ins"


def test_removal_without_a_group_still_refuses_members_and_labels_schemas(spark):
    base = spark.createDataFrame([("ann", "Ann A", False, "ann", None), ("bob", "Bob B", False, "bob", None)], schemas.ROLE_BASE)
    grants = spark.createDataFrame([("ann", "grp_student"), ("bob", "grp_student")], schemas.ROLE_GRANTS)
    server = spark.createDataFrame([(n, False, False, False, True) for n in ("ann", "bob", "ins")], schemas.SERVER_ROLES)
    owned = spark.createDataFrame([("ann", "ann"), ("bob", "bob"), ("old", "bob")], schemas.CATALOG_SCHEMAS)
    objects = spark.createDataFrame([("bob", "t", "r", "bob", None, None)], schemas.CATALOG_OBJECTS)
    wanted = spark.createDataFrame([("ann", None, False, False, None, None), ("ann", "guest", False, False, None, None), ("ann", "student", False, False, " Drop-C ", None),
                                    ("bob", None, False, True, "assign", ' INS '), ("bob", None, False, True, "drop", None)], schemas.OFFBOARD_REQUESTS)
    first = ops.offboard(wanted.where("group_name IS NULL OR group_name <> 'student'"), base, grants, server, objects, owned, "ins")
    assert sorted((r.role_name, r.status) for r in first.status.collect()) == [("ann", "remains_member")] * 2 + [("bob", "done")] * 2
    assert [r.role_name for r in first.role_base.collect()] == ["ann"]
    # to reassign goes before to drop
    assert sorted(map(tuple, first.schema_actions.collect())) == [("bob", "bob", "reassign", "ins"), ("old", "bob", "reassign", "ins")]
    second = ops.offboard(wanted.where("group_name = 'student'"), base, grants, server, objects, owned, "ins")
    assert [tuple(r) for r in second.schema_actions.collect()] == [("ann", "ann", "drop", None)]
    assert sorted(r.schema_name for r in second.catalog_schemas.collect()) == ["bob", "old"]


def test_end_of_term_takes_objects_of_students_without_a_server_role(spark):
    base = spark.createDataFrame([("ann", "Ann A", False, "ann", None)], schemas.ROLE_BASE)
    grants = spark.createDataFrame([("ann", "grp_student")], schemas.ROLE_GRANTS)
    server = spark.createDataFrame([("ins", False, False, False, True)], schemas.SERVER_ROLES)
    objects = spark.createDataFrame([("ann", "t", "r", "ann", None, None)], schemas.CATALOG_OBJECTS)
    result = ops.drop_all_students(base, grants, server, objects, spark.createDataFrame([("ann", "ann")], schemas.CATALOG_SCHEMAS), "ins")
    assert [(r.old_owner, r.action, r.new_owner) for r in result.object_actions.collect()] == [("ann", "reassign", "ins")]
