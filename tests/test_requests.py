"""Request jobs: the tables they write are read back, and running a job on its own output changes nothing."""

from auditlens import schemas
from auditlens.operators import registry as ops
from auditlens.plans import catalog, reports, requests
from auditlens.sources.tables import Tables


def edges(spark, folder):
    return set(map(tuple, Tables(spark, folder).role_grants.collect()))


def test_granted_and_revoked_edges_are_stored(spark, data_dir, tmp_path):
    out = str(tmp_path)
    user = Tables(spark, data_dir).role_base.where("NOT is_team").orderBy("role_name").first().role_name
    wanted = spark.createDataFrame([(user, "grp_dbmanager"), (user, "grp_dbmanager")], "member_name string, role_name string")
    before = edges(spark, data_dir) - {(user, "grp_dbmanager")}
    requests.grant_roles(spark, data_dir, wanted, out)
    assert edges(spark, out) == before | {(user, "grp_dbmanager")}
    # what was published is a complete input, and can be published to
    assert requests.grant_roles(spark, out, wanted, out).count() == 0
    requests.revoke_groups(spark, out, spark.createDataFrame([(user, "grp_dbmanager")], "role_name string, group_name string"), out)
    assert edges(spark, out) == before


def test_objects_in_a_schema_with_a_dot_are_found_by_name(spark):
    rows = [("a.b", "v1", "v", "ann", None, None), ("a", "b.v1", "v", "bob", None, None), ("public", "v2", "v", "bob", None, None), ("x", "v2", "v", "bob", None, None)]
    objects = spark.createDataFrame(rows, schemas.CATALOG_OBJECTS)
    wanted = spark.createDataFrame([(" View ", "a.b.v1", "eve"), ("view", "v2", "eve")], "object_kind string, object_name string, new_owner string")
    moved = ops.reassign_objects(wanted, objects).moved.collect()
    assert sorted((r.schema_name, r.object_name) for r in moved) == [("a", "b.v1"), ("a.b", "v1"), ("public", "v2")]


def test_reports_take_a_user_a_schema_and_a_table(spark, data_dir):
    user = reports.user_ddl_activity(spark, data_dir).first().user_name
    assert {r.user_name for r in reports.user_ddl_activity(spark, data_dir, user_pattern=user).select("user_name").distinct().collect()} == {user}
    table = catalog.list_tables(spark, data_dir).where("table_type = 'BASE TABLE'").first()
    assert {r.schema_name for r in catalog.list_tables(spark, data_dir, table.schema_name).collect()} == {table.schema_name}
    described = catalog.describe_tables(spark, data_dir, table.schema_name, table.table_name).collect()
    assert described and {(r.schema_name, r.table_name) for r in described} == {(table.schema_name, table.table_name)}
