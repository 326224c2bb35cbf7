"""Jobs that apply a table of requests: grants, team changes, ownership, rosters and old-layout logs.

Each takes the folder of stored tables, the requests, and the folder to publish to, and returns what it did. What
it publishes is a complete set of tables for the next job; it can be the folder of stored tables itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.operators import ingest, registry
from auditlens.session import checkpoint_root
from auditlens.sources.roster import read_roster
from auditlens.sources.tables import Tables
from auditlens.sources.versions import Version, publish


def _published(result: DataFrame, tables: dict[str, DataFrame], out_folder: str, source: Version) -> DataFrame:
    """``result`` as it was before the new tables were written."""
    checkpoint_root(result.sparkSession)
    result = result.checkpoint()
    publish(result.sparkSession, out_folder, tables, source)
    return result


def grant_roles(spark: SparkSession, data_dir: str, requests: DataFrame, out_folder: str) -> DataFrame:
    """Grant ``role_name`` to ``member_name`` unless already a member; returns the new edges."""
    t = Tables(spark, data_dir)
    added = registry.grant_missing(requests, t.role_grants)
    return _published(added, {"role_grants": t.role_grants.unionByName(added)}, out_folder, t.version)


def revoke_groups(spark: SparkSession, data_dir: str, requests: DataFrame, out_folder: str) -> DataFrame:
    """Revoke ``group_name`` from ``role_name``; returns a status per request."""
    t = Tables(spark, data_dir)
    result = registry.revoke_group(requests, t.role_grants, t.role_base, t.server_roles)
    return _published(result.status, {"role_grants": result.role_grants}, out_folder, t.version)


def add_to_teams(spark: SparkSession, data_dir: str, requests: DataFrame, out_folder: str) -> DataFrame:
    """Add ``student_name`` to ``team_name``; returns a status per request."""
    t = Tables(spark, data_dir)
    change = registry.team_add(requests, t.role_base, t.role_grants)
    return _published(change.status, {"role_grants": change.role_grants}, out_folder, t.version)


def remove_from_teams(spark: SparkSession, data_dir: str, requests: DataFrame, out_folder: str) -> DataFrame:
    """Remove ``student_name`` from ``team_name``; returns the objects the teams take over from them."""
    t = Tables(spark, data_dir)
    change = registry.team_remove(requests, t.role_base, t.role_grants, t.catalog_objects)
    return _published(change.ownership, {"role_grants": change.role_grants, "catalog_objects": change.catalog_objects},
                      out_folder, t.version)


def empty_teams(spark: SparkSession, data_dir: str, teams: DataFrame, out_folder: str) -> DataFrame:
    """Remove every member of each ``team_name``; returns who was removed."""
    t = Tables(spark, data_dir)
    change = registry.team_remove_all(teams, t.role_base, t.role_grants, t.catalog_objects)
    return _published(change.status, {"role_grants": change.role_grants, "catalog_objects": change.catalog_objects}, out_folder, t.version)


def reassign_in_schema(spark: SparkSession, data_dir: str, requests: DataFrame, out_folder: str) -> DataFrame:
    """Give what ``old_owner`` owns in ``schema_name`` to ``new_owner``; returns the objects moved."""
    t = Tables(spark, data_dir)
    change = registry.reassign_in_schema(requests, t.catalog_objects)
    return _published(change.moved, {"catalog_objects": change.catalog_objects, "rejected_requests": change.rejected}, out_folder, t.version)


def reassign_objects(spark: SparkSession, data_dir: str, requests: DataFrame, out_folder: str) -> DataFrame:
    """Give each named object (``object_kind``, ``object_name``) to ``new_owner``; returns the objects moved."""
    t = Tables(spark, data_dir)
    change = registry.reassign_objects(requests, t.catalog_objects)
    return _published(change.moved, {"catalog_objects": change.catalog_objects, "rejected_requests": change.rejected}, out_folder, t.version)


def upgrade_activity_logs(spark: SparkSession, old_ddl: DataFrame, old_connections: DataFrame, out_folder: str) -> DataFrame:
    """Write both logs, kept in the old layout, in the current one; returns the new connection log."""
    publish(spark, out_folder, {"ddl_activity": ingest.upgrade_ddl_log(old_ddl),
                                "connection_activity": ingest.upgrade_connection_log(old_connections)})
    return Tables(spark, out_folder).connection_activity


def import_roster(spark: SparkSession, data_dir: str, roster_paths: str | list[str], out_folder: str,
                  header_map: dict[str, str] | None = None) -> DataFrame:
    """Register the students of a registrar's roster files; returns one request per roster line."""
    t = Tables(spark, data_dir)
    checkpoint_root(spark)
    requests = ingest.roster_requests(read_roster(spark, roster_paths, header_map)).checkpoint()
    batch = requests.select(
        F.monotonically_increasing_id().alias("seq"), "role_name", "full_name", "is_team", "group_name",
        F.lit(None).cast("string").alias("schema_name"), "extra_info", F.lit(True).alias("ok_if_role_exists"),
        F.lit(True).alias("ok_if_schema_exists"))
    result = registry.register(batch, t.role_base, t.role_grants, t.server_roles, t.catalog_schemas)
    publish(spark, out_folder, {**result.tables(), "refused_requests": result.refused}, t.version)
    return requests
