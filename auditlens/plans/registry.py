"""Registry jobs: validate and apply registrations, process removals, end-of-term clean-up.

Jobs that change tables publish all of them together to a folder, which the next job can read as its input: a stop at
any point leaves the former tables in force. It can be the input folder itself; by default it is a new one under the
checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlens.operators import membership, registry
from auditlens.plans import deployment as dep
from auditlens.session import checkpoint_root, scratch_path
from auditlens.sources.tables import Tables
from auditlens.sources.versions import publish


def registry_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registration request with its folded name and schema and the first reason it is refused."""
    t = Tables(spark, data_dir)
    judged = registry.validate_requests(t.role_requests, t.role_base, t.server_roles, t.catalog_schemas)
    return judged.select("seq", "role_name", "schema_name", "reason")


def registry_register(spark: SparkSession, data_dir: str, out_folder: str | None = None) -> DataFrame:
    """Apply the registration requests; returns the whole new registry.

    Publishes the new registry, grants, server roles and schemas, the refused requests, and the ledger of decided
    requests: running the job again on what it published changes nothing.
    """
    t = Tables(spark, data_dir)
    folder = out_folder or scratch_path(spark, "registry")
    ledger = t.decided_requests if "decided_requests" in t.version.tables else None
    result = registry.register(t.role_requests, t.role_base, t.role_grants, t.server_roles, t.catalog_schemas, ledger)
    new = {"decided_requests": result.decided}
    publish(spark, folder, {**result.tables(), "refused_requests": result.refused, **(new if ledger is None else {})}, t.version,
            appended=None if ledger is None else new)
    return Tables(spark, folder).role_base


def registry_rerun_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which waiting registration requests were applied already, and which waiting batches were sent before."""
    return registry.rerun_requests(Tables(spark, data_dir).role_request_log)


def membership_upkeep(spark: SparkSession, data_dir: str, out_folder: str | None = None) -> DataFrame:
    """Apply the team requests and bring the stored memberships up to date; returns every membership gained or lost.

    Publishes the new grants, what teams take over from leavers, and the ``memberships``. Those already published with
    the tables are built upon; otherwise they are worked out first.
    """
    t = Tables(spark, data_dir)
    checkpoint_root(spark)
    if "memberships" in t.version.tables:
        stored = t.memberships
    else:
        stored = membership.membership_closure(t.role_base, t.role_grants, t.server_roles)
    teams = registry.change_teams(t.team_requests, t.role_base, t.role_grants, t.catalog_objects)
    grants = teams.role_grants.checkpoint()
    memberships, changes = membership.refresh_closure(stored, t.role_grants, grants)
    changes = changes.checkpoint()
    publish(spark, out_folder or scratch_path(spark, "memberships"),
            {"role_grants": grants, "catalog_objects": teams.catalog_objects, "memberships": memberships}, t.version)
    return changes


def role_offboard(spark: SparkSession, data_dir: str, out_folder: str | None = None,
                  acting_user: str = dep.ACTING_USER) -> DataFrame:
    """Process the removal requests; returns one status row per request row."""
    t = Tables(spark, data_dir)
    result = registry.offboard(t.offboard_requests, t.role_base, t.role_grants, t.server_roles, t.catalog_objects,
                               t.catalog_schemas, acting_user)
    status = result.status.checkpoint()
    publish(spark, out_folder or scratch_path(spark, "offboard"),
            {**result.tables(), "object_actions": result.object_actions, "schema_actions": result.schema_actions}, t.version)
    return status


def term_changeover(spark: SparkSession, data_dir: str, out_folder: str | None = None,
                    acting_user: str = dep.ACTING_USER) -> DataFrame:
    """Move from one term to the next: remove leavers, register newcomers, change teams, and publish it all together.

    Returns what became of each role. The refused requests of each batch are published with the tables; the
    activity logs stay as they are.
    """
    t = Tables(spark, data_dir)
    checkpoint_root(spark)
    names = ("role_base", "role_grants", "server_roles", "catalog_schemas", "catalog_objects")
    change = registry.change_term(t.offboard_requests, t.role_requests, t.team_requests, {name: getattr(t, name) for name in names}, acting_user)
    folder = out_folder or scratch_path(spark, "term")
    publish(spark, folder, {**change.tables, **change.refused}, t.version)
    new = Tables(spark, folder)
    return registry.registry_changes(t.role_base, new.role_base, new.role_grants)


def offboard_ownership_plan(spark: SparkSession, data_dir: str, acting_user: str = dep.ACTING_USER) -> DataFrame:
    """Every schema and object of roles about to be removed, and whether it is kept, dropped or given to whom."""
    t = Tables(spark, data_dir)
    result = registry.offboard(t.offboard_requests, t.role_base, t.role_grants, t.server_roles, t.catalog_objects,
                               t.catalog_schemas, acting_user)
    schemas = result.schema_actions.selectExpr("'schema' AS item_type", "schema_name", "CAST(NULL AS string) AS object_name",
                                               "CAST(NULL AS string) AS kind_code", "CAST(NULL AS string) AS signature", "old_owner",
                                               "action AS decision", "new_owner")
    return schemas.unionByName(result.object_actions.selectExpr(
        "'object' AS item_type", "schema_name", "object_name", "kind_code", "signature", "old_owner", "action AS decision", "new_owner"))


def _ownership_of(result: registry.Offboarding, t: Tables, folder: str) -> DataFrame:
    publish(t.spark, folder, {**result.tables(), "object_actions": result.object_actions, "schema_actions": result.schema_actions}, t.version)
    actions = Tables(t.spark, folder).object_actions
    return actions.where("action = 'reassign'").select(*registry.OWNERSHIP_COLUMNS)


def drop_all_students(spark: SparkSession, data_dir: str, out_folder: str | None = None,
                      acting_user: str = dep.ACTING_USER) -> DataFrame:
    """End-of-term removal of every student; returns the objects handed to the acting instructor."""
    t = Tables(spark, data_dir)
    result = registry.drop_all_students(t.role_base, t.role_grants, t.server_roles, t.catalog_objects,
                                        t.catalog_schemas, acting_user)
    return _ownership_of(result, t, out_folder or scratch_path(spark, "drop-students"))


def drop_all_teams(spark: SparkSession, data_dir: str, out_folder: str | None = None,
                   acting_user: str = dep.ACTING_USER) -> DataFrame:
    """Remove every team; returns the team-owned objects handed to the acting instructor."""
    t = Tables(spark, data_dir)
    result = registry.drop_all_teams(t.role_base, t.role_grants, t.server_roles, t.catalog_objects,
                                     t.catalog_schemas, acting_user)
    return _ownership_of(result, t, out_folder or scratch_path(spark, "drop-teams"))
