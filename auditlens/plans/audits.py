"""Audit jobs: guarded schema drops, intended access, registry consistency, activity validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlens.operators import audits, membership
from auditlens.sources.tables import Tables


def schema_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged schema drops and drop-owned statements by current students."""
    t = Tables(spark, data_dir)
    return audits.schema_drop_audit(t.ddl_activity, membership.students(t.role_base, t.role_grants))


def schema_access_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongest intended access of each registered user to each schema."""
    t = Tables(spark, data_dir)
    return audits.schema_access_report(t.role_base, t.role_grants)


def registry_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows that disagree with the server catalog or lack their group role."""
    t = Tables(spark, data_dir)
    return audits.registry_consistency_audit(t.role_base, t.role_grants, t.server_roles, t.catalog_schemas)


def activity_batch_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored activity rows that would be refused on insert today, with the first reason."""
    t = Tables(spark, data_dir)
    return audits.activity_batch_validate(t.ddl_activity, t.connection_activity, t.role_base)
