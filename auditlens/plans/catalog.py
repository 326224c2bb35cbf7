"""Catalog jobs: ownership inventories, student tables, table listings and column descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.operators import catalog, membership
from auditlens.sources.tables import Tables


def owned_objects(spark: SparkSession, data_dir: str, role_name: str | None = None) -> DataFrame:
    """Relations and functions with owner and readable kind (every owner unless ``role_name``)."""
    return catalog.owned_objects(Tables(spark, data_dir).catalog_objects, role_name)


def orphan_objects(spark: SparkSession, data_dir: str, group: str | None = None) -> DataFrame:
    """Objects owned by the instructor or manager group roles (both unless ``group``)."""
    return catalog.orphan_objects(Tables(spark, data_dir).catalog_objects, group)


def student_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tables and views owned by current students, in any schema."""
    t = Tables(spark, data_dir)
    return catalog.student_tables(t.catalog_objects, membership.students(t.role_base, t.role_grants))


def student_table_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tables and views each current student owns."""
    t = Tables(spark, data_dir)
    tables = catalog.student_tables(t.catalog_objects, membership.students(t.role_base, t.role_grants))
    return catalog.student_table_count(tables)


def list_tables(spark: SparkSession, data_dir: str, schema_name: str | None = None) -> DataFrame:
    """Tables and views of every schema, or of one, with a standard table type."""
    t = Tables(spark, data_dir)
    schemas = t.catalog_schemas if schema_name is None else t.catalog_schemas.where(F.col("schema_name") == schema_name)
    return catalog.list_tables(t.catalog_objects, schemas)


def describe_tables(spark: SparkSession, data_dir: str, schema_name: str | None = None,
                    table_name: str | None = None) -> DataFrame:
    """Columns of tables, views and materialized views, with '(n)' on character types: of all, of a schema's or of one."""
    t = Tables(spark, data_dir)
    columns, objects = t.catalog_columns, t.catalog_objects
    if schema_name is not None:
        columns, objects = columns.where(F.col("schema_name") == schema_name), objects.where(F.col("schema_name") == schema_name)
    if table_name is not None:
        columns, objects = columns.where(F.col("table_name") == table_name), objects.where(F.col("object_name") == table_name)
    return catalog.describe_tables(columns, catalog.describable_tables(objects))
