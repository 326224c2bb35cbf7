"""Reports over the server catalog snapshot: owned objects, student tables, table listings, columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.config import DBMANAGER_GROUP, INSTRUCTOR_GROUP, KIND_NAMES


def kind_name(code) -> F.Column:
    """Readable kind of a catalog kind code (case-sensitive); null for an unknown code."""
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for k, v in KIND_NAMES.items():
        expr = F.when(c == k, v) if expr is None else expr.when(c == k, v)
    return expr


def owned_objects(catalog_objects: DataFrame, role_name: str | None = None) -> DataFrame:
    """Relations and functions with their owner and readable kind; one row per function overload.

    ``role_name`` limits the list to one owner; ``None`` lists every owner.
    """
    objs = catalog_objects if role_name is None else catalog_objects.where(F.col("owner_name") == role_name)
    return objs.select("owner_name", "object_name", "schema_name", kind_name("kind_code").alias("kind"))


def orphan_objects(catalog_objects: DataFrame, group: str | None = None) -> DataFrame:
    """Objects owned by the instructor or manager group roles rather than a person.

    ``group`` starting with 'i' (any case) picks the instructor group, 'd' the manager group;
    ``None`` lists both.
    """
    owners: list[str]
    if group is None:
        owners = [INSTRUCTOR_GROUP, DBMANAGER_GROUP]
    elif group.strip().lower().startswith("i"):
        owners = [INSTRUCTOR_GROUP]
    elif group.strip().lower().startswith("d"):
        owners = [DBMANAGER_GROUP]
    else:
        raise ValueError("group must start with 'i' (instructors) or 'd' (database managers)")
    return owned_objects(catalog_objects.where(F.col("owner_name").isin(owners)))


def student_tables(catalog_objects: DataFrame, student_names: DataFrame) -> DataFrame:
    """Distinct tables and views owned by students (``student_names.user_name``), in any schema, sorted."""
    table_type = (F.when(F.col("kind_code").isin("r", "p"), "TABLE").when(F.col("kind_code") == "v", "VIEW"))
    objs = (catalog_objects.where(F.col("kind_code").isin("r", "p", "v"))
            .select(F.col("owner_name").alias("user_name"), "schema_name",
                    F.col("object_name").alias("table_name"), table_type.alias("table_type")))
    return (objs.join(student_names.select("user_name"), "user_name", "left_semi").distinct()
            .orderBy("user_name", "schema_name", "table_name"))


def student_table_count(tables: DataFrame) -> DataFrame:
    """Rows of :func:`student_tables` per student; students owning nothing are absent."""
    return tables.groupBy("user_name").agg(F.count(F.lit(1)).alias("table_count"))


def list_tables(catalog_objects: DataFrame, schemas: DataFrame) -> DataFrame:
    """Tables, views and foreign tables of the requested schemas (``schemas.schema_name``)."""
    table_type = (F.when(F.col("kind_code").isin("r", "p"), "BASE TABLE")
                  .when(F.col("kind_code") == "v", "VIEW").when(F.col("kind_code") == "f", "FOREIGN TABLE"))
    objs = catalog_objects.where(F.col("kind_code").isin("r", "p", "v", "f"))
    return (objs.join(schemas.select("schema_name").distinct(), "schema_name", "left_semi")
            .select("schema_name", F.col("object_name").alias("table_name"), table_type.alias("table_type")))


def describe_tables(catalog_columns: DataFrame, tables: DataFrame) -> DataFrame:
    """Columns of the requested tables (``tables.schema_name, table_name``), type text with '(n)' lengths."""
    req = tables.select("schema_name", "table_name").distinct()
    type_text = F.when(F.col("max_length").isNotNull(),
                       F.concat(F.col("data_type"), F.lit("("), F.col("max_length").cast("string"), F.lit(")"))
                       ).otherwise(F.col("data_type"))
    return (catalog_columns.join(req, ["schema_name", "table_name"], "left_semi")
            .select("schema_name", "table_name", "column_name", "ordinal", type_text.alias("data_type_text"))
            .orderBy("schema_name", "table_name", "ordinal"))


def describable_tables(catalog_objects: DataFrame, kinds: Iterable[str] = ("r", "p", "v", "m")) -> DataFrame:
    """(schema_name, table_name) of every relation whose columns can be described."""
    return (catalog_objects.where(F.col("kind_code").isin(list(kinds)))
            .select("schema_name", F.col("object_name").alias("table_name")).distinct())


def column_exists(requests: DataFrame, catalog_columns: DataFrame) -> DataFrame:
    """For each distinct (schema_name, table_name, column_name) request: does that exact column exist?"""
    keys = ["schema_name", "table_name", "column_name"]
    known = catalog_columns.select(*keys).distinct().withColumn("column_exists", F.lit(True))
    return (requests.select(*keys).distinct().join(known, keys, "left")
            .select(*keys, F.coalesce(F.col("column_exists"), F.lit(False)).alias("column_exists")))
