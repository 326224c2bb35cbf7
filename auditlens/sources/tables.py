"""Reading the stored tables.

Each table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of parts), or where the last version
published to ``data_dir`` says (see :mod:`auditlens.sources.versions`). Reads are
lazy and column-pruned by Catalyst, so a job touches only the columns and row groups it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlens import schemas
from auditlens.sources.versions import current_version


def read_table(spark: SparkSession, paths: list[str], name: str) -> DataFrame:
    """Read one stored table with its declared schema (no footer sampling to infer it).

    A table stored partitioned (for example by day) reads the same; its partition columns
    are dropped unless declared, and filters on them prune whole folders.
    """
    declared = schemas.TABLES.get(name)
    if declared is None:
        return spark.read.parquet(*paths)
    df = spark.read.schema(declared).parquet(*paths)
    return df.select(*[f.name for f in declared.fields])


class Tables:
    """Lazy accessors for the tables under one folder, e.g. ``Tables(spark, path).role_base``.

    All tables are those of the version in force when this object was made.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.version = current_version(spark, data_dir)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.version.paths(name), name)
