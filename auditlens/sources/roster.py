"""Registrar rosters: CSV with a header, one line per enrolled student.

Header names differ between institutions, so the reader takes a mapping from the file's
header names to the canonical roster columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.schemas import ROSTER_COLUMNS

# Header of the common registrar export, mapped to the canonical columns.
DEFAULT_HEADER_MAP = {
    "Last Name": "last_name",
    "First Name": "first_name",
    "Middle Name": "middle_name",
    "ID": "student_id",
    "Registration Status": "registration_status",
    "Level": "level",
    "Degree": "degree",
    "Program": "program",
    "Major": "major",
    "Class": "class_standing",
    "Credits": "credits",
    "Email": "email",
}


def read_roster(spark: SparkSession, paths: str | list[str], header_map: dict[str, str] | None = None) -> DataFrame:
    """Read roster CSV files (with a header) into the canonical roster columns, all as text.

    Columns missing from the file come back null; ``credits`` is cast to an integer.
    """
    mapping = header_map or DEFAULT_HEADER_MAP
    raw = spark.read.options(header="true", inferSchema="false", multiLine="true", escape='"').csv(paths)
    renamed = raw.select(*[F.col(f"`{c}`").alias(mapping[c]) for c in raw.columns if c in mapping])
    present = set(renamed.columns)
    return renamed.select(*[
        (F.col(c) if c in present else F.lit(None).cast("string")).alias(c) if c != "credits"
        else (F.col(c).try_cast("int") if c in present else F.lit(None).cast("int")).alias(c)
        for c in ROSTER_COLUMNS
    ])
