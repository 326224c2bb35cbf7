"""Reports for SQL users: every report as a view, and those about users as functions with a name pattern too.

After :func:`register_reports`, ``SELECT * FROM student_activity`` gives the whole report and
``SELECT * FROM student_activity('stu_l%')`` the users whose names match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from auditlens.functions.text import strip_schema
from auditlens.plans import catalog, reports
from auditlens.plans import deployment as dep

PLAIN = {
    "user_overview": reports.user_overview,
    "team_members": reports.team_members,
    "team_summary": reports.team_summary,
    "student_tables": catalog.student_tables,
    "student_table_count": catalog.student_table_count,
}
GROUPS = {"students": "student", "instructors": "instructor", "dbmanagers": "dbmanager"}
MINE = {
    "my_activity_summary": reports.my_activity_summary,
    "my_ddl_activity": reports.my_ddl_activity,
    "my_connection_activity": reports.my_connection_activity,
    "my_activity": reports.my_activity,
}
BY_USER = {
    "user_activity_summary": reports.user_activity_summary,
    "student_activity_summary": reports.student_activity_summary,
    "user_ddl_activity": reports.user_ddl_activity,
    "user_connection_activity": reports.user_connection_activity,
    "user_activity": reports.user_activity,
    "student_activity": reports.student_activity,
}
# Masked reports, the report each one masks, and the column that loses its schema.
MASKED = {
    "student_activity_summary_anon": ("student_activity_summary", "last_ddl_object"),
    "student_activity_anon": ("student_activity", "ddl_object"),
}

# The pattern folded like a name: blanks around it go, and it is lower-cased unless it stands in double quotes.
_FOLDED = """CASE WHEN length(trim(user_pattern)) >= 2 AND startswith(trim(user_pattern), '"') AND endswith(trim(user_pattern), '"')
                  THEN substr(trim(user_pattern), 2, length(trim(user_pattern)) - 2) ELSE lower(trim(user_pattern)) END"""


def register_reports(spark: SparkSession, data_dir: str, caller: str = dep.CALLER, tz: str = dep.LOCAL_ZONE) -> list[str]:
    """Make every report available in SQL by its name, for this session; returns the names.

    ``caller`` is the user of the ``my_`` reports. Who is a student, and who is in which team, is settled when the
    reports are registered; register them again after the registry changes.
    """
    for name, job in PLAIN.items():
        job(spark, data_dir).createOrReplaceTempView(name)
    for name, group in GROUPS.items():
        reports.users_by_role(spark, data_dir, group).createOrReplaceTempView(name)
    for name, job in MINE.items():
        job(spark, data_dir, caller=caller, tz=tz).createOrReplaceTempView(name)
    for name, job in BY_USER.items():
        job(spark, data_dir, tz=tz).createOrReplaceTempView(name)
        _function(spark, name, name, "*")
    for name, (named, column) in MASKED.items():
        # keeps the name, which the pattern is matched with but no report shows
        spark.table(named).withColumn(column, strip_schema(column)).createOrReplaceTempView(f"{name}_by_user")
        spark.table(f"{name}_by_user").drop("user_name").createOrReplaceTempView(name)
        _function(spark, name, f"{name}_by_user", "* EXCEPT (user_name)")
    return [*PLAIN, *GROUPS, *MINE, *BY_USER, *MASKED]


def _function(spark: SparkSession, name: str, view: str, columns: str) -> None:
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(user_pattern STRING) RETURNS TABLE
                  RETURN SELECT {columns} FROM {view} WHERE user_name LIKE replace({_FOLDED}, '\\\\', '\\\\\\\\')""")


def report_views(spark: SparkSession, data_dir: str, user_pattern: str = " L%") -> DataFrame:
    """Register every report, and list how many rows each gives in SQL, in all and for the users matching a pattern."""
    quoted = user_pattern.replace("\\", "\\\\").replace("'", "\\'")

    def counted(name: str) -> DataFrame:
        matching = f"(SELECT count(*) FROM {name}('{quoted}'))" if name in {**BY_USER, **MASKED} else "CAST(NULL AS bigint)"
        return spark.sql(f"SELECT '{name}' AS report_name, count(*) AS row_count, {matching} AS matching_count FROM {name}")

    return reduce(DataFrame.unionAll, map(counted, register_reports(spark, data_dir)))
