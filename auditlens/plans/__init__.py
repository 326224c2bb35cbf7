"""Jobs: each reads the stored tables under a data folder and returns one report DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters whose defaults come from
:mod:`auditlens.plans.deployment`. Reference SQL for checking a job lives in ``plans/sql``.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """SQL (DuckDB dialect, tables as views under their names) stating what job ``name`` returns."""
    path = resources.files("auditlens.plans") / "sql" / f"{name}.sql"
    return path.read_text() if path.is_file() else None
