"""Column-level helpers: every one returns a native Spark ``Column`` (no Python UDFs)."""

from auditlens.functions.names import fold_name, matches_like
from auditlens.functions.times import local_date, parse_log_time, to_local

__all__ = [
    "fold_name", "matches_like",
    "local_date", "parse_log_time", "to_local",
]
