"""Identifier folding and LIKE matching on role names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_name(col: Column | str) -> Column:
    """Fold an identifier the way the server does for unquoted names.

    Surrounding white space is trimmed. A value wrapped in double quotes loses that one
    pair of quotes and keeps its case; any other value is lower-cased. Null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    return F.when(quoted, t.substr(F.lit(2), F.length(t) - 2)).otherwise(F.lower(t))


def fold_text(value: str | None) -> str | None:
    """Fold a single argument value on the client side (same rule as :func:`fold_name`)."""
    if value is None:
        return None
    t = value.strip(" ")
    if len(t) >= 2 and t.startswith('"') and t.endswith('"'):
        return t[1:-1]
    return t.lower()


def matches_like(col: Column | str, pattern: str) -> Column:
    """True when the column matches the LIKE pattern as a whole, with no escape character."""
    c = F.col(col) if isinstance(col, str) else col
    return c.like(pattern.replace("\\", "\\\\"))
