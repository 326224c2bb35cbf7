"""Native column helpers for texts as arrays of words."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# What separates words of letters and digits; everything beyond ASCII belongs to a word.
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: Column) -> Column:
    """The lower-cased words of a text in order; none for a null or empty text."""
    return F.array_remove(F.split(lower_ascii(text), NOT_WORD), "")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` (or a function within it) refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def runs_of(items: Column, length: int, build: Callable[[Column, Column], Column]) -> Column:
    """``build(position, run)`` for every run of ``length`` neighbouring items; positions count from 0."""
    return bind(items, lambda bound: F.when(F.size(bound) >= length, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(bound) - (length - 1), F.lit(1))),
        lambda i: build(i - 1, F.slice(bound, i, length)))).otherwise(F.array()))


def text_key(text: Column) -> list[Column]:
    """128 bits that stand for a text: two hash columns, ``t1`` and ``t2``."""
    text = F.coalesce(text, F.lit(""))
    return [F.xxhash64(text).alias("t1"), F.xxhash64(F.lit(1), text).alias("t2")]


def text_hash(text: Column) -> Column:
    """Tells texts of repeated rows apart that share an identifier."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def without(items: Column, places: Column) -> Column:
    """The items but those at ``places`` (sorted, from 0): the stretches between them, joined."""
    ends = F.concat(F.array(F.lit(-1)), places, F.array(F.size(items)))

    def stretches(bound: Column) -> Column:
        between = lambda i: F.slice(bound["items"], F.get(bound["ends"], i) + 2,
                                    F.get(bound["ends"], i + 1) - F.get(bound["ends"], i) - 1)
        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(bound["ends"]) - 2), between))

    return bind(F.struct(items.alias("items"), ends.alias("ends")), stretches)
