"""Hashtag strings: the stored form joins a post's tags with commas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tags(col: Column) -> Column:
    """Single tags of a stored hashtag string: split on commas, strip white
    space around each piece, drop empty pieces. NULL input gives NULL."""
    pieces = F.split(col, ",")
    stripped = F.transform(pieces, lambda p: F.regexp_replace(p, r"(?U)^\s+|\s+$", ""))
    return F.filter(stripped, lambda p: F.length(p) > 0)


def has_tag(col: Column, tag: str) -> Column:
    """True when one of the single tags equals ``tag`` exactly (case matters)."""
    return F.coalesce(F.array_contains(split_tags(col), F.lit(tag)), F.lit(False))


def nonempty_tags(col: str = "hashtags") -> Column:
    """Rows that carry a whole hashtag string: not NULL and not ''."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit(""))
