"""Text expressions shared by catalogue, feature and rerank jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\r\f\v\u00a0"
NO_GENRES = "(no genres listed)"  # the catalogue's marker for a movie without genres


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip(col: str | Column) -> Column:
    """Text without the white space around it, tabs and line ends included."""
    return F.trim(_c(col), F.lit(WHITE_SPACE))


def genre_tokens(col: str | Column = "genres") -> Column:
    """Pipe-separated tokens, trimmed, empty ones dropped; null gives an empty list."""
    parts = F.transform(F.split(F.coalesce(_c(col), F.lit("")), r"\|"), strip)
    return F.filter(parts, lambda t: t != "")


def first_genre(col: str | Column = "genres") -> Column:
    """Lower-cased first real genre token, or null when there is none."""
    tokens = F.filter(genre_tokens(col), lambda t: F.lower(t) != NO_GENRES)
    return F.lower(F.get(tokens, 0))


def norm_category(col: str | Column = "category") -> Column:
    """Trimmed, lower-cased category; null or empty becomes 'unknown'."""
    c = F.lower(F.trim(_c(col)))
    return F.when(c.isNull() | (c == ""), F.lit("unknown")).otherwise(c)


def norm_parent(parent: str | Column = "parent_category", category: str | Column = "category") -> Column:
    """Trimmed, lower-cased parent; a null parent is the category itself."""
    p = F.lower(F.trim(_c(parent)))
    return F.when(p.isNull(), norm_category(category)).otherwise(p)
