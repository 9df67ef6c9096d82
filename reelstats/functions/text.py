"""Column expressions for titles, genres and title words (all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space as Java's \s sees it (space, tab, newline, vertical tab,
# form feed, carriage return).
OUTER_SPACE = r"^\s+|\s+$"

# A title that ends in " (dddd)"; the greedy name takes every earlier group,
# so the last parenthesised year wins. (?s) lets the name hold any character.
TITLE_YEAR = r"(?s)^(.*) \((\d{4})\)$"

# A word: a run of Unicode letters and digits, optionally joined to further
# runs by an apostrophe (straight or typographic).
WORD = r"[\p{L}\p{N}]+(?:['’][\p{L}\p{N}]+)*"


def strip_outer(c: Column) -> Column:
    return F.regexp_replace(c, OUTER_SPACE, "")


def title_name(title: Column) -> Column:
    """Name part of a title: the text before the last ' (dddd)', or the whole
    trimmed title when there is no such group."""
    t = strip_outer(title)
    return F.when(t.rlike(TITLE_YEAR), F.regexp_extract(t, TITLE_YEAR, 1)).otherwise(t)


def title_year(title: Column) -> Column:
    t = strip_outer(title)
    return F.when(t.rlike(TITLE_YEAR), F.regexp_extract(t, TITLE_YEAR, 2).cast("int"))


def title_matched(title: Column) -> Column:
    return F.coalesce(strip_outer(title).rlike(TITLE_YEAR), F.lit(False))


def genre_parts(genres: Column) -> Column:
    """Genres split on '|' with empty parts dropped; null genres give []."""
    parts = F.filter(F.split(genres, r"\|"), lambda x: x != F.lit(""))
    return F.coalesce(parts, F.array().cast("array<string>"))


def padded(parts: Column, i: int, fill: str = "None") -> Column:
    """The i-th (1-based) element of an array, or ``fill`` past its end."""
    return F.coalesce(F.get(parts, i - 1), F.lit(fill))


def words(text: Column) -> Column:
    """Array of word tokens of ``text`` in order (case and accents kept)."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), 0),
                      F.array().cast("array<string>"))
