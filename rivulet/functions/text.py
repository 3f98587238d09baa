"""Column expressions over text: word tokens, integer text and inclusive ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(line: Column | str) -> Column:
    """Split a line on every single space (U+0020) the way the word-count job does.

    An empty line is one empty token. Otherwise empty tokens at the end are dropped (so a line of
    only spaces has none) and empty tokens at the start or between two spaces are kept. Tabs, other
    white space, case and punctuation stay inside tokens.
    """
    v = _col(line)
    trimmed = F.rtrim(v)
    return (
        F.when(v == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def integer_text(text: Column | str) -> Column:
    """Read text as an integer after trimming white space; null when it is not a plain integer or too large."""
    t = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("int"))


def inclusive_range(start: Column | str, stop: Column | str) -> Column:
    """Ascending run ``start, start + 1, ..., stop``; empty (null) when start > stop or either is null."""
    a, b = _col(start), _col(stop)
    return F.when(a <= b, F.sequence(a, b))
