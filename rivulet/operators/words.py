"""Word counting over lines of text, for static tables and streams alike."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import space_tokens


def words(df: DataFrame, line: str = "value", keep: Sequence[Column | str] = (), name: str = "word") -> DataFrame:
    """One row per token of each line (see ``space_tokens``), with the ``keep`` columns repeated."""
    return df.select(*keep, F.explode(space_tokens(line)).alias(name))


def word_count(df: DataFrame, line: str = "value", by: Sequence[Column] = (), name: str = "n") -> DataFrame:
    """Occurrences of each token, optionally per extra grouping columns ``by`` (already aliased).

    Counting is partial per task before the shuffle, so a very frequent word costs one row per task.
    """
    tokens = words(df, line, keep=list(by))
    group = [c for c in tokens.columns if c != "word"] + ["word"]
    return tokens.groupBy(*group).agg(F.count(F.lit(1)).alias(name))
