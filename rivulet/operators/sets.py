"""Bag and set operations on tables with the same columns.

Three meanings of "subtract" exist; this module names them apart:

- ``subtract_all_copies``: drop every copy of each row found on the right, keep other duplicates
  (``[4, 4, 6, 6] - [6] = [4, 4]``). Null equals null.
- ``except_distinct``: SQL ``EXCEPT``, distinct rows of the left not on the right (``[4]``).
- ``except_all``: SQL ``EXCEPT ALL``, one copy removed per right copy (``[4, 4, 6]``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Bag union by column name, duplicates kept; no shuffle."""
    return left.unionByName(right)


def intersect_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows present on both sides; null equals null.

    Both sides are deduplicated first (combined map-side), so the semi join that Spark runs for
    ``INTERSECT`` sees each value once per side even when one value fills a third of a side.
    """
    return left.distinct().intersect(right.distinct())


def subtract_all_copies(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left rows whose whole value occurs nowhere on the right, as often as they occur on the left."""
    cols = left.columns
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols]).distinct()
    cond = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, "left_anti")


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """SQL ``EXCEPT``: distinct left rows that are not on the right."""
    return left.subtract(right)


def except_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """SQL ``EXCEPT ALL``: each right row removes one copy from the left."""
    return left.exceptAll(right)
