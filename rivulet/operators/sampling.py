"""Repeatable random samples.

A row is drawn by a hash of the seed and the row's identity, never of its content, so two identical rows are two
independent draws. Rows of a file table are identified by file name and position in the file: the same seed gives
the same rows however the files are split into tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILE_ROW = ("_metadata.file_name", "_metadata.row_index")


def _draw(seed: int, row_id: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(seed), *row_id)


def sample_fraction(df: DataFrame, fraction: float, seed: int, row_id: Sequence[str] = FILE_ROW) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (Bernoulli, no replacement).

    ``row_id`` names columns that identify a row; the default suits a table read from Parquet files.
    """
    return df.where(_draw(seed, row_id).cast("double") / 2.0**64 + 0.5 < fraction)


def sample_n(df: DataFrame, n: int, seed: int, row_id: Sequence[str] = FILE_ROW) -> DataFrame:
    """Exactly ``min(n, rows)`` rows chosen uniformly without replacement.

    The n smallest draws win: a distributed top-n, no full sort.
    """
    keyed = df.select("*", _draw(seed, row_id).alias("_key"), *[F.col(c).alias(f"_id{i}") for i, c in enumerate(row_id)])
    ties = [f"_id{i}" for i in range(len(row_id))]
    return keyed.orderBy("_key", *ties).limit(n).drop("_key", *ties)
