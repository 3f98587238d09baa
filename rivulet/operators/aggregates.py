"""Keyed and whole-table aggregation.

All of these use built-in aggregate functions, so Spark combines partial results on the map side before
the shuffle: a hot key costs one partial row per task, not one shuffled row per input row. Operators that
must return every value of a key (lists, trails) first collapse what they can (equal values, time chunks)
so that the shuffle carries compact partial results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _one():
    return F.lit(1)


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def reduce_all(df: DataFrame, value: str, name: str = "total") -> DataFrame:
    """Sum of the non-null values; null when there are none."""
    return df.agg(F.sum(value).alias(name))


def fold_all(df: DataFrame, value: str, zero: float, partitions: int = 0, name: str = "total") -> DataFrame:
    """Fold from a start value that is added once per partition and once more at the end.

    ``partitions`` is the partition count the fold is defined over; 0 adds the start value once.
    """
    total = F.coalesce(F.sum(value), F.lit(0.0)) + F.lit(float(zero) * (partitions + 1))
    return df.agg(total.alias(name))


def aggregate_all(df: DataFrame, value: str) -> DataFrame:
    """Sum, row count and count of non-null values in one pass."""
    return df.agg(
        F.sum(value).alias("total"),
        F.count(_one()).alias("n"),
        F.count(value).alias("n_scored"),
    )


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """Row count; reads no columns from Parquet."""
    return df.agg(F.count(_one()).alias(name))


def count_by_key(df: DataFrame, keys: str | Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key; a null key is one group."""
    return df.groupBy(*_cols(keys)).agg(F.count(_one()).alias(name))


def count_by_value(df: DataFrame, name: str = "n") -> DataFrame:
    """Frequency of each whole row."""
    return count_by_key(df, df.columns, name)


def count_filtered_by_key(df: DataFrame, keys: str | Sequence[str], condition: Column | str, name: str = "n") -> DataFrame:
    """Rows per key among those passing ``condition``; keys with none are absent."""
    return count_by_key(df.where(condition), keys, name)


def sum_by_key(df: DataFrame, keys: str | Sequence[str], value: str, name: str = "total") -> DataFrame:
    """Sum of the non-null values per key; null for a key whose values are all null."""
    return df.groupBy(*_cols(keys)).agg(F.sum(value).alias(name))


def avg_by_key(df: DataFrame, keys: str | Sequence[str], value: str, name: str = "mean", count_name: str = "n_scored") -> DataFrame:
    """Mean of the non-null values per key, with how many values it is over."""
    return df.groupBy(*_cols(keys)).agg(F.avg(value).alias(name), F.count(value).alias(count_name))


def value_counts_by_key(df: DataFrame, keys: str | Sequence[str], value: str) -> DataFrame:
    """``(keys, value, _n)``: how often each value occurs per key. The compact form of a value list."""
    return df.groupBy(*_cols(keys), value).agg(F.count(_one()).alias("_n"))


def expand_value_counts(counts: Column, value: str) -> Column:
    """Turn a sorted array of ``struct(value, _n)`` into the list with each value repeated ``_n`` times."""
    return F.flatten(F.transform(counts, lambda c: F.array_repeat(c[value], c["_n"].cast("int"))))


def group_values(df: DataFrame, keys: str | Sequence[str], value: str, name: str = "values") -> DataFrame:
    """Every value of each key as one ascending list, nulls first, repeats kept.

    Equal values are counted before the shuffle, so a hot key sends one row per distinct value to the
    task that builds its list, instead of one row per occurrence.
    """
    k = _cols(keys)
    counts = value_counts_by_key(df, k, value)
    lists = counts.groupBy(*k).agg(F.sort_array(F.collect_list(F.struct(value, "_n"))).alias("_vc"))
    return lists.select(*k, expand_value_counts(F.col("_vc"), value).alias(name))


def concat_by_key(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    order: Sequence[str],
    chunk: Column,
    first_sep: str = "_",
    sep: str = "@",
    null_text: str = "null",
    name: str = "trail",
    count_name: str = "n",
) -> DataFrame:
    """One string per key: the first value, ``first_sep``, then ``sep`` and each later value, in order.

    With the default separators the values success, fail, request give ``success_@fail@request``; a null
    value is written as ``null_text``.

    ``order`` gives the row order within a key. ``chunk`` must not decrease along that order (for example
    the hour of an arrival time); each (key, chunk) part is built by its own task and the parts are then
    joined in chunk order, so one busy key is spread over many tasks.
    """
    k = _cols(keys)
    text = F.coalesce(F.col(value).cast("string"), F.lit(null_text)).alias("_v")
    parts = df.groupBy(*k, chunk.alias("_chunk")).agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in order], text))).alias("_rows"),
        F.count(_one()).alias("_n"),
    )
    parts = parts.select(
        *k,
        "_chunk",
        "_n",
        F.array_join(F.transform("_rows", lambda r: F.concat(F.lit(sep), r["_v"])), "").alias("_s"),
        F.element_at("_rows", 1)["_v"].alias("_first"),
    )
    whole = parts.groupBy(*k).agg(
        F.sort_array(F.collect_list(F.struct("_chunk", "_s", "_first"))).alias("_parts"),
        F.sum("_n").alias(count_name),
    )
    joined = F.array_join(F.transform("_parts", lambda p: p["_s"]), "")
    first = F.element_at("_parts", 1)["_first"]
    rest_from = F.length(first) + F.lit(len(sep) + 1)
    trail = F.concat(first, F.lit(first_sep), joined.substr(rest_from, F.length(joined)))
    return whole.select(*k, trail.alias(name), F.col(count_name))


def last_by_key(df: DataFrame, keys: str | Sequence[str], values: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key holding ``values`` of the row that is greatest in ``order``; later wins."""
    k = _cols(keys)
    best = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order]))
    return df.groupBy(*k).agg(best.alias("_best")).select(*k, *[F.col("_best")[v].alias(v) for v in values])
