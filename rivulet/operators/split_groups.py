"""Running totals, ranks and sizes for groups that may hold a large share of all rows.

A window over a whole group runs in one task. Here a group is cut along its order into cells, such as the hours of
event time or ranges of a mean. Each cell has its own window, and only one row per cell passes through a window over
the group to say what lies before the cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Groups with more than this share of all rows are joined by broadcast; there are at most as many as its inverse.
HOT_SHARE = 0.001


def _with_earlier(df: DataFrame, totals: DataFrame, keys: Sequence[str], cell_order: Column, names: Sequence[str]) -> DataFrame:
    """Add columns ``names`` of ``totals``, which has a row per group and cell: their sums over the cells before a row's own."""
    renamed = [f"_key{i}" for i in range(len(keys))]
    cells = totals.select(*[F.col(k).alias(n) for k, n in zip(keys, renamed)], F.col("_cell").alias("_own"), *names)
    before = Window.partitionBy(*renamed).orderBy(cell_order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = cells.select(*renamed, "_own", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(name) for name in names])
    same = F.col("_cell") == F.col("_own")
    for key, name in zip(keys, renamed):
        same = same & F.col(key).eqNullSafe(F.col(name))
    return df.join(earlier, same).drop(*renamed, "_own")


def running_sums(df: DataFrame, keys: Sequence[str], cell: Column, order: Sequence[str], values: dict[str, Column]) -> DataFrame:
    """Add each of ``values`` by its name: its sum over the rows of the group up to and including this one, in ``order``.

    ``cell`` must not be null and must grow with ``order``, rows tied on its first column sharing a cell. A null key
    is a group.
    """
    ordered = Window.partitionBy(*keys, "_cell").orderBy(*order)
    within = ordered.rowsBetween(Window.unboundedPreceding, 0)
    sums = [F.sum(value).over(within).alias(f"_sum_{name}") for name, value in values.items()]
    celled = df.withColumn("_cell", cell).where("_cell is not null")
    summed = celled.select("*", *sums, F.lead(F.lit(True)).over(ordered).isNull().alias("_last"))
    # The last row of a cell holds its totals. Grouping the rows for them would shuffle all rows once more.
    totals = summed.where("_last").select(*keys, "_cell", *[F.col(f"_sum_{name}").alias(f"_earlier_{name}") for name in values])
    placed = _with_earlier(summed, totals, keys, F.asc("_own"), [f"_earlier_{name}" for name in values])
    return placed.select(*df.columns, *[(F.col(f"_earlier_{name}") + F.col(f"_sum_{name}")).alias(name) for name in values])


def running_sum(df: DataFrame, keys: Sequence[str], cell: Column, order: Sequence[str], value: Column, name: str) -> DataFrame:
    """``running_sums`` of one value."""
    return running_sums(df, keys, cell, order, {name: value})


def rank_highest(df: DataFrame, keys: Sequence[str], value: str, cell: Column, name: str = "rank") -> DataFrame:
    """Add ``name``: 1 + the number of rows of the group with a higher ``value``, so equal values share a rank.

    ``cell`` must not be null and must grow with ``value``, equal values sharing a cell. A null key is a group.
    """
    celled = df.withColumn("_cell", cell)
    within = F.rank().over(Window.partitionBy(*keys, "_cell").orderBy(F.desc(value)))
    totals = celled.groupBy(*keys, "_cell").agg(F.count(F.lit(1)).alias("_earlier"))
    ranked = _with_earlier(celled.withColumn("_rank", within), totals, keys, F.desc("_own"), ["_earlier"])
    return ranked.withColumn(name, (F.col("_earlier") + F.col("_rank")).cast("bigint")).select(*df.columns, name)


def with_group_size(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add ``name``: the number of rows that share the value of ``key``, which must not be null.

    ``df`` is read several times, so it should be stored. The few very large groups get their size by a broadcast
    whose rows are bounded, so their rows are never gathered by key.
    """
    sizes = df.groupBy(F.col(key).alias("_group")).agg(F.count(F.lit(1)).alias(name))
    border = max(1000, int(df.count() * HOT_SHARE))
    hot = F.broadcast(sizes.where(F.col(name) > border))
    same = F.col(key) == F.col("_group")
    large = df.join(hot, same)
    small = df.join(hot, same, "left_anti").join(sizes.where(F.col(name) <= border), same)
    return large.unionByName(small).drop("_group")
