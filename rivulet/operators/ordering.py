"""Sorting, numbering and top-k.

``sort_with_position`` numbers a whole sorted table without a single-partition window: the range-sorted
table is checkpointed (so its partitions are fixed), each partition's row count is summed into an offset,
and the small offset table (one row per partition) is broadcast back. ``top_k`` keeps the limit inside
the sort, which Spark runs as a per-task top-k followed by one merge of k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root


def sort_with_position(df: DataFrame, order: Sequence[Column], pos: str = "pos", pos_type: str = "bigint") -> DataFrame:
    """The rows of ``df`` in ``order``, each with its 1-based position in that order.

    Rows tied on ``order`` get consecutive positions in no particular order. A row id is the last sort
    key, so the range partitioner can split even one sort value that fills a third of the table over
    several tasks.
    """
    checkpoint_root(df.sparkSession)
    with_id = df.withColumn("_row", F.monotonically_increasing_id())
    ordered = with_id.orderBy(*order, F.col("_row")).drop("_row").checkpoint(eager=True)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    per_part = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_pid", "_first", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset")
    )
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    position = (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast(pos_type)
    return numbered.select(position.alias(pos), *[F.col(c) for c in df.columns])


def top_k(df: DataFrame, order: Sequence[Column], k: int, pos: str = "pos", pos_type: str = "int") -> DataFrame:
    """The first ``k`` rows in ``order`` with positions 1 to k; duplicates kept."""
    head = df.orderBy(*order).limit(k)
    numbered = head.withColumn(pos, F.row_number().over(Window.orderBy(*order)).cast(pos_type))
    return numbered.select(pos, *df.columns)


def take_first(df: DataFrame, order: Sequence[Column], n: int, pos: str = "pos") -> DataFrame:
    """The first ``n`` rows in an explicit order (arrival order, for example)."""
    return top_k(df, order, n, pos)
