"""Key joins, anti joins and cogroup.

No join here carries a broadcast hint: Spark broadcasts a side only when its estimated or, with adaptive
execution, its measured size is under ``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles
both sides on the key. Adaptive skew handling splits a hot key's partition. Keys compare exactly; SQL
equality never matches null keys unless ``null_safe`` is set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.aggregates import expand_value_counts, value_counts_by_key


def join_by_key(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Equi-join on one column of the same name, kept once in the output.

    For ``how="right"`` the key column holds the right side's value, for ``"left"`` the left side's.
    """
    return left.join(right, on=key, how=how)


def anti_join_by_key(left: DataFrame, right: DataFrame, key: str, null_safe: bool = False) -> DataFrame:
    """Left rows whose key occurs nowhere on the right, kept as often as they occur.

    The right side is reduced to its distinct keys first. With ``null_safe`` a null key on the left is
    removed when the right holds a null; otherwise null-key rows always stay.
    """
    keys = right.select(F.col(key).alias("_rk")).distinct()
    cond = F.col(key).eqNullSafe(F.col("_rk")) if null_safe else F.col(key) == F.col("_rk")
    return left.join(keys, cond, "left_anti")


def cross_with_values(df: DataFrame, values: DataFrame, value: str, name: str | None = None) -> DataFrame:
    """Pair every row with every distinct non-null ``value`` of another table.

    The output is the full product by definition. The distinct value set is deduplicated before it is
    joined; Spark broadcasts it when it measures small and falls back to a partitioned product otherwise.
    """
    distinct = values.where(F.col(value).isNotNull()).select(F.col(value).alias(name or value)).distinct()
    return df.crossJoin(distinct)


def cogroup_lists(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_value: str,
    right_value: str,
    left_name: str,
    right_name: str,
) -> DataFrame:
    """For each key on either side, both sides' values as ascending lists; an absent side is ``[]``.

    A null key is one key. Both sides are first reduced to (key, value, count) rows, tagged and unioned,
    so the whole cogroup is one shuffle of compact rows and one grouping.
    """
    lc = value_counts_by_key(left, key, left_value)
    rc = value_counts_by_key(right, key, right_value)
    return _cogroup_tagged(lc, rc, key, left_value, right_value, left_name, right_name)


def _cogroup_tagged(
    lc: DataFrame,
    rc: DataFrame,
    key: str,
    left_value: str,
    right_value: str,
    left_name: str,
    right_name: str,
) -> DataFrame:
    l_struct = F.struct(F.col(left_value).alias("v"), F.col("_n"))
    r_struct = F.struct(F.col(right_value).alias("v"), F.col("_n"))
    left_t = lc.select(F.col(key), l_struct.alias("_l"))
    right_t = rc.select(F.col(key), r_struct.alias("_r"))
    l_type = left_t.schema["_l"].dataType.simpleString()
    r_type = right_t.schema["_r"].dataType.simpleString()
    tagged = left_t.withColumn("_r", F.lit(None).cast(r_type)).unionByName(
        right_t.withColumn("_l", F.lit(None).cast(l_type))
    )
    grouped = tagged.groupBy(key).agg(
        F.sort_array(F.collect_list("_l")).alias("_lv"),
        F.sort_array(F.collect_list("_r")).alias("_rv"),
    )

    return grouped.select(
        F.col(key),
        expand_value_counts(F.col("_lv"), "v").alias(left_name),
        expand_value_counts(F.col("_rv"), "v").alias(right_name),
    )


def select_renamed(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Project ``(source, target)`` column pairs."""
    return df.select(*[F.col(s).alias(t) for s, t in columns])


__all__ = [
    "anti_join_by_key",
    "cogroup_lists",
    "cross_with_values",
    "expand_value_counts",
    "join_by_key",
    "select_renamed",
]
