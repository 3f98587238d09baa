"""Connected components of a link table, as repeated keyed minima.

Each round replaces the links of every node by links to its smallest neighbour, first looking at the larger
neighbours and then at the smaller ones. The table never grows, ends as one star per component, and the
number of rounds follows the logarithm of the longest chain, so neither links nor components pass through
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root


def _to_smallest_of_larger(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node around it."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))


def _to_smallest_of_smaller(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low")))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node with a link; ``component`` is the smallest node reachable.

    ``a`` and ``b`` name the two ends. Links to itself and links with a null end are ignored, repeated
    links count once, and a table without links gives an empty result.
    """
    checkpoint_root(links.sparkSession)
    ends = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    stars = ends.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") > F.col("low"))).distinct().checkpoint()
    state = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")))
    before, now = None, stars.select(state).first()[0]
    while now != before and now[0]:
        stars = _to_smallest_of_smaller(_to_smallest_of_larger(stars).distinct()).distinct().checkpoint()
        before, now = now, stars.select(state).first()[0]
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        stars.select("low", "low").distinct()
    )
