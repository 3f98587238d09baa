"""Bounded samples of labelled texts to train classifiers on."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.storage import stored


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, combine: Callable[[str], Column], max_rows: int = 20_000
) -> DataFrame:
    """``text`` and ``label`` of at most ``max_rows`` different texts of ``docs`` that ``labels`` marks 0 or 1.

    Both tables have a ``doc_id``. Texts are chosen by their hash, so the choice depends on their content alone, and
    only ids and hashes are joined and shuffled before it. ``combine`` settles a text with several labels. Rows with
    a null text, label or doc_id are left out. The sample is stored, so that all steps of a training read it.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("order")).where("text is not null")
    marks = labels.select("doc_id", F.col(label).cast("int").alias(label)).where(F.col(label).isin(0, 1))
    hashed = texts.select("doc_id", "order").join(marks, "doc_id")
    distinct = hashed.groupBy("order").agg(F.min("doc_id").alias("doc_id"), combine(label).alias(label))
    chosen = stored(distinct.orderBy("order").limit(max_rows), "training_ids")
    # The chosen ids are few by the limit above, whatever the size of the tables.
    found = texts.join(F.broadcast(chosen), ["doc_id", "order"])
    return stored(found.dropDuplicates(["order"]).select("text", label), "training_texts")
