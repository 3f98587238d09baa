"""Time-bucketed counts: tumbling and sliding windows, calendar buckets and watermarked windows.

The same functions serve a static table and a streaming DataFrame. Windows are half-open
``[start, end)`` and aligned to the UTC epoch (a day runs midnight to midnight UTC); Spark refuses
months, so calendar months and days are grouped on a date column instead. A sliding window puts each row
into ``size / slide`` windows, which multiplies the rows the aggregation sees by that factor.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.times import epoch_floor


def _one():
    return F.lit(1)


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def window_counts(
    df: DataFrame,
    ts: str,
    keys: str | Sequence[str],
    size: str,
    slide: str | None = None,
    watermark: str | None = None,
    name: str = "n",
) -> DataFrame:
    """Rows per window and key, with ``window_start`` and ``window_end`` columns.

    With ``watermark`` (a delay such as ``"10 seconds"``) a stream drops rows whose window has already
    closed and frees the state of closed windows; without one, state is kept for every window.
    """
    src = df.withWatermark(ts, watermark) if watermark else df
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    counted = src.groupBy(win.alias("window"), *_cols(keys)).agg(F.count(_one()).alias(name))
    return counted.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *_cols(keys),
        name,
    )


def slots_to_windows(slots: DataFrame, keys: str | Sequence[str], size: str, slide: str, name: str = "n") -> DataFrame:
    """Sliding window counts from ``slots``, the ``window_counts`` in tumbling windows of length ``slide``.

    ``size`` must be a multiple of ``slide``, so that all rows of a slot lie in the same windows (see ``in_whole_slots``).
    """
    return _in_sliding_windows(slots, "window_start", keys, size, slide, F.sum(name).alias(name))


def in_whole_slots(spark: SparkSession, size: str, slide: str) -> bool:
    """Whether windows of length ``size`` consist of whole slots of length ``slide``."""
    micros = [f"unix_micros(timestamp_seconds(0) + INTERVAL '{length}')" for length in (size, slide)]
    return spark.sql(f"SELECT {micros[0]} % {micros[1]} = 0 AS whole").first().whole


def sliding_counts(df: DataFrame, ts: str, keys: str | Sequence[str], size: str, slide: str, name: str = "n") -> DataFrame:
    """``window_counts`` of a static table in sliding windows, for keys with few rows in a window."""
    return _in_sliding_windows(df, ts, keys, size, slide, F.count(_one()).alias(name))


def _in_sliding_windows(df: DataFrame, ts: str, keys: str | Sequence[str], size: str, slide: str, total: Column) -> DataFrame:
    """``total`` per sliding window and key.

    Nearly every row is a group of its own in each of its windows. Grouping before the shuffle would gather all of these
    in memory and join few, so the rows are dealt out first, to ``spark.sql.shuffle.partitions`` tasks.
    """
    k = _cols(keys)
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.select(F.window(ts, size, slide).alias("window"), *df.columns).repartition(tasks, "window", *k)
    summed = dealt.groupBy("window", *k).agg(total)
    values = [c for c in summed.columns if c not in ("window", *k)]
    return summed.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *k, *values)


def grain_counts(
    df: DataFrame, ts: str, keys: str | Sequence[str], grains: dict[str, int], name: str = "n", count: Column | None = None
) -> DataFrame:
    """Tumbling-window counts of a static table at several window lengths (in seconds) in one result, labelled by ``grain``.

    ``count`` says for how many events a row stands (default: one). Each grain is counted on its own, so a task
    holds the groups of one grain at a time.
    """
    k = _cols(keys)
    timed = df.where(F.col(ts).isNotNull())
    total = F.count(_one()) if count is None else F.sum(count)

    def counted(label: str, seconds: int) -> DataFrame:
        per_window = timed.groupBy(epoch_floor(ts, seconds).alias("window_start"), *k).agg(total.alias(name))
        end = F.timestamp_micros(F.unix_micros("window_start") + seconds * 1_000_000)
        return per_window.select(F.lit(label).alias("grain"), "window_start", end.alias("window_end"), *k, name)

    return reduce(DataFrame.unionByName, [counted(label, seconds) for label, seconds in grains.items()])


def bucket_counts(df: DataFrame, bucket: Column, bucket_name: str, keys: str | Sequence[str], name: str = "n") -> DataFrame:
    """Rows per computed bucket (a calendar date or month, say) and key; null buckets are left out."""
    k = _cols(keys)
    return (
        df.select(bucket.alias(bucket_name), *k)
        .where(F.col(bucket_name).isNotNull())
        .groupBy(bucket_name, *k)
        .agg(F.count(_one()).alias(name))
    )


def batch_start(ts: str, interval: str) -> Column:
    """Start of the epoch-aligned arrival batch of length ``interval`` holding ``ts``."""
    return F.window(ts, interval).start


def batch_end(ts: str, interval: str) -> Column:
    """End of the arrival batch, the moment it closes."""
    return F.window(ts, interval).end


def replay_watermark_counts(
    df: DataFrame,
    event_ts: str,
    arrival_ts: str,
    keys: str | Sequence[str],
    size: str,
    delay_seconds: int,
    batch_seconds: int = 3600,
    name: str = "n",
) -> DataFrame:
    """Watermarked tumbling counts of a stored feed, replayed as if it had streamed in arrival batches.

    The feed is cut into micro-batches of ``batch_seconds`` length by arrival time. The watermark in force for a
    batch is the largest event time of all earlier batches minus ``delay_seconds``; a row is dropped when
    its window ends at or before that watermark. This is the result a stream with that trigger would
    produce, computed as one distributed job over one scan: the per-batch maxima form a table with one
    row per batch, which is all the running maximum needs.
    """
    k = _cols(keys)
    rows = df.where(F.col(event_ts).isNotNull()).select(
        *k, event_ts, epoch_floor(arrival_ts, batch_seconds).alias("_batch"), F.window(event_ts, size).alias("_w")
    )
    # One scan: rows collapse to (batch, window, key) with their count and latest event time. Whether a
    # row is dropped depends only on its batch and window, so the rest works on these compact rows.
    cells = rows.groupBy("_batch", "_w", *k).agg(F.count(_one()).alias("_n"), F.max(event_ts).alias("_max"))
    per_batch = cells.groupBy("_batch").agg(F.max("_max").alias("_max"))
    earlier = Window.orderBy("_batch").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select(
        "_batch",
        (F.max("_max").over(earlier) - F.make_dt_interval(secs=F.lit(delay_seconds))).alias("_mark"),
    )
    kept = cells.join(marks, "_batch").where(F.col("_mark").isNull() | (F.col("_w.end") > F.col("_mark")))
    counted = kept.groupBy("_w", *k).agg(F.sum("_n").alias(name))
    return counted.select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *k, name
    )
