"""How active a key is over time: spells of activity between silences, and counts over the time just before an event.

Both stay linear for a key that holds most of the rows. Events of one key within a slot of time as long as the silence
that ends a spell always share a spell, so a slot shrinks to its first and last event before anything is put in order.
Trailing counts come from a running sum that an event enters at its own time and leaves when the span has passed; a
sliding window frame would count the whole span again for every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.times import epoch_floor


def _later(ts: str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + seconds * 1_000_000)


def slots(events: DataFrame, keys: Sequence[str], ts: str, silence: int, sums: dict[str, Column] | None = None) -> DataFrame:
    """First and last event of each key in each slot of ``silence`` seconds, with ``sums``, aggregates that can be added up.

    Works on a static table or a stream. Rows without a time are left out; a null key is a group.
    """
    totals = [total.alias(name) for name, total in (sums or {}).items()]
    timed = events.where(F.col(ts).isNotNull())
    return timed.groupBy(*keys, epoch_floor(ts, silence).alias("slot")).agg(F.min(ts).alias("first"), F.max(ts).alias("last"), *totals)


def spells(slotted: DataFrame, keys: Sequence[str], silence: int, sums: Sequence[str] = ()) -> DataFrame:
    """Join ``slots`` into spells: events at most ``silence`` seconds after the one before belong to the same spell.

    Returns the keys, ``first``, ``last`` and the sums of each spell. A key has at most one row per slot here, however
    many events it has.
    """
    in_time = Window.partitionBy(*keys).orderBy("slot")
    quiet = F.col("first") > _later("_before", silence)
    marked = slotted.withColumn("_before", F.lag("last").over(in_time))
    numbered = marked.withColumn("_spell", F.count(F.when(quiet, 1)).over(in_time))
    totals = [F.sum(name).alias(name) for name in sums]
    return numbered.groupBy(*keys, "_spell").agg(F.min("first").alias("first"), F.max("last").alias("last"), *totals).drop("_spell")


def with_trailing_counts(
    events: DataFrame,
    key: str,
    ts: str,
    spans: dict[str, int],
    members: tuple[str, str, int] | None = None,
    cell_seconds: int = 3600,
) -> DataFrame:
    """Add to each event the number of events of its key in the ``spans`` (column name to seconds) up to it.

    A span excludes its start and includes its end, so events at the same time count each other. ``members``, as
    (column name, member column, seconds), adds the number of distinct non-null members among the events of that span.
    Events without a key or time are kept with nulls and counted nowhere.

    Events are shuffled once, by key and cell of time. A cell lasts ``cell_seconds`` or the longest span, if that is
    longer, so all that counts at an event lies in its own cell or the one before; each event's time therefore goes to
    the next cell too.
    """
    name, member, seconds = members or (None, None, 0)
    names = [*spans, *([name] if members else [])]
    length = 1_000_000 * max(cell_seconds, seconds, *spans.values())
    micros = F.unix_micros(ts)
    cell = micros - F.pmod(micros, F.lit(length))
    counted = F.col(key).isNotNull() & F.col(ts).isNotNull()
    row = F.struct(*events.columns)

    def place(at: Column, content: Column) -> Column:
        return F.struct(at.alias("_cell"), content.alias("_row"))

    places = F.when(counted, F.array(place(cell, row), place(cell + length, F.when(F.lit(False), row)))).otherwise(
        F.array(place(F.xxhash64(*events.columns), row))
    )
    known = [F.when(counted, F.col(key)).alias("_key"), micros.alias("_at"), *([F.col(member).alias("_member")] if members else [])]
    dealt = events.select(*known, F.inline(places)).repartition("_key", "_cell")

    def change(at: Column, amounts: dict[str, Column], enters: bool) -> Column:
        fields = [amounts.get(n, F.lit(0)).cast("int").alias(n) for n in names]
        content = F.col("_row") if enters else F.when(F.lit(False), F.col("_row"))
        return F.struct(at.alias("_when"), F.lit(enters).alias("_enters"), *fields, content.alias("_content"))

    ends = {n: F.col("_at") + span * 1_000_000 for n, span in spans.items()}
    if members:
        again = F.lead("_at").over(Window.partitionBy("_key", "_cell", "_member").orderBy("_at"))
        dealt = dealt.withColumn("_again", again)
        ends[name] = F.when(F.col("_member").isNotNull(), F.least("_again", F.col("_at") + seconds * 1_000_000))
    entering = change(F.col("_at"), {n: F.when(end >= F.col("_cell"), 1).otherwise(0) for n, end in ends.items()}, True)
    leaving = [change(end, {n: F.lit(-1)}, False) for n, end in ends.items()]
    changes = dealt.select("_key", "_cell", F.inline(F.array(entering, *leaving)))
    within = changes.where(F.col("_enters") | F.col("_when").between(F.col("_cell"), F.col("_cell") + length - 1))
    so_far = Window.partitionBy("_key", "_cell").orderBy("_when").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    summed = within.select("_key", "_content", *[F.sum(n).over(so_far).alias(n) for n in names]).where("_content is not null")
    return summed.select("_content.*", *[F.when(F.col("_key").isNotNull(), F.col(n)).alias(n) for n in names])


def trailing_counts(
    events: DataFrame,
    key: str,
    ts: str,
    spans: dict[str, int],
    members: tuple[str, str, int] | None = None,
    cell_seconds: int = 3600,
) -> DataFrame:
    """The counts of ``with_trailing_counts`` as one row per key and distinct time; events without either are left out."""
    timed = events.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    names = [*spans, *([members[0]] if members else [])]
    return with_trailing_counts(timed, key, ts, spans, members, cell_seconds).select(key, ts, *names).distinct()
