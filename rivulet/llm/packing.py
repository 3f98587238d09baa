"""Packing token pieces into as few fixed-size training sequences as possible.

Only the histogram of piece lengths decides how sequences are filled, and it has at most one entry per length
however large the corpus. The plan is a configuration linear program: choose how often to use each pattern of
lengths that fits a sequence. Multiplicative weights solve it: a length's weight falls as its pieces are
covered, and a knapsack by dynamic programming prices the best next pattern. The fractional plan is rounded to
whole sequences and what is left over goes to the fullest open sequence that still has room. Tasks then give
every piece its place from the plan and the piece's number among those of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.encoding import encoded_rows, read_tokenizer
from rivulet.llm.storage import stored

Pattern = tuple[int, ...]
#: Shares of the fractional plan to fix in turn; the rest must stay dense enough for best fit to fill sequences.
FIXED_SHARES = (0.5, 0.2, 0.05)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text), end each with ``end_id`` and cut those longer than ``capacity``.

    One row for each piece: doc_id, piece (from 0), start (the document's ids before it), length and the CRC-32
    of its little-endian unsigned 32-bit ids. All pieces but a document's first are full. A null or empty text
    gives one piece holding the end id.
    """
    content = read_tokenizer(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        for rows in encoded_rows(batches, content):
            out = []
            for doc_id, ids in rows:
                ids += end
                size = len(ids) // 4
                stops = range((size - 1) % capacity + 1, size + 1, capacity)
                for piece, stop in enumerate(stops):
                    start = max(0, stop - capacity)
                    start = 0 if piece == 0 else start
                    out.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def _best_pattern(weights: np.ndarray) -> Pattern:
    """The multiset of lengths within the capacity of the greatest total weight (unbounded knapsack)."""
    capacity = len(weights) - 1
    best = np.zeros(capacity + 1)
    choice = np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        values = best[room - 1 :: -1] + weights[1 : room + 1]
        at = int(values.argmax())
        if values[at] > best[room - 1]:
            best[room], choice[room] = values[at], at + 1
        else:
            best[room] = best[room - 1]
    pattern, room = [], capacity
    while room > 0:
        if choice[room]:
            pattern.append(int(choice[room]))
            room -= choice[room]
        else:
            room -= 1
    return tuple(sorted(pattern, reverse=True))


def fractional_plan(counts: np.ndarray, steps: int = 600) -> dict[Pattern, float]:
    """Approximate the configuration program for ``counts`` (pieces by length) by multiplicative weights."""
    present = counts > 0
    size = np.arange(len(counts))
    covered = np.zeros(len(counts))
    used: dict[Pattern, float] = defaultdict(float)
    for _ in range(steps):
        share = np.divide(covered, counts, out=np.zeros(len(counts)), where=present)
        weights = np.where(present, size * np.exp(-4.0 * share), 0.0)
        pattern = _best_pattern(weights)
        if not pattern:
            break
        need = Counter(pattern)
        amount = min(counts[length] / times for length, times in need.items())
        used[pattern] += amount
        for length, times in need.items():
            covered[length] += times * amount
        if (covered[present] >= counts[present]).all():
            break
    return used


def _best_fit(left: np.ndarray, plan: dict[Pattern, int]) -> None:
    """Put left-over pieces, longest first, where the least room remains; equal sequences move together."""
    capacity = len(left) - 1
    open_: dict[int, dict[Pattern, int]] = defaultdict(dict)
    for length in range(capacity, 0, -1):
        count = int(left[length])
        while count:
            room = next((r for r in range(length, capacity + 1) if open_.get(r)), None)
            if room is None:
                fit = capacity // length
                whole, rest = divmod(count, fit)
                for copies, times in ((whole, fit), (1, rest)):
                    if copies and times:
                        pattern = (length,) * times
                        group = open_[capacity - length * times]
                        group[pattern] = group.get(pattern, 0) + copies
                break
            pattern, copies = open_[room].popitem()
            times = min(room // length, count)
            moved = min(copies, count // times)
            if copies > moved:
                open_[room][pattern] = copies - moved
            grown = pattern + (length,) * times
            group = open_[room - length * times]
            group[grown] = group.get(grown, 0) + moved
            count -= moved * times
    for group in open_.values():
        for pattern, copies in group.items():
            pattern = tuple(sorted(pattern, reverse=True))
            plan[pattern] = plan.get(pattern, 0) + copies


def sequence_plan(counts: np.ndarray) -> dict[Pattern, int]:
    """How many sequences to fill with each pattern so that all ``counts`` pieces have a place.

    The share of the fractional plan that leads to the fewest sequences is taken.
    """
    single = counts.copy()
    single[-1] = 0
    fractional = fractional_plan(single)
    return min((_rounded(counts, fractional, share) for share in FIXED_SHARES), key=lambda plan: sum(plan.values()))


def _rounded(counts: np.ndarray, fractional: dict[Pattern, float], share: float) -> dict[Pattern, int]:
    left = counts.astype(np.int64).copy()
    plan: dict[Pattern, int] = {}
    full = len(counts) - 1
    if left[full]:
        plan[(full,)], left[full] = int(left[full]), 0
    for pattern, amount in sorted(fractional.items(), key=lambda p: (-sum(p[0]), -p[1], p[0])):
        need = Counter(pattern)
        times = min(int(amount * share), *(int(left[length]) // n for length, n in need.items()))
        if times and sum(pattern) == full:
            plan[pattern] = plan.get(pattern, 0) + times
            for length, n in need.items():
                left[length] -= n * times
    _best_fit(left, plan)
    return plan


def _slots(plan: dict[Pattern, int], capacity: int) -> tuple[np.ndarray, ...]:
    """For each length, runs of piece numbers with their first sequence and their offset in it."""
    next_number = np.zeros(capacity + 1, np.int64)
    rows, sequence = [], 0
    for pattern, copies in sorted(plan.items()):
        offset = 0
        for length in pattern:
            rows.append((length, int(next_number[length]), sequence, offset))
            next_number[length] += copies
            offset += length
        sequence += copies
    length, first, sequence_id, offset = np.array(sorted(rows), np.int64).reshape(-1, 4).T
    return length, first, sequence_id, offset


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Give every row of ``pieces`` a ``sequence_id`` and an ``offset`` in that sequence.

    ``length`` must lie between 1 and ``capacity``. All other columns stay. Repeated rows each get a place of
    their own; an empty table gives an empty result.
    """
    schema = pieces.schema
    column = schema.fieldNames().index(length)
    # Stored before they are numbered: a task that also encodes would hold two Python workers at once.
    pieces = stored(pieces, "pieces")

    def number(batches):
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            sizes = batch.column(column).to_numpy(zero_copy_only=False).astype(np.int64)
            if len(sizes) and (sizes.min() < 1 or sizes.max() > capacity):
                raise ValueError(f"a piece must have 1 to {capacity} tokens")
            order = np.argsort(sizes, kind="stable")
            ordered = sizes[order]
            numbers = np.empty(len(sizes), np.int64)
            numbers[order] = np.arange(len(sizes)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(sizes, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(sizes), task, np.int32)), pa.array(numbers)],
                names=[*batch.schema.names, "_task", "_number"],
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    numbered = stored(pieces.mapInArrow(number, f"{fields}, _task int, _number long"), "numbered_pieces")
    by_task = numbered.groupBy("_task", F.col(length).cast("long").alias("_length")).count()
    by_task = stored(by_task, "piece_counts")
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_task.groupBy("_length").agg(F.sum("count").alias("n")).collect():
        counts[row["_length"]] = row["n"]
    length_of, first_of, sequence_of, offset_of = _slots(sequence_plan(counts), capacity)
    earlier = Window.partitionBy("_length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("_task", "_length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))

    def place(batches):
        span = np.int64(max(1, int(counts.max())))
        starts = length_of * span + first_of
        for batch in batches:
            sizes = batch.column(column).to_numpy(zero_copy_only=False).astype(np.int64)
            numbers = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            at = np.searchsorted(starts, sizes * span + numbers, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence_of[at] + numbers - first_of[at]), pa.array(offset_of[at])],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    joined = numbered.withColumn("_length", F.col(length).cast("long")).join(before, ["_task", "_length"])
    ranked = joined.select(*schema.fieldNames(), (F.col("_number") + F.col("_before")).alias("_number"))
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")
