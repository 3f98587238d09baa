"""Exact duplicates across loads, found through a minimal perfect hash over the digests of earlier texts.

The digests of all texts loaded so far are dealt into small shards. In each shard a minimal perfect hash gives
every digest a slot of its own, without gaps; the slot holds the whole digest and says which row stays for it. A new
text's digest leads to one slot, and only if the digest there agrees byte for byte is the text a repeat. Texts that
are new to the history are grouped among themselves.

A shard is one row of the index table. Lookups are dealt to the shards and stream past them, so a task holds one
shard at a time, however many texts were loaded before or come now.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.bytewords import mixed
from rivulet.llm.storage import stored

#: Digests in a shard on average, and in a bucket of a shard's hash.
SHARD_DIGESTS = 8192
_BUCKET_DIGESTS = 3
_DIGEST_BYTES = 32
_SEEDS = 1 << 15
INDEX_SCHEMA = "shard long, steps binary, digests binary, ids array<long>, rows array<long>"
#: Digests that hold a larger share of all rows are joined apart; there can't be more than its inverse.
_HOT_SHARE = 0.001


def normalised(text: Column) -> Column:
    """A text with every run of white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``row`` (a number that tells rows of the same id apart) and ``digest`` for every document.

    The result is stored: it is far smaller than the texts, and its row numbers must not change afterwards.
    """
    digest = F.unhex(F.sha2(normalised(F.col(text)), 256))
    rows = docs.select(F.col(key).cast("long").alias("id"), F.monotonically_increasing_id().alias("row"), digest.alias("digest"))
    return stored(rows, "text_digests")


def grouped(digests: DataFrame) -> DataFrame:
    """One row per distinct digest: ``keep`` (id and row of its smallest id, nulls last) and ``size``."""
    order = F.struct(F.col("id").isNull().alias("without_id"), "id", "row")
    return digests.groupBy("digest").agg(F.min(order).alias("keep"), F.count(F.lit(1)).alias("size"))


def slots(digests: np.ndarray, seeds: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """The slot, from 0 to ``size`` - 1, to which the hash leads each digest (four 64-bit numbers a row)."""
    bucket = (digests[:, 1] % np.uint64(len(seeds))).astype(np.int64)
    spread = mixed(digests[:, 2] + seeds[bucket].astype(np.uint64)) % np.uint64(size)
    return (spread.astype(np.int64) + shifts[bucket]) % size


def perfect_hash(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds and shifts of the buckets that lead distinct ``digests`` to as many slots, one each.

    Buckets are placed from the fullest to the emptiest. A bucket's seed spreads its digests and its shift moves them
    together to where all fall on free slots.
    """
    size = len(digests)
    buckets = max(1, size // _BUCKET_DIGESTS)
    seeds, shifts = np.zeros(buckets, np.int32), np.zeros(buckets, np.int32)
    bucket = (digests[:, 1] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    first = np.searchsorted(bucket[order], np.arange(buckets + 1))
    # The slots twice over, so that a shifted slot needs no remainder.
    taken = np.zeros(2 * size, bool)
    for b in np.argsort(-np.diff(first), kind="stable"):
        own = digests[order[first[b] : first[b + 1]], 2]
        if not len(own):
            break
        for seed in range(_SEEDS):
            spread = (mixed(own + np.uint64(seed)) % np.uint64(size)).astype(np.int64)
            if len(np.unique(spread)) < len(own):
                continue
            blocked = taken[spread[0] : spread[0] + size].copy()
            for place in spread[1:]:
                blocked |= taken[place : place + size]
            shift = int(blocked.argmin())
            if not blocked[shift]:
                break
        else:
            raise ValueError("digests are not distinct")
        seeds[b], shifts[b] = seed, shift
        place = (spread + shift) % size
        taken[place] = taken[place + size] = True
    return seeds, shifts


def _numbers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u8").reshape(-1, _DIGEST_BYTES // 8)


def build_index(groups: DataFrame) -> DataFrame:
    """Index the distinct digests of ``groups`` (digest, keep) for ``look_up``; the index is a stored table.

    It has one row per shard, each with the bucket steps of the shard's hash and, slot by slot, the whole digests
    and the id and row that stay. An empty history gives an empty index.
    """
    shards = max(1, -(-groups.count() // SHARD_DIGESTS))

    def build(key, table):
        digests = _numbers(table.column("digest"))
        seeds, shifts = perfect_hash(digests)
        order = np.empty(len(digests), np.int64)
        order[slots(digests, seeds, shifts, len(digests))] = np.arange(len(digests))
        return pa.Table.from_arrays(
            [
                pa.array([key[0].as_py()], pa.int64()),
                pa.array([np.concatenate([seeds, shifts]).astype("<i4").tobytes()]),
                pa.array([digests[order].tobytes()]),
                pa.array([table.column("id").take(order).to_pylist()], pa.list_(pa.int64())),
                pa.array([table.column("row").take(order).to_pylist()], pa.list_(pa.int64())),
            ],
            names=["shard", "steps", "digests", "ids", "rows"],
        )

    dealt = groups.select(_shard(shards).alias("shard"), "digest", "keep.id", "keep.row")
    return stored(dealt.groupBy("shard").applyInArrow(build, INDEX_SCHEMA), "digest_index").withColumn("shards", F.lit(shards))


def _shard(shards: int | Column) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("long")


def look_up(groups: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``known_id`` and ``known_row`` to ``groups`` (digest, keep, size): what stays for a digest of the history.

    Both are null for a digest that the history lacks.
    """
    first = index.select("shards").first()
    if first is None:
        return groups.select("*", F.lit(None).cast("long").alias("known_id"), F.lit(None).cast("long").alias("known_row"))
    absent = [F.lit(None).cast(t).alias(n) for n, t in (("steps", "binary"), ("digests", "binary"), ("ids", "array<long>"), ("rows", "array<long>"))]
    asked = groups.select(_shard(first.shards).alias("shard"), F.lit(1).alias("asks"), "digest", *absent)
    shards = index.select("shard", F.lit(0).alias("asks"), F.lit(None).cast("binary").alias("digest"), "steps", "digests", "ids", "rows")

    def search(batches):
        shard = None
        for batch in batches:
            asks = batch.column("asks").to_numpy()
            borders = [0, *(np.flatnonzero(asks == 0)).tolist(), batch.num_rows]
            for begin, end in zip(borders, borders[1:]):
                part = batch.slice(begin, end - begin)
                if part.num_rows and not asks[begin]:
                    held = _numbers(part.column("digests").slice(0, 1))
                    seeds, shifts = np.frombuffer(part.column("steps")[0].as_py(), "<i4").reshape(2, -1)
                    shard = (held, seeds, shifts, part.column("ids")[0].values, part.column("rows")[0].values)
                    number = part.column("shard")[0].as_py()
                    part = part.slice(1)
                if not part.num_rows or shard is None:
                    continue
                wanted = _numbers(part.column("digest"))
                held, seeds, shifts, ids, rows = shard
                place = slots(wanted, seeds, shifts, len(held))
                same = (held[place] == wanted).all(1) & (part.column("shard").to_numpy() == number)
                place = pa.array(place[same])
                yield pa.RecordBatch.from_arrays(
                    [part.column("digest").filter(pa.array(same)), ids.take(place), rows.take(place)],
                    names=["digest", "known_id", "known_row"],
                )

    dealt = shards.unionByName(asked).repartition("shard").sortWithinPartitions("shard", "asks")
    found = dealt.mapInArrow(search, "digest binary, known_id long, known_row long")
    return groups.join(found, "digest", "left")


def exact_groups(new: DataFrame, history: DataFrame) -> DataFrame:
    """Decide for all rows of two loads of ``text_digests`` which stay; what ``history`` holds came first.

    Returns id, digest, keep_id, group_size (rows with that text in both loads) and kept. Exactly one row of each
    text stays: that of the smallest id in the load where the text first came; rows that repeat an id are told apart.
    Rows with a null id come last, and their keep_id is null only if all rows of the text lack an id.
    """
    before = stored(grouped(history), "known_texts")
    found = look_up(grouped(new), build_index(before))
    repeated = F.col("known_row").isNotNull()
    decided = found.select(
        "digest", "size",
        F.when(repeated, F.col("known_id")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("known_row", "keep.row").alias("keep_row"),
    )
    own = before.select("digest", "size", F.col("keep.id").alias("keep_id"), F.col("keep.row").alias("keep_row"))
    sizes = own.unionByName(decided).groupBy("digest", "keep_id", "keep_row").agg(F.sum("size").alias("group_size"))
    return _with_groups(history.unionByName(new), stored(sizes, "text_groups"))


def _with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Give every row its group. The few texts with a large share of all rows are joined without a shuffle."""
    border = max(1000, int(rows.count() * _HOT_SHARE))
    hot = groups.where(F.col("group_size") > border)
    common = rows.join(F.broadcast(hot), "digest")
    others = rows.join(F.broadcast(hot.select("digest")), "digest", "left_anti").join(groups.where(F.col("group_size") <= border), "digest")
    return common.unionByName(others).select("id", "digest", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"))
