"""Groups of documents whose word shingles overlap, found through trees over count vectors.

A document's shingles are hashed into 128 groups, and the group counts are its point. Two documents can share
at most the summed coordinate minima of their points, so a tree of bounding boxes over points rules out whole
subtrees at once. Spark deals the points out by rare shingles: two similar documents must share one of their
rarest shingles, so each shared one gives a block with a tree of its own, and no block is compared with
another. Only pairs that survive the bound are verified on their whole shingle sets.

Documents with equal sets count as one throughout. The first search links each set with one partner in a
block; the second looks only for pairs whose ends are not yet in one group. So a group of many near copies
costs about one pair for each member, and no link between different groups is lost.

A crowded block is cut into chunks, and pairs of chunks are searched as parts of their own. The first search
compares every chunk with one of them, which is a sample of the block. The second compares all chunks, save
those of the block's largest group with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.bytewords import HASHED_RUN, shingle_sets, text_slices
from rivulet.llm.storage import stored
from rivulet.operators.graph import connected_components

GROUPS = 128
_LEAF = 24
#: Counters for how common shingles are; their number is fixed, so the table never grows with the corpus.
_COUNTERS = 1 << 18
#: About how many sets a chunk of a crowded block holds.
_CHUNK = 1 << 12
#: Candidate pairs held before they are passed on.
_PAIRS = 1 << 20


def _counters(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(46)).astype(np.int64)


def shingle_frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """About how many documents hold each shingle, counted over all documents in a fixed number of counters."""

    def count(batches):
        total = np.zeros(_COUNTERS, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0), HASHED_RUN):
                sets = list(shingle_sets(data, offsets, words))
                total += np.bincount(_counters(np.concatenate(sets)), minlength=_COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"counter": used, "n": total[used]})

    counted = docs.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(_COUNTERS, np.int64)
    total[counted.column("counter").to_numpy()] = counted.column("n").to_numpy()
    return total


def shingle_points(docs: DataFrame, words: int, percent: int, frequencies: np.ndarray) -> DataFrame:
    """One row for each document: its set's size, key and point, and the rare shingles that blocks go by.

    With at least ``percent`` of the union shared, two sets share one of their first
    ``n - ceil(n * percent / 100) + 1`` shingles in any common order; the order here is rarest first.
    """

    def describe(batches):
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1), HASHED_RUN):
                rows = []
                for shingles in shingle_sets(data, offsets, words):
                    size = len(shingles)
                    keep = size * (100 - percent) // 100 + 1 if size else 0
                    order = np.argsort(frequencies[_counters(shingles)], kind="stable")[:keep]
                    point = np.bincount((shingles & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS)
                    mixed = np.array([np.bitwise_xor.reduce(shingles), shingles.sum(dtype=np.uint64), size], np.uint64)
                    rows.append((size, mixed.tobytes(), np.minimum(point, 255).astype(np.uint8).tobytes(), shingles[order].view(np.int64)))
                sizes, keys, points, rare = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(rows)),
                        pa.array(sizes, pa.int64()),
                        pa.array(keys, pa.binary()),
                        pa.array(points, pa.binary()),
                        pa.array(rare, pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_shingles", "set_key", "point", "rare"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n_shingles long, set_key binary, point binary, rare array<long>"
    )


def _may_link(a: np.ndarray, size_a: np.ndarray, b: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the summed minima of points allow the overlap that a link needs, for all pairs of rows.

    What counts above 255 lack is added once, so large documents are never ruled out wrongly.
    """
    shared = np.zeros((len(a), len(b)), np.int64)
    for k in range(a.shape[1]):
        shared += np.minimum.outer(a[:, k], b[:, k])
    lacking = np.minimum.outer(size_a - a.sum(1, dtype=np.int64), size_b - b.sum(1, dtype=np.int64))
    return (100 + percent) * (shared + lacking) >= percent * np.add.outer(size_a, size_b)


def tree_pairs(
    points: np.ndarray, sizes: np.ndarray, percent: int, inside: np.ndarray, queries: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of row numbers (queries, others) that the bound cannot rule out, leaf by leaf.

    Each row of ``queries`` is compared with the rows of ``inside`` before it. The tree halves its points at the median of the size or the most spread coordinate. A query enters a
    subtree only if its minima with the subtree's largest coordinates and smallest size allow a link.
    """
    stack = [(inside, queries)] if len(inside) else []
    while stack:
        inside, queries = stack.pop()
        low = sizes[inside].min()
        high = sizes[inside].max()
        queries = queries[(100 * sizes[queries] >= percent * low) & (percent * sizes[queries] <= 100 * high)]
        if len(inside) > _LEAF and len(queries):
            box = points[inside].max(0)
            shared = np.minimum(points[queries], box).sum(1, dtype=np.int64)
            lacking = sizes[queries] - points[queries].sum(1, dtype=np.int64)
            queries = queries[(100 + percent) * (shared + lacking) >= percent * (sizes[queries] + low)]
        if not len(queries):
            continue
        if len(inside) <= _LEAF:
            good = _may_link(points[queries], sizes[queries], points[inside], sizes[inside], percent)
            query, other = np.nonzero(good & (queries[:, None] > inside[None, :]))
            if len(query):
                yield queries[query], inside[other]
            continue
        if high * percent > low * 100:
            order = np.argsort(sizes[inside], kind="stable")
        else:
            spread = np.ptp(points[inside], axis=0)
            order = np.argsort(points[inside, int(spread.argmax())], kind="stable")
        half = len(inside) // 2
        stack += [(inside[order[:half]], queries), (inside[order[half:]], queries)]


def _chunked(rows: DataFrame) -> DataFrame:
    """Rows once for each part they are compared in, with the part as ``block`` and their ``side`` there.

    Each of the first ``open`` of a block's ``chunks`` meets itself and every other chunk; the later ones do not
    meet each other. Where two chunks meet, the earlier has side 0 and the later side 1; sets of one side are not
    compared. A chunk that meets itself has side 2.
    """
    last = F.when(F.col("chunk") < F.col("open"), F.col("chunks")).otherwise(F.col("open")) - 1
    met = rows.where("open > 0").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    part = F.xxhash64("shingle", F.least("chunk", "other"), F.greatest("chunk", "other"))
    side = F.when(F.col("chunk") == F.col("other"), 2).otherwise((F.col("chunk") > F.col("other")).cast("int"))
    return met.withColumn("block", F.when(F.col("chunks") == 1, F.col("shingle")).otherwise(part)).withColumn("side", side)


def _largest_group_last(labelled: DataFrame) -> DataFrame:
    """Cut crowded blocks anew, so that the sets of their largest group fill the chunks that do not meet each other."""
    groups = labelled.where("chunks > 1").groupBy("shingle", "group_id").agg(F.count(F.lit(1)).alias("n"))
    blocks = groups.groupBy("shingle").agg(F.max(F.struct("n", "group_id")).alias("top"), F.sum("n").alias("n"))
    blocks = blocks.select(
        "shingle",
        F.col("top.group_id").alias("largest"),
        F.ceil((F.col("n") - F.col("top.n")) / _CHUNK).alias("others"),
        F.ceil(F.col("top.n") / _CHUNK).alias("own"),
    )
    rows = labelled.drop("chunk", "chunks", "open").join(stored(blocks, "crowded_blocks"), "shingle", "left")
    dealt = F.xxhash64("set_id", "shingle")
    in_largest = F.col("others") + F.pmod(dealt, F.col("own"))
    chunk = F.when(F.col("group_id") == F.col("largest"), in_largest).otherwise(F.pmod(dealt, F.greatest("others", F.lit(1))))
    return rows.select(
        *labelled.drop("chunk", "chunks", "open").columns,
        F.coalesce(chunk, F.lit(0)).alias("chunk"),
        F.coalesce(F.col("others") + F.col("own"), F.lit(1)).alias("chunks"),
        F.coalesce("others", F.lit(1)).alias("open"),
    )


def _candidates(blocks: DataFrame, percent: int, first_only: bool) -> DataFrame:
    """Candidate pairs of sets in each block; ``first_only``: one partner for each set, else other groups only."""

    def search(table):
        """Row numbers (low, high) of candidates; small blocks are compared together, large ones by a tree."""
        parts, groups, sizes, places, sides = (table.column(k).to_numpy() for k in (0, 2, 3, 4, 5))
        points = np.frombuffer(b"".join(table.column(6).to_pylist()), np.uint8).reshape(-1, GROUPS)
        left = sizes - places

        def possible(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Pairs of different groups that can still share enough from this shingle on, in their common order.

            A pair that links passes this in the block of its first common shingle, so later blocks may drop it.
            """
            enough = (100 + percent) * np.minimum(left[low], left[high]) >= percent * (sizes[low] + sizes[high])
            keep = enough & (groups[low] != groups[high])
            return low[keep], high[keep]

        edges = np.flatnonzero(np.diff(parts)) + 1
        begins, ends = np.append(0, edges), np.append(edges, len(parts))
        large = ends - begins > _LEAF
        small = np.repeat(~large, ends - begins)
        for step in range(1, _LEAF):
            low = np.flatnonzero((parts[:-step] == parts[step:]) & small[:-step]) if step < len(parts) else []
            if not len(low):
                break
            low, high = possible(low, low + step)
            for begin in range(0, len(low), 1 << 14):
                x, y = low[begin : begin + (1 << 14)], high[begin : begin + (1 << 14)]
                shared = np.minimum(points[x], points[y]).sum(1, dtype=np.int64)
                lacking = np.minimum(sizes[x] - points[x].sum(1, dtype=np.int64), sizes[y] - points[y].sum(1, dtype=np.int64))
                good = (100 + percent) * (shared + lacking) >= percent * (sizes[x] + sizes[y])
                yield x[good], y[good]
        for begin, end in zip(begins[large].tolist(), ends[large].tolist()):
            if (groups[begin:end] != groups[begin]).any():
                inside, queries = (np.flatnonzero(sides[begin:end] != side) for side in (1, 0))
                for query, other in tree_pairs(points[begin:end], sizes[begin:end], percent, inside, queries):
                    yield possible(other + begin, query + begin)

    def blocks_of(batches):
        """Batches cut only between blocks; a block is held while its rows arrive."""
        held = []
        for batch in batches:
            column = batch.column(0).to_numpy(zero_copy_only=False)
            last = int(np.searchsorted(column, column[-1])) if len(column) else 0
            if last or (held and len(column) and held[0].column(0)[-1].as_py() != column[0]):
                yield pa.Table.from_batches([*held, batch.slice(0, last)])
                held = []
            held.append(batch.slice(last))
        if held:
            yield pa.Table.from_batches(held)

    def batch_of(ids: np.ndarray, low: np.ndarray, high: np.ndarray) -> pa.RecordBatch:
        both = np.unique(np.sort([ids[low], ids[high]], axis=0), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], names=["low", "high"])

    def pairs(batches):
        for table in blocks_of(batches):
            if not len(table):
                continue
            ids = table.column(1).to_numpy()
            if first_only:
                rows = np.arange(len(ids))
                partner = rows.copy()
                for low, high in search(table):
                    np.minimum.at(partner, high, low)
                high = rows[partner < rows]
                yield batch_of(ids, partner[high], high)
                continue
            held, count = [], 0
            for found in search(table):
                held.append(found)
                count += len(found[0])
                if count >= _PAIRS:
                    yield batch_of(ids, *map(np.concatenate, zip(*held)))
                    held, count = [], 0
            if count:
                yield batch_of(ids, *map(np.concatenate, zip(*held)))

    rows = _chunked(blocks).select("block", "set_id", "group_id", "n_shingles", "place", "side", "point")
    dealt = rows.repartition("block").sortWithinPartitions("block", "side", "set_id")
    return dealt.mapInArrow(pairs, "low long, high long").distinct()


def _verified(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets share enough; only sets in a pair are built again."""

    def build(batches):
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1), HASHED_RUN):
                sets = [s.view(np.int64) for s in shingle_sets(data, offsets, words)]
                ids = batch.column(0).slice(first, len(sets))
                yield pa.RecordBatch.from_arrays([ids, pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])

    wanted = pairs.select("low").union(pairs.select("high")).distinct().toDF("doc_id")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id", "left_semi")
    sets = stored(texts.mapInArrow(build, "id long, shingles array<long>"), "shingle_sets")
    low = sets.toDF("low", "low_set")
    high = sets.toDF("high", "high_set")
    both = pairs.join(low, "low").join(high, "high")
    shared = F.size(F.array_intersect("low_set", "high_set"))
    return both.where((100 + percent) * shared >= percent * (F.size("low_set") + F.size("high_set"))).select("low", "high")


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs`` (doc_id, text).

    Documents link when their distinct ``words``-word shingles share at least ``percent`` of the union;
    ``component_id`` is the smallest doc_id reachable by links. A text with fewer words has one shingle, its
    whole word sequence. Texts without words and null texts are empty and link with nothing, not even each
    other. Rows with a null doc_id come back with a null component. doc_id is expected once per document.
    """
    frequencies = shingle_frequencies(docs, words)
    described = stored(shingle_points(docs, words, percent, frequencies), "shingle_points")
    filled = described.where("n_shingles > 0 and doc_id is not null")
    sets = stored(
        filled.groupBy("set_key").agg(
            F.min("doc_id").alias("set_id"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("point").alias("point"),
            F.first("rare").alias("rare"),
        ),
        "shingle_set_classes",
    )
    members = sets.select("set_id", "n_shingles", F.posexplode("rare").alias("place", "shingle"))
    crowded = members.groupBy("shingle").agg(F.ceil(F.count(F.lit(1)) / _CHUNK).alias("chunks")).where("chunks > 1")
    members = members.join(stored(crowded, "crowded_blocks"), "shingle", "left")
    members = members.withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    members = members.withColumn("chunk", F.pmod(F.xxhash64("set_id", "shingle"), F.col("chunks"))).repartition("shingle", "chunk")
    # A member stays only if the next smaller or larger set of its block is near enough in size to link. In a
    # crowded block that set may be in another chunk, so all members stay.
    by_size = Window.partitionBy("shingle", "chunk").orderBy("n_shingles")
    near_smaller = 100 * F.lag("n_shingles").over(by_size) >= percent * F.col("n_shingles")
    near_larger = 100 * F.col("n_shingles") >= percent * F.lead("n_shingles").over(by_size)
    shared = members.withColumn("near", F.coalesce(near_smaller, F.lit(False)) | F.coalesce(near_larger, F.lit(False)))
    shared = shared.where("near or chunks > 1")
    shared = shared.select("shingle", "set_id", F.col("place").cast("long").alias("place"), "chunk", "chunks", F.lit(1).alias("open"))
    shared = stored(shared.join(sets.select("set_id", "n_shingles", "point"), "set_id"), "blocks")

    first = _candidates(shared.withColumn("group_id", F.col("set_id")), percent, first_only=True)
    links = stored(_verified(docs, stored(first, "pairs"), words, percent), "links")
    grouped = connected_components(links, "low", "high").toDF("set_id", "group_id")
    labelled = shared.join(grouped, "set_id", "left").withColumn("group_id", F.coalesce("group_id", "set_id"))
    rest = stored(_candidates(_largest_group_last(labelled), percent, first_only=False), "pairs")
    links = links.union(_verified(docs, rest, words, percent))
    grouped = connected_components(links, "low", "high").toDF("set_id", "group_id")

    classes = sets.select("set_key", "set_id").join(grouped, "set_id", "left")
    classes = classes.select("set_key", F.coalesce("group_id", "set_id").alias("component_id"))
    joined = described.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
