"""Near-duplicate vectors through binary codes of randomly rotated vectors.

A fixed random rotation spreads a vector evenly over its coordinates, so their signs are a faithful code. Each
code is stored with the inner product between the vector and its own code. Dividing by it makes the estimate of
any inner product with the vector unbiased, and it also bounds the estimate's error. Only pairs whose bound
reaches the threshold are computed exactly.

Bits of further rotations deal vectors into buckets, several times over, so that near pairs very likely meet.
Equal vectors count as one with a weight, and large buckets are searched block by block in separate tasks. A
task returns link counts and a few links that connect what it found, never all pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.storage import stored
from rivulet.operators.graph import connected_components

_BLOCK = 1024
#: How many standard deviations an estimate may err before a near pair is missed.
_CONFIDENCE = 5.0


@lru_cache(maxsize=256)
def rotation(size: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same for a size and seed in every task."""
    q, r = np.linalg.qr(np.random.default_rng([seed, size]).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def binary_codes(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated unit vectors and each vector's inner product with its own scaled code."""
    rotated = unit @ rotation(unit.shape[1], 0)
    return np.packbits(rotated >= 0, axis=1), np.abs(rotated).sum(1) / math.sqrt(unit.shape[1])


def possible_pairs(unit: np.ndarray, codes: np.ndarray, own: np.ndarray, least: float) -> np.ndarray:
    """Whether the estimated inner product of ``unit`` and coded vectors may reach ``least``, for all pairs."""
    size = unit.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    rotated = (unit @ rotation(size, 0)).astype(np.float32)
    estimate = rotated @ signs.T / math.sqrt(size) / own
    error = np.sqrt(np.maximum(0, 1 - own**2)) / own / math.sqrt(max(1, size - 1))
    return estimate + _CONFIDENCE * error >= least


def _unit_vectors(lists: list[list | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and unit vectors of the usable lists, those of one length together."""
    by_length: dict[int, list[int]] = {}
    for row, values in enumerate(lists):
        if values:
            by_length.setdefault(len(values), []).append(row)
    for rows in by_length.values():
        vectors = np.array([lists[r] for r in rows], np.float64)
        largest = np.abs(vectors).max(1)
        usable = np.isfinite(largest) & (largest > 0)
        scaled = vectors[usable] / largest[usable, None]
        yield np.array(rows)[usable], scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _forest(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Links among (a, b) that connect the same nodes without cycles."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    kept = []
    for x, y in zip(a.tolist(), b.tolist()):
        rx, ry = root(x), root(y)
        if rx != ry:
            parent[max(rx, ry)] = min(rx, ry)
            kept.append((x, y))
    return kept


def _links(left: dict, right: dict | None, table: int, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs within ``left`` or between both sides, each only in the first table where it meets."""
    other = right or left
    possible = possible_pairs(left["unit"], other["code"], other["factor"], least)
    if right is None:
        possible &= np.tri(len(other["id"]), k=-1, dtype=bool)
    a, b = np.nonzero(possible)
    for begin in range(0, len(a), 1 << 16):
        x, y = a[begin : begin + (1 << 16)], b[begin : begin + (1 << 16)]
        exact = np.einsum("ij,ij->i", left["unit"][x], other["unit"][y]) >= least
        exact &= ~(left["keys"][x, :table] == other["keys"][y, :table]).any(1)
        yield x[exact], y[exact]


def near_vectors(vectors: DataFrame, least: float = 0.98, recall: float = 0.999) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least``: one row for each row of ``vectors``.

    ``vectors`` has vec_id, label and embedding. Returns vec_id, n_links (other vectors linked directly),
    component_id (the smallest vec_id reachable by links) and kept (whether that is the vector itself).
    ``recall`` is the expected share of pairs exactly at the threshold that meet in a bucket; nearer pairs meet
    more often. Vectors without a label, null, zero, or with a null or non-finite component link with nothing, and
    vectors of different lengths never with each other.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>"))
    largest = rows.where("label is not null").groupBy("label").count().agg(F.max("count")).first()[0] or 1
    # One bit differs with the angle's share of a half turn; buckets hold about 32 vectors if spread evenly.
    same_bit = 1 - math.acos(min(1.0, least)) / math.pi
    bits = min(24, max(6, round(math.log2(largest / 32 + 1))))
    tables = max(1, math.ceil(math.log(1 - recall) / math.log(1 - same_bit**bits)))

    def describe(batches):
        for batch in batches:
            labels = batch.column(1).to_pylist()
            out = [(None,) * 6] * len(labels)
            lists = [v if label is not None else None for label, v in zip(labels, batch.column(2).to_pylist())]
            for found, unit in _unit_vectors(lists):
                size = unit.shape[1]
                turned = [unit @ rotation(size, 1 + t) >= 0 for t in range(-(-bits * tables // size))]
                signs = np.concatenate(turned, axis=1)[:, : bits * tables].reshape(len(unit), tables, bits)
                keys = (signs @ (1 << np.arange(bits))).astype(np.int32)
                for k, (row, code, factor) in enumerate(zip(found.tolist(), *binary_codes(unit))):
                    vector = unit[k].tobytes()
                    digest = hashlib.blake2b(vector, digest_size=16).digest()
                    out[row] = (labels[row], digest, vector, code.tobytes(), float(factor), keys[k].tobytes())
            types = (pa.string(), pa.binary(), pa.binary(), pa.binary(), pa.float64(), pa.binary())
            columns = zip(*out) if out else [[]] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                names=["vec_id", "label", "digest", "unit", "code", "factor", "keys"],
            )

    schema = "vec_id long, label string, digest binary, unit binary, code binary, factor double, keys binary"
    described = stored(rows.mapInArrow(describe, schema), "vectors")
    parts = ("unit", "code", "factor", "keys")
    classes = stored(
        described.where("digest is not null and vec_id is not null").groupBy("label", "digest").agg(
            F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("weight"),
            F.first(F.struct(*parts)).alias("vector"),
        ).select("label", "digest", "id", "weight", "vector.*"),
        "vector_classes",
    )
    key = F.substring(F.hex("keys"), F.col("table") * 8 + 1, F.lit(8))
    length = F.octet_length("unit").alias("length")
    dealt = classes.select("label", "id", length, "keys", F.explode(F.sequence(F.lit(0), F.lit(tables - 1))).alias("table"))
    dealt = dealt.select("id", "table", F.concat_ws("/", "label", "length", "table", key).alias("bucket"))
    sized = dealt.join(dealt.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "bucket")
    blocks = F.ceil(F.col("n") / _BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("id"), blocks).cast("int")
    sized = sized.withColumn("mine", mine).withColumn("theirs", F.explode(F.sequence(F.lit(0), blocks - 1)))
    task = F.concat_ws("/", "bucket", F.least("mine", "theirs"), F.greatest("mine", "theirs"))
    placed = sized.select("id", "table", task.alias("task"), (F.col("mine") <= F.col("theirs")).alias("first"), (F.col("mine") == F.col("theirs")).alias("alone"))
    placed = placed.join(classes.select("id", "weight", *parts), "id")

    def side(rows: list[tuple]) -> dict:
        ids, weights, units, codes, factors, keys = zip(*rows)
        return {
            "id": np.array(ids), "weight": np.array(weights),
            "unit": np.frombuffer(b"".join(units), np.float64).reshape(len(rows), -1),
            "code": np.frombuffer(b"".join(codes), np.uint8).reshape(len(rows), -1), "factor": np.array(factors),
            "keys": np.frombuffer(b"".join(keys), np.int32).reshape(len(rows), -1),
        }

    def search(rows: list[tuple]) -> list[tuple[int, int, int]]:
        """(id, links, other id) for one block or pair of blocks; links are counted by weight."""
        table, alone = rows[0][1], rows[0][4]
        left = [r[5:] for r in rows if r[3]]
        right = None if alone else [r[5:] for r in rows if not r[3]]
        if not left or right == []:
            return []
        left = side(left)
        right = side(right) if right else None
        other = right or left
        counts_left, counts_right = np.zeros(len(left["id"]), np.int64), np.zeros(len(other["id"]), np.int64)
        pairs = []
        for x, y in _links(left, right, table, least):
            np.add.at(counts_left, x, other["weight"][y])
            np.add.at(counts_right, y, left["weight"][x])
            pairs += _forest(left["id"][x], other["id"][y])
        found = [(i, n, i) for ids, counts in ((left["id"], counts_left), (other["id"], counts_right)) for i, n in zip(ids.tolist(), counts.tolist()) if n]
        return found + [(a, 0, b) for a, b in pairs]

    def tasks(batches):
        current, rows = None, []
        for batch in batches:
            out = []
            columns = [batch.column(k).to_pylist() for k in (0, 1, 2, 3, 4, 0, 5, 6, 7, 8, 9)]
            for row in zip(*columns):
                if row[2] != current and rows:
                    out += search(rows) if len(rows) > 1 else []
                    rows = []
                current = row[2]
                rows.append(row)
            yield _found(out)
        yield _found(search(rows) if len(rows) > 1 else [])

    ordered = placed.select("id", "table", "task", "first", "alone", "weight", *parts).repartition("task").sortWithinPartitions("task")
    found = stored(ordered.mapInArrow(tasks, "id long, links long, other long"), "vector_links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    grouped = connected_components(found.where("id <> other"), "id", "other").toDF("id", "component")
    result = classes.select("label", "digest", "id", "weight").join(links, "id", "left").join(grouped, "id", "left")
    result = result.select("label", "digest", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    joined = described.select("vec_id", "label", "digest").join(result, ["label", "digest"], "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def _found(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["id", "links", "other"])
