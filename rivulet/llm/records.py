"""Token ids as length-delimited binary record files, with an offset index for reads in any order.

A record is framed as record readers of training frameworks expect it: the payload's length (8 bytes), the
masked CRC-32C of these 8 bytes, the payload, and the payload's masked CRC-32C. The payload holds one
document's ids, little-endian and unsigned, two bytes each where the vocabulary fits, else four.

Every task writes files of its own name, and only files named in the index count. The index is committed by
Spark, so a task that is repeated after a lost executor leaves at most an unused file behind.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.llm.checksums import masked_crc32c
from rivulet.llm.encoding import encoded_rows, read_tokenizer
from rivulet.llm.storage import stored
from rivulet.session import new_run_dir

INDEX_SCHEMA = "doc_id long, shard int, file string, position long, byte_offset long, n_tokens long"
_HEAD = "<QI"
_BATCH_BYTES = 4 << 20


def _frames(payloads: list[bytes]) -> Iterator[bytes]:
    lengths = [struct.pack("<Q", len(p)) for p in payloads]
    for length, a, payload, b in zip(lengths, masked_crc32c(lengths), payloads, masked_crc32c(payloads)):
        yield length + a.tobytes() + payload + b.tobytes()


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text), write them to record files in ``folder`` and return the index.

    Documents lie in ascending doc_id order over the shards and within each. Every text ends with
    ``end_id``; a null text counts as empty and has that id alone. Rows that repeat a doc_id are all kept,
    a null doc_id comes first, and an empty table writes no file.
    """
    content = read_tokenizer(tokenizer)
    width = 2 if max(end_id, Tokenizer.from_str(content).get_vocab_size() - 1) < 1 << 16 else 4
    end = struct.pack("<I", end_id)

    def write(batches):
        target, place, position = None, 0, 0
        shard = TaskContext.get().partitionId()
        name = f"{folder}/shard-{shard:06d}-{uuid.uuid4().hex}-u{8 * width}.tfrecord"
        for rows in encoded_rows(batches, content):
            if target is None:
                system, path = fs.FileSystem.from_uri(name)
                system.create_dir(path.rpartition("/")[0], recursive=True)
                target = system.open_output_stream(path)
            payloads = [np.frombuffer(ids + end, "<u4").astype(f"<u{width}").tobytes() for _, ids in rows]
            offsets = []
            for frame in _frames(payloads):
                target.write(frame)
                offsets.append(place)
                place += len(frame)
            count = len(rows)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([r[0] for r in rows], pa.int64()),
                "shard": pa.array([shard] * count, pa.int32()),
                "file": [name] * count,
                "position": pa.array(range(position, position + count), pa.int64()),
                "byte_offset": pa.array(offsets, pa.int64()),
                "n_tokens": pa.array([len(p) // width for p in payloads], pa.int64()),
            })
            position += count
        if target is not None:
            target.close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, INDEX_SCHEMA), "record_index")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` names, in its order, each checked against both checksums.

    ``index`` may be any selection or shuffle of the rows that ``write_records`` returned. Adds ``ids``,
    little-endian unsigned 32-bit integers, and ``n_tokens`` is counted from them. A record that is damaged or has
    another length than the index says raises an error.
    """
    index = index.select("doc_id", "shard", "file", "position", "byte_offset", "n_tokens")

    def checked(batch, first, lengths, heads, payloads, tails):
        if any((masked_crc32c(a) != np.array(b, np.uint32)).any() for a, b in ((lengths, heads), (payloads, tails))):
            raise ValueError(f"damaged record in {batch.column(2)[first]}")
        width = int(batch.column(2)[first].as_py().rpartition("-u")[2].split(".")[0]) // 8
        ids = [np.frombuffer(p, f"<u{width}").astype("<u4").tobytes() for p in payloads]
        part = batch.slice(first, len(ids))
        counts = pa.array([len(i) // 4 for i in ids], pa.int64())
        if counts != part.column(5):
            raise ValueError(f"the index does not fit {batch.column(2)[first]}")
        return pa.RecordBatch.from_arrays(
            [*part.columns[:5], counts, pa.array(ids, pa.binary())], names=[*part.schema.names, "ids"]
        )

    def read(batches):
        name, source = None, None
        for batch in batches:
            first, held = 0, 0
            lengths, heads, payloads, tails = [], [], [], []
            for row, (file, offset) in enumerate(zip(batch.column(2).to_pylist(), batch.column(4).to_pylist())):
                if payloads and (file != name or held > _BATCH_BYTES):
                    yield checked(batch, first, lengths, heads, payloads, tails)
                    first, held = row, 0
                    lengths, heads, payloads, tails = [], [], [], []
                if file != name:
                    system, path = fs.FileSystem.from_uri(file)
                    name, source = file, system.open_input_file(path)
                source.seek(offset)
                head = source.read(struct.calcsize(_HEAD))
                size, check = struct.unpack(_HEAD, head)
                body = source.read(size + 4)
                lengths.append(head[:8])
                heads.append(check)
                payloads.append(body[:size])
                tails.append(struct.unpack("<I", body[size:])[0])
                held += size
            if payloads:
                yield checked(batch, first, lengths, heads, payloads, tails)

    return index.mapInArrow(read, f"{INDEX_SCHEMA}, ids binary")


def with_start(records: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``start``: the number of ids in all records before this one, over all shards.

    ``records`` holds every record, and ``counts`` their shards and numbers of tokens; it may be the same table. Only
    one row for each shard is ordered globally; within a shard the running sum is partitioned.
    """
    shards = counts.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    within = Window.partitionBy("shard").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    joined = records.withColumn("inside", inside).join(shards, "shard")
    return joined.withColumn("start", F.col("shard_start") + F.col("inside")).drop("inside", "shard_start")


def record_folder(df: DataFrame) -> str:
    """A fresh folder for record files on the shared storage."""
    return new_run_dir(df.sparkSession, "records")
