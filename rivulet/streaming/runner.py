"""Starting, waiting for and reading back streaming queries.

Aggregating queries write every micro-batch through ``foreachBatch`` into ``<out>/batch_id=<n>`` with
overwrite, so a retried batch replaces its own output and nothing is duplicated. The final state of the
metric is then read back with ``final_state``: the last batch in complete mode, the latest row per key in
update mode, every row in append mode. Nothing is collected on the driver.

Starting a query returns its handle at once; waiting is a separate call, so several queries can share
one source and run together. A wait stops its queries when it ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rivulet.sources.files import finished_parts

BATCH_ID = "batch_id"
#: Complete results kept: the last one counts, the others give readers time to finish.
COMPLETE_RESULTS = 5


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
ROCKSDB_ROW_COUNT = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


PROMPT_WATERMARK = "spark.sql.streaming.statefulOperator.allowMultiple"


def start_with_state_settings(
    spark: SparkSession, start, state_partitions: int | None, prompt_watermark: bool = False, count_state: bool = True
):
    """Call ``start()`` with the state settings a stateful query fixes in its checkpoint when it first
    starts, then restore the session.

    - ``spark.sql.shuffle.partitions``: the state partition count; by default the session's setting, as a
      cluster that grows on demand may have few cores when the stream starts.
    - The state store: RocksDB with changelog checkpoints, unless the session names a provider. It keeps
      state off the JVM heap and spills to local disk, so large state does not have to fit in memory.
    - With ``prompt_watermark`` late rows are dropped by the watermark of all batches before theirs. Otherwise Spark
      leaves out the last of these, so that operators may follow each other; it needs a query with one stateful operator.
    - Without ``count_state`` the query's progress does not tell how many rows RocksDB holds. To know it, every row that
      is written is looked up first. It may differ from one start to the next.
    """
    wanted = {"spark.sql.shuffle.partitions": str(state_partitions)} if state_partitions else {}
    if spark.conf.get(STATE_PROVIDER, None) is None:
        wanted[STATE_PROVIDER] = ROCKSDB
        wanted[ROCKSDB_CHANGELOG] = "true"
    if prompt_watermark:
        wanted[PROMPT_WATERMARK] = "false"
    if not count_state:
        wanted[ROCKSDB_ROW_COUNT] = "false"
    previous = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        return start()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start_batches(
    df: DataFrame,
    out: str,
    checkpoint: str,
    mode: str = "update",
    trigger: dict | None = None,
    name: str | None = None,
    state_partitions: int | None = None,
    keep: int | None = None,
    prompt_watermark: bool = False,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    count_state: bool = True,
) -> StreamingQuery:
    """Run ``df`` as a stream, writing each micro-batch's emitted rows to ``<out>/batch_id=<n>``.

    ``finish`` turns the emitted rows of a micro-batch into those written.

    With ``keep`` only that many of the newest batches stay; older ones that this call wrote are removed.
    """
    written: list[str] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        written.append(f"{out}/{BATCH_ID}={batch_id}")
        (finish(batch) if finish else batch).write.mode("overwrite").parquet(written[-1])
        while keep and len(written) > keep:
            old = batch.sparkSession._jvm.org.apache.hadoop.fs.Path(written.pop(0))
            old.getFileSystem(batch.sparkSession._jsc.hadoopConfiguration()).delete(old, True)

    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if name:
        writer = writer.queryName(name)
    writer = _trigger(writer, trigger)
    return start_with_state_settings(df.sparkSession, writer.start, state_partitions, prompt_watermark, count_state)


def start_files(
    df: DataFrame,
    out: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append a non-aggregating stream to a file sink; the sink's log makes restarts exactly-once."""
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint).option("path", out)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()


def wait_all(queries: Iterable[StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait for every query to finish its available input, then stop all of them.

    Raises if a query failed or, where ``timeout_s`` is given, did not finish within it.
    """
    queries = list(queries)
    try:
        for q in queries:
            finished = q.awaitTermination(timeout_s)
            if timeout_s is not None and not finished:
                raise TimeoutError(f"stream {q.name or q.id} did not finish in {timeout_s} s")
            if q.exception() is not None:
                raise RuntimeError(f"stream {q.name or q.id} failed: {q.exception()}")
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def batch_schema(df: DataFrame) -> T.StructType:
    """Schema of the per-batch output of ``df``, with the batch id column."""
    return T.StructType(list(df.schema.fields) + [T.StructField(BATCH_ID, T.IntegerType())])


def read_batches(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """Every emitted row of a ``start_batches`` sink, with its ``batch_id``."""
    return spark.read.schema(schema).parquet(out)


def last_batch(spark: SparkSession, out: str) -> int | None:
    """The newest batch of a ``start_batches`` sink that is written in full, so a running query can be read."""
    return max(finished_parts(spark, out, BATCH_ID), default=None)


def final_state(
    spark: SparkSession,
    out: str,
    schema: T.StructType,
    mode: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """The metric's final value from the per-batch outputs of ``start_batches``.

    complete: the rows of the last batch. update: for each key, its row from the latest batch that
    emitted it. append: all rows. parts: the rows of all batches written in full. sum: for each key, the sums of
    the other columns of these parts.
    """
    rows = read_batches(spark, out, schema)
    values = [c for c in rows.columns if c != BATCH_ID]
    if mode == "append":
        return rows.select(*values)
    if mode in ("parts", "sum"):
        written = rows.where(F.col(BATCH_ID).isin(finished_parts(spark, out, BATCH_ID)))
        if mode == "parts":
            return written.select(*values)
        return written.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values if c not in keys])
    if mode == "complete":
        last = last_batch(spark, out)
        return rows.where(F.col(BATCH_ID) == F.lit(last)).select(*values)
    if mode == "update":
        written = finished_parts(spark, out, BATCH_ID)
        if len(written) == 1:
            # Nothing was emitted before, so every row is the latest of its key and need not be shuffled by it.
            return rows.where(F.col(BATCH_ID) == written[0]).select(*values)
        # A batch emits a key once, so all columns come from one row; each on its own, Spark need not sort the rows.
        latest = [F.max_by(c, BATCH_ID).alias(c) for c in values if c not in keys]
        return rows.groupBy(*keys).agg(*latest).select(*values)
    raise ValueError(f"unknown output mode {mode!r}")
