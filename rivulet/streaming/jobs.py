"""The streaming metric jobs. Each takes a streaming DataFrame, so any source can feed it.

A job starts its queries and returns a ``StreamRun`` at once; ``StreamRun.wait`` waits for the available
input and ``StreamRun.result`` reads the metric's final value back from the sink.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.times import epoch_floor, wall_clock_ts
from rivulet.operators import activity, words
from rivulet.operators.windows import bucket_counts, grain_counts, in_whole_slots, slots_to_windows, window_counts
from rivulet.sources.files import number_lines
from rivulet.streaming import runner
from rivulet.streaming.sources import folder_stream


@dataclass
class StreamRun:
    """Running queries of one job and how to read the job's result; ``finish`` turns the rows read into it."""

    queries: list[StreamingQuery]
    out: str
    schema: T.StructType
    mode: str
    keys: list[str] = field(default_factory=list)
    finish: Callable[[DataFrame], DataFrame] | None = None

    def wait(self, timeout_s: float | None = None) -> StreamRun:
        runner.wait_all(self.queries, timeout_s)
        return self

    def catch_up(self) -> StreamRun:
        """Wait until all input that is there now is in the output; the queries go on and take what comes later."""
        for query in self.queries:
            query.processAllAvailable()
        return self

    def stop(self) -> StreamRun:
        for query in self.queries:
            query.stop()
        return self

    def result(self, spark: SparkSession) -> DataFrame:
        if self.mode == "files":
            return spark.read.schema(self.schema).format(self.keys[0] if self.keys else "parquet").load(self.out)
        rows = runner.final_state(spark, self.out, self.schema, self.mode, self.keys)
        return self.finish(rows) if self.finish else rows


def metric(
    agg: DataFrame,
    out: str,
    checkpoint: str,
    mode: str,
    keys: Sequence[str],
    trigger: dict | None = None,
    name: str | None = None,
    state_partitions: int | None = None,
    prompt_watermark: bool = False,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    count_state: bool = True,
) -> StreamRun:
    """Start an aggregating stream whose batches go to ``out``; ``keys`` identify a result row.

    ``finish`` may sum up what a batch emits before it is written; it must keep the columns.

    ``state_partitions`` sets how many partitions hold the aggregation state (default: the session's shuffle partitions).
    A stream of many small batches over a small state runs faster with few. See ``runner.start_with_state_settings``
    for ``prompt_watermark`` and ``count_state``.
    """
    keep = runner.COMPLETE_RESULTS if mode == "complete" else None
    q = runner.start_batches(
        agg, out, checkpoint, mode, trigger, name, state_partitions, keep, prompt_watermark, finish, count_state
    )
    return StreamRun([q], out, runner.batch_schema(agg), mode, list(keys))


# -- transforms shared by the jobs --------------------------------------------------------------


def parse_logins(stream: DataFrame, fraction: bool = True) -> DataFrame:
    """Typed login events: ``event_ts`` read from the time text and ``ok`` when it could be read."""
    ts = wall_clock_ts("time", fraction)
    return stream.select(
        "login_id", "name", "status", "time", ts.alias("event_ts"), "arrival_ts", ts.isNotNull().alias("ok")
    )


def login_lines(stream: DataFrame) -> DataFrame:
    """Each login as one text line ``name,time,status``; a null field is written empty."""
    fields = [F.coalesce(F.col(c), F.lit("")) for c in ("name", "time", "status")]
    return stream.select(F.concat_ws(",", *fields).alias("value"))


# -- jobs ---------------------------------------------------------------------------------------


def passthrough(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamRun:
    """Deliver every event unchanged to a Parquet sink; a restart resumes without loss or repeats."""
    q = runner.start_files(stream, out, checkpoint, "parquet", trigger)
    return StreamRun([q], out, stream.schema, "files", ["parquet"])


def text_sink(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamRun:
    """Append a stream of ``value`` lines to text files with saved progress."""
    q = runner.start_files(stream.select("value"), out, checkpoint, "text", trigger)
    return StreamRun([q], out, T.StructType([T.StructField("value", T.StringType())]), "files", ["text"])


def checked_logins(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamRun:
    """Typed login events; each batch is written split by ``ok``, so ``ok=false`` is the quarantine."""
    parsed = parse_logins(stream)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("ok").parquet(f"{out}/{runner.BATCH_ID}={batch_id}")

    q = (
        parsed.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    return StreamRun([q], out, runner.batch_schema(parsed), "append")


def running_counts(stream: DataFrame, keys: Sequence[str], out: str, checkpoint: str, trigger: dict | None = None) -> StreamRun:
    """Running count of events per key over the whole stream, complete result every batch."""
    agg = stream.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return metric(agg, out, checkpoint, "complete", keys, trigger)


def running_counts_sql(stream: DataFrame, view: str, out: str, checkpoint: str, trigger: dict | None = None) -> StreamRun:
    """The running count per name, as SQL over the stream registered as a view."""
    stream.createOrReplaceTempView(view)
    agg = stream.sparkSession.sql(f"SELECT name, count(*) AS n FROM {view} GROUP BY name")
    return metric(agg, out, checkpoint, "complete", ["name"], trigger)


def running_word_count(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamRun:
    """Running word count over a stream of lines, complete result every batch."""
    agg = words.word_count(stream)
    return metric(agg, out, checkpoint, "complete", ["word"], trigger)


def window_metric(
    parsed: DataFrame,
    ts: str,
    keys: Sequence[str],
    out: str,
    checkpoint: str,
    size: str,
    slide: str | None = None,
    watermark: str | None = None,
    mode: str = "update",
    name: str = "n",
    trigger: dict | None = None,
    count_state: bool = True,
) -> StreamRun:
    """Event-time window counts per key; with ``watermark`` late rows for closed windows are dropped.

    Where each batch emits the complete result, the state of sliding windows is the counts in slots of length ``slide``,
    and each batch sums them up to windows: an event is kept once, not once for each window it lies in.
    """
    timed = parsed.where(F.col(ts).isNotNull())
    if slide and mode == "complete" and not watermark and in_whole_slots(parsed.sparkSession, size, slide):
        slots = window_counts(timed, ts, keys, slide, name=name)
        to_windows = lambda batch: slots_to_windows(batch, keys, size, slide, name)
        return metric(slots, out, checkpoint, mode, ["window_start", *keys], trigger, finish=to_windows, count_state=count_state)
    agg = window_counts(timed, ts, keys, size, slide, watermark, name)
    prompt = watermark is not None
    return metric(agg, out, checkpoint, mode, ["window_start", *keys], trigger, prompt_watermark=prompt, count_state=count_state)


def window_metric_sql(
    parsed: DataFrame,
    view: str,
    out: str,
    checkpoint: str,
    size: str = "30 seconds",
    watermark: str | None = None,
    mode: str = "complete",
    trigger: dict | None = None,
) -> StreamRun:
    """Window counts per name written as SQL over a view of the stream.

    With ``watermark`` the watermark is set on ``event_ts`` before the view is registered and the SQL
    window uses that same column, so late rows for closed windows are dropped.
    """
    timed = parsed.where(F.col("event_ts").isNotNull())
    if watermark:
        timed = timed.withWatermark("event_ts", watermark)
    timed.createOrReplaceTempView(view)
    agg = timed.sparkSession.sql(
        f"""
        SELECT window.start AS window_start, window.end AS window_end, name, count(*) AS n
        FROM {view} GROUP BY window(event_ts, '{size}'), name
        """
    )
    return metric(agg, out, checkpoint, mode, ["window_start", "name"], trigger, prompt_watermark=watermark is not None)


def grain_metric(
    parsed: DataFrame, grains: dict[str, int], out: str, checkpoint: str, trigger: dict | None = None
) -> StreamRun:
    """Window counts per name at several window lengths in one stream, labelled by grain.

    Each micro-batch adds its counts in windows of the longest length that divides all ``grains``; the result sums them
    up to every grain. So an event is counted once as it streams in, and no state is kept.
    """
    unit = math.gcd(*grains.values())
    counts = lambda rows: bucket_counts(rows, epoch_floor("event_ts", unit), "unit_start", "name")
    run = _written_batches(parsed, counts, out, checkpoint, trigger, "parts")
    run.finish = lambda parts: grain_counts(parts, "unit_start", ["name"], grains, count=F.col("n"))
    return run


def session_parts(parsed: DataFrame, silence: int, out: str, checkpoint: str, trigger: dict | None = None) -> StreamRun:
    """Keep what ``sessions`` needs of each name and slot of ``silence`` seconds up to date, whatever order events come in.

    The state is one small row per name and slot with an event. A name that logs in all day is spread over its slots.
    """
    totals = {"n": F.count(F.lit(1)), "n_success": F.count(F.when(F.col("status") == "success", 1))}
    agg = activity.slots(parsed, ["name"], "event_ts", silence, totals)
    return metric(agg, out, checkpoint, "update", ["name", "slot"], trigger)


def sessions(parts: DataFrame, silence: int) -> DataFrame:
    """Sessions of each name from the result of ``session_parts``, which may be read while the stream runs."""
    joined = activity.spells(parts, ["name"], silence, ["n", "n_success"])
    return joined.select("name", F.col("first").alias("session_start"), F.col("last").alias("session_end"), "n", "n_success")


def fan_out(
    stream: DataFrame,
    window_out: str,
    raw_out: str,
    checkpoint_root: str,
    size: str = "30 seconds",
    trigger: dict | None = None,
) -> tuple[StreamRun, StreamRun]:
    """One source, two outputs: windowed counts per name and a raw copy.

    Both queries are started before either is waited on; each has its own checkpoint and reads the
    source on its own.
    """
    windowed = window_metric(parse_logins(stream), "event_ts", ["name"], window_out, f"{checkpoint_root}/windowed", size, trigger=trigger)
    raw = passthrough(stream, raw_out, f"{checkpoint_root}/raw", trigger)
    return windowed, raw


def picked_up_lines(
    stream_of_text: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, name: str = "_metadata.file_name"
) -> StreamRun:
    """Lines of newly landed text files with their file name and line number, each file read once.

    ``stream_of_text`` is a text folder stream; within each micro-batch the lines are numbered per file
    from the file's splits (see ``sources.files.number_lines``). ``name`` is the column that names a file,
    for example the partition column of a folder for each file.
    """
    tagged = stream_of_text.select(
        F.struct(F.col("_metadata.file_path").alias("path"), F.col(name).alias("name")).alias("file"),
        F.struct(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start")).alias("_split"),
        "value",
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        numbered = number_lines(batch.withColumn("_mid", F.monotonically_increasing_id()))
        rows = numbered.select(F.col("file.name").alias("file_name"), F.col("line_no").cast("int"), "value")
        rows.write.mode("overwrite").parquet(f"{out}/{runner.BATCH_ID}={batch_id}")

    q = (
        tagged.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    schema = T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("value", T.StringType()),
            T.StructField(runner.BATCH_ID, T.IntegerType()),
        ]
    )
    return StreamRun([q], out, schema, "append")


def emitted_rows(
    agg: DataFrame,
    mode: str,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamRun:
    """Start ``agg`` in ``mode`` and keep every batch's emitted rows, labelled by batch id."""
    q = runner.start_batches(agg, out, checkpoint, mode, trigger, state_partitions=state_partitions)
    return StreamRun([q], out, runner.batch_schema(agg), "append")


def batch_rows(spark: SparkSession, run: StreamRun) -> DataFrame:
    """All emitted rows of a run with their ``batch_id``."""
    return runner.read_batches(spark, run.out, run.schema)


def typed_csv_counts(
    spark: SparkSession,
    folder: str,
    schema: str,
    keys: Sequence[str],
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files: int | None = None,
) -> StreamRun:
    """Running count per key over headerless CSV files read with a declared schema (no inference).

    A field that does not fit its declared type reads as null; the row still counts.
    """
    stream = folder_stream(spark, folder, schema, "csv", max_files, header="false", mode="PERMISSIVE")
    return running_counts(stream, keys, out, checkpoint, trigger)


def output_modes(
    streams: dict[str, DataFrame],
    keys: Sequence[str],
    out_root: str,
    checkpoint_root: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> dict[str, StreamRun]:
    """Run the running count per key once per output mode (``update``, ``complete``) and keep what
    each batch emits. ``streams`` maps a mode to its own reading of the same source."""
    runs = {}
    for mode, stream in streams.items():
        agg = stream.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        runs[mode] = emitted_rows(
            agg, mode, f"{out_root}/{mode}", f"{checkpoint_root}/{mode}", trigger, state_partitions
        )
    return runs


def each_batch(
    stream: DataFrame,
    transform,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamRun:
    """Apply ``transform`` to every micro-batch on its own, carrying nothing between batches.

    Each batch's rows get ``batch_time`` (when the batch ran) before the transform, so per-batch SQL and
    word counts can label their results; the output of batch n goes to ``<out>/batch_id=<n>``.
    """
    label = lambda rows: rows.withColumn("batch_time", F.current_timestamp())
    return _written_batches(stream, lambda batch: transform(label(batch)), out, checkpoint, trigger, "append")


def batch_sums(
    stream: DataFrame, transform, keys: Sequence[str], out: str, checkpoint: str, trigger: dict | None = None
) -> StreamRun:
    """Keep a table of counts or sums per key up to date without state: each micro-batch adds its own part.

    ``transform`` turns rows into sums per ``keys``. A part replaces itself when its micro-batch is retried, and the
    result adds up the parts that are written in full. So a key's rows may arrive in any number of micro-batches, and
    the job may stop and go on, and every row counts once.
    """
    return _written_batches(stream, transform, out, checkpoint, trigger, "sum", keys)


def _written_batches(stream, transform, out: str, checkpoint: str, trigger, mode: str, keys: Sequence[str] = ()) -> StreamRun:
    schema = runner.batch_schema(transform(stream))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(f"{out}/{runner.BATCH_ID}={batch_id}")

    q = (
        stream.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    return StreamRun([q], out, schema, mode, list(keys))


def arrival_window_counts(
    stream: DataFrame,
    keys: Sequence[str],
    out: str,
    checkpoint: str,
    size: str = "20 seconds",
    slide: str = "10 seconds",
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamRun:
    """Every ``slide``, rows per key over the last ``size`` of arrival (processing) time, live.

    Rows are stamped with the time they are read; a watermark on that stamp closes each window once the
    stream has moved past it, so state holds only the open windows.
    """
    stamped = stream.withColumn("arrived", F.current_timestamp())
    agg = window_counts(stamped, "arrived", keys, size, slide, watermark="0 seconds")
    return metric(agg, out, checkpoint, "update", ["window_start", *keys], trigger, state_partitions=state_partitions)
