"""Writing and reading file tables: Parquet, JSON Lines and plain text.

Writers take the target path from the caller and never delete anything themselves; ``overwrite`` is
Spark's own replace of the target. Readers that feed typed jobs always pass an explicit schema, since JSON
inference sorts columns and drops columns that are null in every row.
"""

from __future__ import annotations

import io
import re
import uuid
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.sources.tables import SCORE_SCHEMA


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a Parquet table; ``overwrite`` replaces it, ``append`` adds files."""
    df.write.mode(mode).parquet(path)


def finished_parts(spark: SparkSession, folder: str, column: str) -> list[int]:
    """The numbers of the parts ``<folder>/<column>=<number>`` whose write has finished, ascending.

    Spark marks a finished write; a part without the mark is being written or was left by a failed job.
    """
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{column}=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(int(f.getPath().getParent().getName().rpartition("=")[2]) for f in found or [])


def append_by_name(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Append rows to a Parquet table, matching columns by name whatever order they arrive in.

    A path-based append does not check the existing layout, so the rows are first conformed to the
    table's schema (names, order and types).
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"rows lack table columns: {', '.join(missing)}")
    df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]).write.mode("append").parquet(path)


def write_partitioned(df: DataFrame, path: str, column: str, mode: str = "overwrite", dynamic: bool = True) -> None:
    """Write one directory per value of ``column``.

    With ``dynamic`` an overwrite replaces only the partitions present in ``df`` and leaves the others;
    without it the whole table is replaced. The rows are rebalanced on the column first: each task
    writes few partitions, and adaptive execution splits a very large partition over several tasks and
    merges small ones toward the target file size, without a sampling pass.
    """
    writer = df.hint("rebalance", column).write.mode(mode).partitionBy(column)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a partitioned directory tree as one table; filters on the partition column prune directories.

    Partition values are read as written (no type guessing), so ``03`` stays ``03`` and a null partition
    reads back as null.
    """
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def append_json(df: DataFrame, path: str) -> None:
    """Append rows as JSON Lines; refuses duplicate column names, so project first."""
    df.write.mode("append").json(path)


def write_scores(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a score table with the columns in table order."""
    df.select(*[F.col(f.name).cast(f.dataType) for f in SCORE_SCHEMA.fields]).write.mode(mode).parquet(path)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read a score table with its schema fixed."""
    return spark.read.schema(SCORE_SCHEMA).parquet(path)


def replicate(df: DataFrame, copies: int) -> DataFrame:
    """Every row repeated ``copies`` times, in one pass over the input (no join)."""
    return df.select("*", F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("_copy")).drop("_copy")


# Characters that Spark writes as %XX in the name of a partition folder.
_ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_LINES_AT_ONCE = 10_000


def _group_folder(group: str, value: str | None) -> str:
    """The name that Spark gives the folder of a partition; null and empty values share one."""
    name = _ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", value) if value else "__HIVE_DEFAULT_PARTITION__"
    return f"{group}={name}"


def _file_tasks(spark: SparkSession) -> int:
    """Tasks for work that costs a file each time, however small the data is."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def _write_new_groups(rows: DataFrame, path: str, group: str) -> None:
    """Write sorted ``rows`` (group as text, line) to folders under ``path``, which does not exist yet.

    A file gets its name once it is whole, and a repeated task gives its files the same names, so no line is
    left out or doubled.
    """

    def write(batches):
        system, root = fs.FileSystem.from_uri(path)
        part = f"part-{TaskContext.get().partitionId():05d}.txt"
        lines = chain.from_iterable(zip(b.column(0).to_pylist(), b.column(1).to_pylist()) for b in batches)
        for name, members in groupby(lines, key=lambda line: _group_folder(group, line[0])):
            folder = f"{root}/{name}"
            system.create_dir(folder, recursive=True)
            unfinished = f"{folder}/_{uuid.uuid4().hex}"
            with system.open_output_stream(unfinished, buffer_size=1 << 16) as file:
                for _, line in members:
                    file.write(f"{line or ''}\n".encode())
            system.move(unfinished, f"{folder}/{part}")
        yield from ()

    rows.mapInArrow(write, "done boolean").write.format("noop").mode("overwrite").save()
    system, root = fs.FileSystem.from_uri(path)
    system.create_dir(root, recursive=True)
    system.open_output_stream(f"{root}/_SUCCESS").close()


def write_text_groups(df: DataFrame, path: str, group: str, order: list[Column], value: str = "value") -> None:
    """Write ``value`` lines into one text folder per ``group`` value, lines in ``order`` within a group.

    Range partitioning on (group, order) keeps each group's lines together and in order, while a very
    large group is still split over several tasks (and so several files of its folder, read in order of
    their part number). Rewriting a group replaces its folder only.

    Every folder costs a file of its own, so the write is spread over at least
    ``spark.sql.shuffle.partitions`` tasks (and one per core) even when the data is small; adaptive
    execution would otherwise put a small input with many groups into a single task. The tasks write a new
    ``path`` themselves, as Spark's writer moves every folder several times, in part one by one. Where
    ``path`` exists, Spark's writer replaces the folders of the groups in ``df``.
    """
    parts = df.select(F.col(group), *order, F.col(value))
    tasks = _file_tasks(df.sparkSession)
    ranged = parts.repartitionByRange(tasks, F.col(group), *order).sortWithinPartitions(F.col(group), *order)
    system, root = fs.FileSystem.from_uri(path)
    if system.get_file_info(root).type == fs.FileType.NotFound:
        _write_new_groups(ranged.select(F.col(group).cast("string"), F.col(value).cast("string")), path, group)
        return
    (
        ranged.select(group, value)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(group)
        .text(path)
    )


def read_text_groups(groups: DataFrame, path: str, group: str) -> DataFrame:
    """Read the folders that ``write_text_groups`` wrote for the values in column ``group`` of ``groups``.

    Returns ``group`` and ``value``, one row per line. Tasks list the folders and then share out their files,
    so that many small folders are as quick to read as a few large ones. A missing folder raises an error.
    """
    spark = groups.sparkSession
    kind = groups.schema[group].dataType.simpleString()

    def find(batches):
        system, root = fs.FileSystem.from_uri(path)
        for batch in batches:
            folders = [f"{root}/{_group_folder(group, name)}" for name in batch.column(1).to_pylist()]
            found = [[f.path for f in system.get_file_info(fs.FileSelector(d)) if f.base_name[0] not in "._"] for d in folders]
            owner = pa.array([row for row, names in enumerate(found) for _ in names], pa.int64())
            names = pa.array(list(chain.from_iterable(found)), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(owner), names], names=[group, "file"])

    def read(batches):
        system, _ = fs.FileSystem.from_uri(path)

        def lines(names):
            for row, name in enumerate(names):
                with io.BufferedReader(system.open_input_stream(name)) as file:
                    for line in file:
                        yield row, line.removesuffix(b"\n")

        for batch in batches:
            found = lines(batch.column(1).to_pylist())
            while some := list(islice(found, _LINES_AT_ONCE)):
                owner = pa.array(map(itemgetter(0), some), pa.int64())
                values = pa.array(map(itemgetter(1), some), pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(owner), values], names=[group, "value"])

    tasks = _file_tasks(spark)
    folders = groups.select(group).distinct().repartition(tasks).select(group, F.col(group).cast("string").alias("name"))
    files = folders.mapInArrow(find, f"`{group}` {kind}, file string").repartition(tasks, "file")
    return files.mapInArrow(read, f"`{group}` {kind}, value string")


def read_text_lines(spark: SparkSession, path: str, group: str | None = None, group_type: str = "string") -> DataFrame:
    """Read text files as one row per line with the line's 1-based number in its file.

    With ``group`` (the partition column of a folder per group, as ``write_text_groups`` writes) the
    numbering runs over the group's part files in name order; otherwise per file. Returns ``file`` (the
    group value or the file path), ``line_no`` and ``value``.

    Spark reads a file in splits, each split in order. A line's number is the count of lines in the
    earlier splits of its file plus its index within its split. The per-split counts form a small table
    (one row per split) computed in the same job, so no file is ever read by a single task as a whole.
    """
    reader = spark.read.format("text")
    if group:
        reader = reader.schema(f"value string, {group} {group_type}")
    raw = reader.load(path)
    file_key = F.col(group) if group else F.col("_metadata.file_path")
    path = F.col("_metadata.file_path")
    # Part files are ordered by their task number (wider than five digits past 99,999 tasks), then path.
    part_no = F.regexp_extract(path, r"/part-(\d+)[^/]*$", 1)
    split = F.struct(
        F.when(part_no != "", part_no.cast("bigint")).alias("part"),
        path.alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
    )
    tagged = raw.select(
        file_key.alias("file"),
        split.alias("_split"),
        F.monotonically_increasing_id().alias("_mid"),
        "value",
    )
    return number_lines(tagged)


def number_lines(tagged: DataFrame) -> DataFrame:
    """Line numbers for rows tagged with ``file``, ``_split`` (orderable split id) and ``_mid`` (read order)."""
    splits = tagged.groupBy("file", "_split").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy("file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file", "_split", "_first", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_offset")
    )
    numbered = tagged.join(offsets, ["file", "_split"])
    line_no = F.col("_offset") + F.col("_mid") - F.col("_first") + 1
    return numbered.select("file", line_no.alias("line_no"), "value")


CORRUPT = "_corrupt_record"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    sep: str = ",",
    header: bool = True,
    keep_corrupt: bool = False,
) -> DataFrame:
    """Read CSV files.

    With ``schema`` there is no inference pass and types are fixed. Without it the types are inferred
    from the data, which costs one extra scan. With ``keep_corrupt`` (and a schema) a line that does not
    fit is kept with null fields and its text in ``_corrupt_record``, instead of failing the job.
    """
    reader = spark.read.option("sep", sep).option("header", str(header).lower())
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    if keep_corrupt:
        schema = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
    return reader.schema(schema).csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read JSON Lines files. Without ``schema`` the columns are inferred (and come back sorted by name,
    with integer and decimal numbers of one field widened to double); pass a schema to fix them."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def csv_to_parquet(spark: SparkSession, csv_path: str, table: str, schema: T.StructType, quarantine: str) -> DataFrame:
    """Convert CSV files to a Parquet table (replacing it), sending lines that do not fit to a quarantine.

    Each output reads the CSV with the corrupt-record column: the table gets the rows that fit, with the
    schema's columns only, and the quarantine the others, with their text in ``_corrupt_record`` (Spark
    refuses a raw CSV query that reads that column alone).
    """
    rows = read_csv(spark, csv_path, schema, keep_corrupt=True)
    names = [f.name for f in schema.fields]
    rows.where(F.col(CORRUPT).isNull()).select(*names).write.mode("overwrite").parquet(table)
    rows.where(F.col(CORRUPT).isNotNull()).write.mode("overwrite").parquet(quarantine)
    return spark.read.schema(schema).parquet(table)
