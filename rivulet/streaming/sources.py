"""Stream sources: a stored table read as a stream, a landing folder, or lines from a socket.

A file source remembers the files it has read in its checkpoint, so a restarted query reads only files
that landed since. ``max_files`` caps how many files one micro-batch takes, which bounds batch size when
a query starts on a large backlog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rivulet.sources.tables import table_path

#: Files this much older than the newest one still count; Spark would skip them after a week.
MAX_FILE_AGE = "36500d"


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the file system that holds it."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.exists(location) and system.getFileStatus(location).isDirectory()


def table_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    schema: T.StructType | str,
    max_files: int | None = 1000,
) -> DataFrame:
    """Read the table ``<data_dir>/<table>.parquet``, a file or a folder of part files, as a stream.

    A stream source must be a folder, so for a single file the folder of tables is watched with a file-name
    filter. At most ``max_files`` files go into one micro-batch, so a large backlog is taken in bounded steps.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(data_dir, table)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir.rstrip("/"))


def folder_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType | str | None = None,
    fmt: str = "parquet",
    max_files: int | None = None,
    **options: str,
) -> DataFrame:
    """Watch a landing folder (and its subfolders) for new files of one format."""
    reader = spark.readStream.format(fmt).option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE)
    if schema is not None:
        reader = reader.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(folder)


def line_stream(spark: SparkSession, fmt: str = "text", **options: str) -> DataFrame:
    """Lines as a stream with one ``value`` column: ``text`` over a folder (option ``path``) or ``socket``
    (options ``host`` and ``port``; the socket source reads on the driver and cannot replay after a
    restart, so it suits demonstrations only)."""
    reader = spark.readStream.format(fmt)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()
