"""Jobs over lines of free text: word counts, per-batch word counts and text file round trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import words
from rivulet.operators.windows import batch_start
from rivulet.session import new_run_dir
from rivulet.sources import files
from rivulet.sources.tables import TEXT, read_table

ARRIVAL_BATCH = "10 seconds"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TEXT)


# Tokens in SQL: an empty line is one empty token; otherwise split on single spaces after dropping the
# trailing spaces, so a line of only spaces has no tokens.
_TOKENS_SQL = """
CASE WHEN value = '' THEN ['']
     WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim(value, ' '), ' ') END
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({_TOKENS_SQL}) AS word FROM text_lines) GROUP BY word
"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each space-separated token over all text lines."""
    return words.word_count(_lines(spark, data_dir))


BATCH_WORD_COUNT_SQL = f"""
SELECT batch_start, word, count(*) AS n FROM (
  SELECT time_bucket(INTERVAL 10 SECOND, arrival_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS batch_start,
         unnest({_TOKENS_SQL}) AS word
  FROM text_lines)
GROUP BY batch_start, word
"""


def batch_word_count(spark: SparkSession, data_dir: str, interval: str = ARRIVAL_BATCH) -> DataFrame:
    """Word counts within each arrival batch of text lines; nothing carries between batches."""
    return words.word_count(_lines(spark, data_dir), by=[batch_start("arrival_ts", interval).alias("batch_start")])


TEXT_FILES_TO_LINES_SQL = """
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no, value FROM text_lines
"""


def text_files_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines out as text, one folder per source file in line order, and read them back."""
    out = f"{new_run_dir(spark, 'text_files_to_lines')}/files"
    files.write_text_groups(_lines(spark, data_dir), out, "file_name", [F.col("line_id")])
    back = files.read_text_lines(spark, out, group="file_name")
    return back.select(F.col("file").alias("file_name"), "line_no", "value")


BATCH_TEXT_DIRS_SQL = """
SELECT time_bucket(INTERVAL 10 SECOND, arrival_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS batch_start, value
FROM text_lines
"""


def _batch_number(interval: str) -> Column:
    """The start of a line's arrival batch in epoch seconds, which names the batch's folder."""
    return F.unix_seconds(batch_start("arrival_ts", interval))


def write_batch_text_dirs(lines: DataFrame, out: str, interval: str = ARRIVAL_BATCH, prefix: str = "batch") -> None:
    """Write each arrival batch's lines to its own text folder ``<prefix>=<batch start, epoch seconds>``.

    Batches without lines get no folder, and rewriting a batch replaces only its folder.
    """
    keyed = lines.select(_batch_number(interval).alias(prefix), "line_id", "value")
    files.write_text_groups(keyed, out, prefix, [F.col("line_id")])


def batch_text_dirs(spark: SparkSession, data_dir: str, interval: str = ARRIVAL_BATCH, prefix: str = "batch") -> DataFrame:
    """One text folder per arrival batch, read back as (batch_start, value)."""
    out = f"{new_run_dir(spark, 'batch_text_dirs')}/lines"
    lines = _lines(spark, data_dir)
    write_batch_text_dirs(lines, out, interval, prefix)
    back = files.read_text_groups(lines.select(_batch_number(interval).alias(prefix)), out, prefix)
    return back.select(F.timestamp_seconds(prefix).alias("batch_start"), "value")
