"""Loading the school tables and the record types the jobs bind them to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One Parquet file or folder per table, named after the table.
SCORES = "exam_scores"
STUDENTS = "students"
LANDING = "landing_lines"
LOGINS = "logins"
LOANS = "loan_applications"
TEXT = "text_lines"

SCORE_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)

# The student record; ``no`` is the student number.
STUDENT_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("no", T.LongType()),
        T.StructField("age", T.LongType()),
        T.StructField("class", T.StringType()),
    ]
)

# A login event as delivered: all fields text.
LOGIN_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

# The login feed with its delivery columns.
LOGIN_FEED_SCHEMA = T.StructType(
    [
        T.StructField("login_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)

LOAN_SCHEMA = T.StructType(
    [
        T.StructField("appl_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("phone_no", T.StringType()),
        T.StructField("appl_time", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table. Projections and filters applied later reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))
