"""Intermediate tables of the operators in this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.session import new_run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    What follows reads files that every executor can reach, so a lost executor costs a reread and never the
    work before, and a table used twice is computed once.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
