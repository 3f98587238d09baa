"""Row-wise transforms: projections, maps, range expansion, keying and binding to a record type.

All are narrow: they run inside the scan's stage with no shuffle, and Spark prunes the columns they do
not use from the Parquet read.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.text import inclusive_range


def expand_range(df: DataFrame, start: str, stop: Column | int, name: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per whole number from ``start`` up to ``stop``; a null or too-large start gives no rows."""
    stop_col = stop if isinstance(stop, Column) else F.lit(stop).cast(df.schema[start].dataType)
    kept = [F.col(c) for c in (keep or [])]
    return df.select(*kept, F.explode(inclusive_range(F.col(start), stop_col)).alias(name))


def key_by(df: DataFrame, key: Column | str, value: Column) -> DataFrame:
    """Pair each row's key with a value, as ``(key, value)``."""
    k = F.col(key) if isinstance(key, str) else key
    return df.select(k.alias("key"), value.alias("value"))


def map_values(df: DataFrame, key: str, value: Column) -> DataFrame:
    """Keep the key, replace the value."""
    return df.select(F.col(key).alias("key"), value.alias("value"))


def conform(df: DataFrame, schema: T.StructType, sources: Mapping[str, str] | None = None) -> DataFrame:
    """Bind ``df`` to a record type by column name, in the record's order.

    ``sources`` maps a record field to the column it comes from when the names differ. A record field
    with no source column is an error (``DataFrame.to`` alone would fill it with nulls); extra columns
    are dropped and types are cast to the record's.
    """
    sources = dict(sources or {})
    missing = [f.name for f in schema.fields if sources.get(f.name, f.name) not in df.columns]
    if missing:
        raise ValueError(f"columns missing for record fields: {', '.join(missing)}")
    renamed = df.select(*[F.col(sources.get(f.name, f.name)).alias(f.name) for f in schema.fields])
    return renamed.to(schema)
