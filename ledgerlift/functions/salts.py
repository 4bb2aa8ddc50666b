"""Salting expressions for distributing the rows of a skewed key."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, spark_partition_id, xxhash64
from pyspark.sql.types import AtomicType


def salt(df: DataFrame, num_buckets: Column | int) -> Column:
    """Return a salt in [0, `num_buckets`) that distributes rows evenly, regardless of key."""
    return pmod(row_hash(df), lit(num_buckets)).cast("int")


def row_hash(df: DataFrame) -> Column:
    """Hash a row's atomic columns, plus its partition id and file row index to separate duplicates.

    None of these inputs depends on processing order. Unlike with `rand()`, a task retried after
    executor loss therefore sends every row to the same partition as before.
    """
    atomic_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    return xxhash64(*atomic_cols, spark_partition_id(), file_row_index(df))


def file_row_index(df: DataFrame) -> Column:
    """Return the row's index in its source Parquet file, or 0 if that metadata is unavailable."""
    row_index = file_metadata(df, "row_index")
    return lit(0) if row_index is None else row_index


def file_metadata(df: DataFrame, field: str) -> Column | None:
    """Return a field of Spark's hidden `_metadata` column, or None if it cannot be resolved."""
    try:
        metadata_col = df.metadataColumn("_metadata")[field]
        df.select(metadata_col)
    except AnalysisException:
        return None
    return metadata_col
