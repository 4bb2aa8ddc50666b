"""The `Sink` protocol for load targets, and an unpartitioned Parquet implementation."""

from collections.abc import Sequence
from secrets import randbits
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from ledgerlift.errors import InvalidArgument
from ledgerlift.functions.salts import row_hash
from ledgerlift.sources.metrics import measured
from ledgerlift.sources.scratch import ScratchCopy
from ledgerlift.sources.storage import Location

APPEND = "append"
OVERWRITE = "overwrite"


class Sink(Protocol):
    """A target table for loads."""

    def write(
        self, rows: DataFrame, mode: str = APPEND, **metrics: Column
    ) -> dict[str, Any]:
        """Append or overwrite, and return `metrics` computed over exactly the rows written."""

    def read(self) -> DataFrame:
        """Return the stored rows."""

    def count(self) -> int:
        """Return the number of stored rows, or 0 before the first write."""


def validate_save_mode(mode: str) -> str:
    """Allow only append and overwrite. Spark's `ignore` mode could silently skip the write."""
    if mode not in (APPEND, OVERWRITE):
        raise InvalidArgument(
            f"write mode must be {APPEND} or {OVERWRITE}, got {mode!r}"
        )
    return mode


def parquet_writer(rows: DataFrame, mode: str) -> DataFrameWriter:
    """Return a snappy-compressed Parquet writer that commits only its own files.

    Hadoop stages a job's files in `_temporary/ATTEMPT` and commits everything it finds there.
    With the default attempt id, 0, that would include files left behind by a killed job.
    """
    writer = rows.write.format("parquet").mode(mode).option("compression", "snappy")
    return writer.option("mapreduce.job.application.attempt.id", randbits(31))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with `schema` that the optimizer knows to be empty."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*nulls).filter("false")


class ParquetFolder:
    """An unpartitioned directory of snappy-compressed Parquet files, for export to other tools.

    With `file_count`, each write distributes rows evenly across that many files regardless of key.
    With `cluster_by`, each file holds one sorted range of those columns, which enables data
    skipping. A value with many rows spans several files.

    An overwrite materializes the new rows in the shared directory before deleting the old files,
    so bad input cannot cause data loss. Use `ParquetTable` if data must also survive a killed job.
    """

    def __init__(
        self,
        spark: SparkSession,
        uri: str,
        schema: StructType,
        file_count: int | None = None,
        cluster_by: Sequence[str] = (),
    ):
        if file_count is not None and file_count < 1:
            raise InvalidArgument(f"file_count must be at least 1, got {file_count}")
        self.spark = spark
        self.uri = str(uri)
        self.schema = schema
        self.file_count = file_count
        self.cluster_by = list(cluster_by)

    def write(
        self, rows: DataFrame, mode: str = APPEND, **metrics: Column
    ) -> dict[str, Any]:
        rows = rows.select(self.schema.names)
        if (
            validate_save_mode(mode) == OVERWRITE
            and Location(self.spark, self.uri).exists()
        ):
            with ScratchCopy(rows) as staged:
                return self._save(staged.rows, mode, metrics)
        return self._save(rows, mode, metrics)

    def read(self) -> DataFrame:
        if not Location(self.spark, self.uri).exists():
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.uri)

    def count(self) -> int:
        return self.read().count()

    def read_numbered(self) -> DataFrame:
        """Read the rows with `file_number`, the 1-based index of their file in name order."""
        names = sorted(Location(self.spark, self.uri).names("part-*"))
        file_numbers = {"_file": names, "file_number": range(1, len(names) + 1)}
        files = self.spark.createDataFrame(
            pa.table(file_numbers), "_file string, file_number int"
        )
        rows = self.read().withColumn("_file", col("_metadata.file_name"))
        # Safe to broadcast: the lookup has one row per file, bounded by `file_count`.
        return rows.join(broadcast(files), "_file").drop("_file")

    def _save(self, rows: DataFrame, mode: str, metrics: dict) -> dict[str, Any]:
        rows = self._laid_out(rows)
        return measured(
            rows,
            metrics,
            lambda observed: parquet_writer(observed, mode).save(self.uri),
        )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        if not self.cluster_by:
            return rows.repartition(self.file_count) if self.file_count else rows
        count_args = [self.file_count] if self.file_count else []
        # Use the row hash as the last range key so that a skewed value can span partitions.
        hashed_df = rows.withColumn("_hash", row_hash(rows))
        hashed_df = hashed_df.repartitionByRange(*count_args, *self.cluster_by, "_hash")
        return hashed_df.drop("_hash").sortWithinPartitions(self.cluster_by)
