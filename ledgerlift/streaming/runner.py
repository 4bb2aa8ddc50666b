"""Lifecycle management for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from ledgerlift.errors import LoadError
from ledgerlift.sources.files import SourceTable
from ledgerlift.sources.footers import validate_file_schemas
from ledgerlift.sources.scratch import resolve_work_dir
from ledgerlift.sources.storage import join

BatchHandler = Callable[[DataFrame, int], object]

_BATCH_BYTES_PER_CORE = 1 << 30


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a streaming job.

    By default the job processes all available files and stops. If `every` is set, e.g. "1 minute",
    it polls at that interval. A micro-batch is `files_per_batch` files, or else up to 1 GiB per core.
    """

    every: str | None = None
    files_per_batch: int | None = None


class StreamJob:
    """A streaming job with its source directory, work directory and trigger config.

    Checkpoints are stored in the work directory alongside the tables, so reusing the directory
    resumes the job. Spark may then replay the last batch, so every handler must be idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        work_dir: str | None,
        pace: TriggerConfig,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.pace = pace
        self.work_dir = resolve_work_dir(spark, work_dir)
        self._checked_files: dict[SourceTable, set[str]] = {}

    def uri(self, table_name: str) -> str:
        return join(self.work_dir, table_name)

    def read(self, table: SourceTable) -> DataFrame:
        """Read a source table as a stream. Each file's schema is validated before processing."""
        self._checked_files[table] = set()
        if self.pace.files_per_batch:
            rate_limit = {"maxFilesPerTrigger": self.pace.files_per_batch}
        else:
            cores = self.spark.sparkContext.defaultParallelism
            rate_limit = {"maxBytesPerTrigger": _BATCH_BYTES_PER_CORE * cores}
        return table.stream(self.spark, self.source_dir, **rate_limit)

    def run(self, name: str, stream_df: DataFrame, handler: BatchHandler) -> None:
        """Call `handler` on each micro-batch of `stream_df` until the query finishes or fails."""
        load_errors = []

        def validate_and_process(batch_df: DataFrame, batch_id: int) -> None:
            try:
                self._check_new_files()
                handler(batch_df, batch_id)
            except LoadError as error:
                load_errors.append(error)
                raise

        self._check_new_files()
        interval = self.pace.every
        query = (
            stream_df.writeStream.option(
                "checkpointLocation", join(self.uri("checkpoints"), name)
            )
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(validate_and_process)
            .start()
        )
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if load_errors:
                raise load_errors[0] from None
            raise
        finally:
            query.stop()

    def _check_new_files(self) -> None:
        for table, checked_files in self._checked_files.items():
            current_files = set(table.files(self.spark, self.source_dir))
            validate_file_schemas(
                self.spark, sorted(current_files - checked_files), table.schema
            )
            self._checked_files[table] = current_files


def batch_load_name(batch_id: int) -> str:
    """Return the load name that identifies a micro-batch in a `ParquetTable`."""
    return f"batch-{batch_id}"
