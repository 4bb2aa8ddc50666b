"""A log-structured streaming table whose write cost is roughly proportional to batch size."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlift.errors import CountMismatch
from ledgerlift.sources.sinks import OVERWRITE, empty_dataframe, parquet_writer
from ledgerlift.sources.storage import Location, join

Transform = Callable[[DataFrame], DataFrame]

_FAN_IN = 8
_MARKER_PREFIX = "_batches-"


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class BatchLog:
    """Writes one segment directory per batch, sorted by `key` and merged on read with `combine`.

    Every 8th batch compacts the previous seven into its segment, every 64th also compacts seven
    such segments, and so on. The base-8 digits of the batch count therefore identify the active
    segments, and a million batches need fewer than fifty. Obsolete segments are overwritten when
    their slot is reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        uri: str,
        schema: StructType,
        key: str,
        combine: Transform = _identity,
    ):
        self.spark = spark
        self.uri = str(uri)
        self.schema = schema
        self.key, self._combine = key, combine

    def batches(self) -> int:
        """Return the number of committed batches."""
        markers = Location(self.spark, self.uri).nested_names(f"{_MARKER_PREFIX}*")
        return max(
            (int(marker.removeprefix(_MARKER_PREFIX)) for marker in markers), default=0
        )

    def read(
        self, batch_count: int | None = None, narrow: Transform = _identity
    ) -> DataFrame:
        """Read the current table, or use `batch_count` to read its state before the last batch.

        `narrow` filters by key before the segments are merged.
        """
        segments = self._folders(self.batches() if batch_count is None else batch_count)
        rows = narrow(self._scan(segments))
        return self._combined(rows) if len(segments) > 1 else rows

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, as Spark may replay it after a restart."""
        batch_count = self.batches()
        if batch_count == batch_id + 1:
            return
        if batch_count != batch_id:
            raise CountMismatch(
                f"{self.uri} holds {batch_count} batches, its checkpoint {batch_id}"
            )
        *retained, target_path = self._folders(batch_count + 1)
        rows_to_compact = self._scan(
            [path for path in self._folders(batch_count) if path not in retained]
        )
        merged_df = self._combined(
            rows.select(self.schema.names).union(rows_to_compact)
        )
        parquet_writer(merged_df.sortWithinPartitions(self.key), OVERWRITE).save(
            target_path
        )
        Location(
            self.spark, join(target_path, f"{_MARKER_PREFIX}{batch_count + 1}")
        ).create_text("")

    def _folders(self, batch_count: int) -> list[str]:
        """Return the segment paths that cover the first `batch_count` batches, oldest first."""
        segments, level = [], 0
        while batch_count:
            batch_count, digit = divmod(batch_count, _FAN_IN)
            segments[:0] = [
                join(self.uri, f"level-{level}-{slot}") for slot in range(digit)
            ]
            level += 1
        return segments

    def _scan(self, segments: list[str]) -> DataFrame:
        if not segments:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*segments)

    def _combined(self, rows: DataFrame) -> DataFrame:
        return self._combine(rows).select(self.schema.names)
