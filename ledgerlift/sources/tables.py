"""Parquet tables that retain existing data until its replacement is fully written.

Every overwrite uses Spark's dynamic partition overwrite: tasks write to a hidden staging
directory and Spark commits the partitions only after all tasks have succeeded. Concurrent writers
are not supported.
"""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ledgerlift.operators.sizing import compute_range_boundaries
from ledgerlift.sources.journal import Journal
from ledgerlift.sources.partitions import PartitionedFolder, Partitioning
from ledgerlift.sources.scratch import ScratchCopy
from ledgerlift.sources.sinks import (
    APPEND,
    OVERWRITE,
    validate_save_mode,
    empty_dataframe,
)
from ledgerlift.sources.storage import Location, join

_MIN_ROWS_PER_RANGE = 500


class PartitionedTable(PartitionedFolder):
    """A table that supports partition-level reads and overwrites."""

    def __init__(
        self,
        spark: SparkSession,
        uri: str,
        schema: StructType,
        partitioning: Partitioning,
    ):
        super().__init__(spark, uri, schema, partitioning)
        self._rewrites = Journal(spark, join(uri, "_rewrites"))

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        pending_rewrite = self._unfinished_rewrite()
        if pending_rewrite is None:
            return super().read(partitions)
        rows, replaced = pending_rewrite
        requested = (
            self.partitions() | replaced if partitions is None else set(partitions)
        )
        rewritten_df = rows.filter(self.partitioning.label.isin(requested))
        return super().read(requested - replaced).unionByName(rewritten_df)

    def count(self) -> int:
        return self.read().count()

    def holding(self, partitions: Iterable[str]) -> set[str]:
        """Return the partitions to scan for rows that `partitioning` assigns to `partitions`."""
        return set(partitions)

    def write(
        self, rows: DataFrame, mode: str = APPEND, **metrics: Column
    ) -> dict[str, Any]:
        """Append to the table or overwrite all of it."""
        self._finish_rewrite()
        if validate_save_mode(mode) == APPEND:
            return self._save(self._rebalanced(rows), APPEND, metrics)
        return self._replace(self._rebalanced(rows), self.partitions(), metrics)

    def fill_if_new(self, get_initial_rows: Callable[[], DataFrame]) -> None:
        """Run the initial load of a new table, or retry it if it was interrupted."""
        journal = Journal(self.spark, join(self.uri, "_fills"))
        if journal.last().get("complete", self.exists()):
            return
        journal.append(complete=False)
        self.write(get_initial_rows(), OVERWRITE)
        journal.append(complete=True)

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable[str], **metrics: Column
    ) -> dict[str, Any]:
        """Overwrite the given partitions, and any others present in `rows`, with `rows`.

        Use this for rows that can be recomputed from their source. Files in all other
        partitions are left untouched.
        """
        self._finish_rewrite()
        return self._replace(
            self._rebalanced(rows), self.partitions() & set(partitions), metrics
        )

    def rewrite(self, rows: DataFrame, partitions: Iterable[str]) -> None:
        """Atomically replace `partitions` with `rows`. Every row must belong to one of them.

        Use this for rows derived from the table itself, which could not be recomputed after a
        partial commit. The rows are first staged in a hidden directory of the table and recorded
        in a journal. A failure before the journal entry leaves the table unchanged. After the
        entry, `read` returns the new rows and the next write completes the commit.
        """
        self._finish_rewrite()
        staged = ScratchCopy(self._rebalanced(rows), join(self.uri, "_copies"))
        self._rewrites.append(copy=staged.uri, partitions=sorted(partitions))
        self._finish_rewrite()
        staged.discard()

    def leftovers(self) -> list[str]:
        """Complete any pending writes, then list the staging directories no longer needed."""
        self._finish_rewrite()
        copies_dir = join(self.uri, "_copies")
        names = Location(self.spark, copies_dir).names("*")
        return [*super().leftovers(), *(join(copies_dir, name) for name in names)]

    def rewrite_count(self) -> int:
        """Return the number of rewrites that have taken effect."""
        return (self._rewrites.count() + 1) // 2

    def _unfinished_rewrite(self) -> tuple[DataFrame, set[str]] | None:
        entry = self._rewrites.last()
        if "copy" not in entry:
            return None
        return self.spark.read.schema(self.schema).parquet(entry["copy"]), set(
            entry["partitions"]
        )

    def _finish_rewrite(self) -> None:
        self._finish_swaps()
        pending_rewrite = self._unfinished_rewrite()
        if pending_rewrite is not None:
            rows, replaced = pending_rewrite
            self._replace(rows, self.partitions() & replaced, metrics={})
            self._rewrites.append(finished=True)

    def _rebalanced(self, rows: DataFrame) -> DataFrame:
        """Shuffle rows by partition value if rebalancing is on. Spark splits large partitions."""
        if self.partitioning.rebalance:
            name = self.partitioning.name
            rows = rows.withColumn(name, self.partitioning.value).hint(
                "rebalance", name
            )
        return rows.select(self.schema.names)

    def _replace(
        self, rows: DataFrame, stale_partitions: set[str], metrics: dict
    ) -> dict[str, Any]:
        """Overwrite the partitions present in `rows` and truncate any other `stale_partitions`."""
        if not stale_partitions:
            return self._save(rows, OVERWRITE, metrics)
        metric_values = self._save(
            rows, OVERWRITE, {**metrics, "_filled": self._filled()}
        )
        # Dynamic overwrite skips partitions that receive no rows, so truncate them explicitly.
        stale_paths = map(
            self._folder, stale_partitions - set(metric_values.pop("_filled"))
        )
        empty_df = empty_dataframe(self.spark, self.schema).drop(self.partitioning.name)
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    lambda path: empty_df.write.parquet(path, OVERWRITE), stale_paths
                )
            )
        return metric_values


class KeyRangeTable(PartitionedTable):
    """A table range-partitioned by an integer or string key, so merges on it rewrite few files.

    The first write splits its rows into evenly sized ranges, at most one per shuffle partition.
    The boundaries are fixed from then on.
    """

    def __init__(self, spark: SparkSession, uri: str, schema: StructType, key: str):
        self._key = schema[key]
        self._ranges = Journal(spark, join(uri, "_ranges"))
        boundaries = self._ranges.last().get("cuts", [])
        super().__init__(
            spark, uri, schema, Partitioning.by_range(self._key, boundaries)
        )

    def write(
        self, rows: DataFrame, mode: str = APPEND, **metrics: Column
    ) -> dict[str, Any]:
        if not self.exists():
            boundaries = compute_range_boundaries(
                rows, self._key.name, _MIN_ROWS_PER_RANGE
            )
            self._ranges.append(cuts=boundaries)
            self.partitioning = Partitioning.by_range(self._key, boundaries)
        return super().write(rows, mode, **metrics)


class ParquetTable(PartitionedTable):
    """A table partitioned by load name. Writes go to the `main` load by default."""

    def __init__(
        self, spark: SparkSession, uri: str, schema: StructType, load_name: str = "main"
    ):
        super().__init__(spark, uri, schema, Partitioning("load", lit(load_name)))
        self._load = load_name

    def append_once(
        self, rows: DataFrame, load_name: str, **metrics: Column
    ) -> dict[str, Any]:
        """Append `rows` idempotently as a named load. Reusing a name overwrites that load."""
        self._finish_rewrite()
        load_table = ParquetTable(self.spark, self.uri, self.schema, load_name)
        load_exists = Location(self.spark, self._folder(load_name)).exists()
        return load_table._replace(rows, {load_name} if load_exists else set(), metrics)

    def holding(self, partitions: Iterable[str]) -> set[str]:
        """Include every existing partition, as a row's load cannot be derived from its values."""
        return self.partitions().union(partitions)

    def rewrite_all(self, rows: DataFrame) -> None:
        """Atomically `rewrite` the whole table, across all loads."""
        self.rewrite(rows, self.holding([self._load]))
