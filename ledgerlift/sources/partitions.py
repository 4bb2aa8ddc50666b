"""Hive-style partitioned Parquet directories, readable by any tool."""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_append,
    bool_or,
    coalesce,
    col,
    collect_set,
    from_json,
    get,
    lit,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from ledgerlift.errors import SchemaMismatch
from ledgerlift.functions.dates import truncate_to_month
from ledgerlift.sources.metrics import measured
from ledgerlift.sources.sinks import OVERWRITE, empty_dataframe, parquet_writer
from ledgerlift.sources.storage import Location, join

_NULL_PARTITION_LABEL = "__HIVE_DEFAULT_PARTITION__"
_STAGING_GLOB = ".spark-staging-*"


@dataclass(frozen=True)
class Partitioning:
    """A partition column and the expression that computes it. `name` need not be in the schema.

    With `rebalance`, rows are shuffled by partition value before a write. Without it, every task
    writes one file to each partition it has rows for, which suits a few large partitions.
    """

    name: str
    value: Column
    rebalance: bool = False

    @classmethod
    def by_month(cls, column: str) -> "Partitioning":
        return cls("month", truncate_to_month(column))

    @classmethod
    def by_range(cls, key: StructField, boundaries: list) -> "Partitioning":
        """Partition by the number of ascending `boundaries` <= the key. Null keys map to 0."""
        boundary_array = from_json(lit(json.dumps(boundaries)), ArrayType(key.dataType))
        steps = [2**bit for bit in reversed(range(len(boundaries).bit_length() + 1))]

        def bisect(index: Column, step: Column) -> Column:
            can_advance = get(boundary_array, index + step - 1) <= col(key.name)
            return when(can_advance, index + step).otherwise(index)

        return cls(
            f"{key.name}_range", aggregate(lit(steps), lit(0), bisect), rebalance=True
        )

    @property
    def label(self) -> Column:
        """A row's partition value as it appears in the directory name."""
        return coalesce(self.value.cast("string"), lit(_NULL_PARTITION_LABEL))


def collect_partition_labels(value: Column) -> Column:
    """Return an aggregate that collects the distinct partition labels of `value`."""
    labels = collect_set(value).cast("array<string>")
    return when(
        bool_or(value.isNull()), array_append(labels, _NULL_PARTITION_LABEL)
    ).otherwise(labels)


class PartitionedFolder:
    """Lists, reads and writes the partitions of a Parquet directory."""

    def __init__(
        self,
        spark: SparkSession,
        uri: str,
        schema: StructType,
        partitioning: Partitioning,
    ):
        self.spark = spark
        self.uri = str(uri)
        self.schema = schema
        self.partitioning = partitioning

    def partitions(self) -> set[str]:
        """Return the existing partition labels. Raise `SchemaMismatch` on unexpected entries."""
        return set(self._roots())

    def exists(self) -> bool:
        """Return whether any rows have ever been written here."""
        return bool(self.partitions())

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read all rows, or only the given partitions without listing files in the others."""
        roots = self._roots()
        labels = (
            set(roots) if partitions is None else set(roots).intersection(partitions)
        )
        dfs = [
            self._scan(root, {label for label in labels if roots[label] == root})
            for root in {roots[label] for label in labels}
        ]
        if not dfs:
            return empty_dataframe(self.spark, self.schema)
        return reduce(DataFrame.union, [df.select(self.schema.names) for df in dfs])

    def leftovers(self) -> list[str]:
        """List staging directories left by interrupted writes.

        They may contain data, and this class never deletes them.
        """
        return self._staging_folders()

    def _save(self, rows: DataFrame, mode: str, metrics: dict) -> dict[str, Any]:
        """Write `rows`. An overwrite replaces only their partitions, after all tasks succeed."""
        output_df = rows.select(self.schema.names)
        output_df = output_df.withColumn(
            self.partitioning.name, self.partitioning.value
        )
        return measured(
            output_df, metrics, lambda observed: self._publish(observed, mode)
        )

    def _publish(self, rows: DataFrame, mode: str) -> None:
        parquet_writer(rows, mode).save(
            self.uri,
            partitionBy=self.partitioning.name,
            partitionOverwriteMode="dynamic",
        )

    def _finish_swaps(self) -> None:
        for root in self._cut_swaps():
            if labels := self._labels(root):
                self._publish(self._scan(root, labels), OVERWRITE)
            Location(self.spark, join(root, "_SWAPPED")).create_text("")

    def _cut_swaps(self) -> list[str]:
        """List staging directories of overwrites that were fully written but interrupted mid-commit.

        Spark deletes a partition before moving its replacement in, so any data still staged is
        authoritative.
        """
        markers = {
            root: Location(self.spark, root).names("_S*")
            for root in self._staging_folders()
        }
        return [root for root, names in markers.items() if names == ["_SUCCESS"]]

    def _staging_folders(self) -> list[str]:
        return [
            join(self.uri, name)
            for name in Location(self.spark, self.uri).names(_STAGING_GLOB)
        ]

    def _roots(self) -> dict[str, str]:
        """Map each partition label to the base path that holds its current data."""
        roots = [self.uri, *self._cut_swaps()]
        return {label: root for root in roots for label in self._labels(root)}

    def _labels(self, root: str) -> set[str]:
        prefix = f"{self.partitioning.name}="
        names = Location(self.spark, root).names("[^_.]*")
        unexpected = [name for name in names if not name.startswith(prefix)]
        if unexpected:
            raise SchemaMismatch(
                f"{root} holds {unexpected[0]}; expected only {prefix} folders"
            )
        return {name.removeprefix(prefix) for name in names}

    def _scan(self, root: str, labels: set[str]) -> DataFrame:
        paths = [
            join(root, f"{self.partitioning.name}={label}") for label in sorted(labels)
        ]
        return (
            self.spark.read.schema(self.schema).option("basePath", root).parquet(*paths)
        )

    def _filled(self) -> Column:
        """Return a `_save` metric that collects the labels of the partitions written."""
        return collect_partition_labels(col(self.partitioning.name))

    def _folder(self, label: str) -> str:
        return join(self.uri, f"{self.partitioning.name}={label}")
