"""Ingest Parquet files with schema drift into a single table."""

import logging
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, FloatType, NullType, StructType, TimestampType

from ledgerlift.operators.quality import require_count
from ledgerlift.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    TRANSACTION_SCHEMA,
    build_schema,
)
from ledgerlift.sources.files import TRANSACTIONS
from ledgerlift.sources.footers import (
    FileSchemaGroup,
    list_input_files,
    group_files_by_schema,
)
from ledgerlift.sources.journal import Journal
from ledgerlift.sources.scratch import resolve_work_dir
from ledgerlift.sources.sinks import empty_dataframe
from ledgerlift.sources.storage import join
from ledgerlift.sources.tables import ParquetTable

log = logging.getLogger(__name__)

DELIVERED_FILE_SCHEMA = build_schema(file=STRING, row_count=LONG, reason=STRING)

# Maps each target column type to the other source types that may be cast to it.
_COMPATIBLE_TYPES = {
    TIMESTAMP: (DATE, TimestampType()),
    LONG: (INT,),
    DOUBLE: (FloatType(),),
}


class SchemaEvolvingTable:
    """A table whose schema evolves to include new columns from ingested files.

    Columns are matched by name, ignoring case and order. A file is rejected entirely if it lacks a
    `required` column or has an incompatible column type. `files` is a manifest of all processed
    files, with a `reason` for each rejected one.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        required: StructType = TRANSACTION_SCHEMA,
    ):
        self.spark = spark
        self.uri = join(work_dir, "delivered_rows")
        self.required = required
        self.files = ParquetTable(
            spark, join(work_dir, "delivered_files"), DELIVERED_FILE_SCHEMA
        )
        self._runs = Journal(spark, join(work_dir, "delivery_runs"))

    def read(self) -> DataFrame:
        """Return all rows, with nulls for columns missing from their source file."""
        return ParquetTable(self.spark, self.uri, self._schema()).read(
            self._finished_loads()
        )

    def ingest(self, input_dir: str) -> None:
        """Append the files under `input_dir` that no completed run has processed."""
        file_groups = group_files_by_schema(self.spark, self._new_files(input_dir))
        if not file_groups:
            return
        schema, accepted_dfs, file_results = self._schema(), [], []
        for group in file_groups:
            reason = self._fault(group, schema)
            file_results += [
                (file, count, reason) for file, count in group.row_counts.items()
            ]
            if reason is None:
                source_columns = _column_types(group.schema).items()
                new_columns = {
                    name: dtype
                    for name, dtype in source_columns
                    if name not in schema.names
                }
                schema = build_schema(schema, **new_columns)
                accepted_dfs.append(self._rows(group, schema))
        combined_df = reduce(
            _union_by_name, accepted_dfs, empty_dataframe(self.spark, schema)
        )

        load_name = f"run-{self._runs.count() + 1}"
        table = ParquetTable(self.spark, self.uri, schema)
        table.append_once(combined_df, load_name)
        manifest = pa.table(list(zip(*file_results)), DELIVERED_FILE_SCHEMA.names)
        self.files.append_once(
            self.spark.createDataFrame(manifest, DELIVERED_FILE_SCHEMA), load_name
        )
        rejected_count = sum(count for _, count, reason in file_results if reason)
        total_count = sum(count for _, count, _ in file_results)
        loaded_count = table.read([load_name]).count()
        require_count(
            loaded_count + rejected_count, total_count, "loaded and set-aside rows"
        )
        self._runs.append(schema=schema.jsonValue())
        log.info(
            "%d files: %d rows loaded, %d set aside",
            len(file_results),
            loaded_count,
            rejected_count,
        )

    def _schema(self) -> StructType:
        last_run = self._runs.last()
        return StructType.fromJson(last_run["schema"]) if last_run else self.required

    def _finished_loads(self) -> list[str]:
        return [f"run-{index + 1}" for index in range(self._runs.count())]

    def _new_files(self, input_dir: str) -> list[str]:
        source_df = self.spark.read.schema(self.required).parquet(
            input_dir, recursiveFileLookup=True
        )
        processed_files = (
            self.files.read(self._finished_loads()).select("file").toArrow()["file"]
        )
        return sorted(
            set(list_input_files(source_df)).difference(processed_files.to_pylist())
        )

    def _fault(self, group: FileSchemaGroup, schema: StructType) -> str | None:
        source_types = _column_types(group.schema)
        errors = [
            f"{name} is missing"
            for name in self.required.names
            if name not in source_types
        ]
        errors += [
            f"{name} is {source_types[name].simpleString()}, not {target_type.simpleString()}"
            for name, target_type in _column_types(schema).items()
            if source_types.get(name, target_type)
            not in (target_type, *_COMPATIBLE_TYPES.get(target_type, ()))
        ]
        if len({name.lower() for name in group.schema.names}) < len(group.schema):
            errors.append("two columns have the same name")
        return "; ".join(errors) or None

    def _rows(self, group: FileSchemaGroup, schema: StructType) -> DataFrame:
        source_schema = build_schema(**_column_types(group.schema))
        df = self.spark.read.schema(source_schema).parquet(
            *map(unquote, group.row_counts)
        )
        cast_columns = [
            col(f"`{name}`").cast(schema[name].dataType) for name in source_schema.names
        ]
        return df.select(cast_columns)


def schema_drift_ingest(
    spark: SparkSession, source_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append new transaction files with schema evolution and return the table."""
    table = SchemaEvolvingTable(spark, resolve_work_dir(spark, work_dir))
    table.ingest(TRANSACTIONS.uri(source_dir))
    return table.read()


def _column_types(schema: StructType) -> dict[str, DataType]:
    """Map lowercase column names to types, skipping `NullType` columns, which Spark cannot read."""
    typed_fields = [field for field in schema if field.dataType != NullType()]
    return {field.name.lower(): field.dataType for field in typed_fields}


def _union_by_name(rows: DataFrame, more: DataFrame) -> DataFrame:
    return rows.unionByName(more, allowMissingColumns=True)
