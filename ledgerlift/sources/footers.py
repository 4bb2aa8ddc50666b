"""Per-file schemas and row counts read from Parquet footers.

Spark infers a directory's schema from one file and reads columns missing from other files as null.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.errors import PySparkTypeError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, map_from_entries, struct
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType, NullType, StructField, StructType

from ledgerlift.schemas import validate_schema
from ledgerlift.sources.shipping import ship_library
from ledgerlift.sources.storage import Location

_MIN_FILES_FOR_SPARK_JOB = 32
_OPEN_FILES_PER_TASK = 16
_TRAILER_BYTES = 8


class FileSchemaGroup(NamedTuple):
    """A schema and the row count of each file that uses it."""

    schema: StructType
    row_counts: dict[str, int]


def list_input_files(rows: DataFrame) -> list[str]:
    """Return `rows.inputFiles()` sorted, fetched in one Py4J call instead of one per file."""
    uris = rows.sparkSession._jvm.scala.Predef.genericWrapArray(rows._jdf.inputFiles())
    return sorted(filter(None, uris.mkString(" ").split(" ")))


def group_files_by_schema(
    spark: SparkSession, files: list[str]
) -> list[FileSchemaGroup]:
    """Group files by schema. Non-Parquet files get an empty schema; zero-byte files are skipped.

    Footers are read on the executors. If Arrow cannot read a file there, or there are too few
    files to justify a job, the driver reads them using the session's Hadoop configuration.
    """
    files_by_schema = defaultdict(dict)
    remaining_files = files
    if len(files) > _MIN_FILES_FOR_SPARK_JOB:
        ship_library(spark)
        files_df = spark.createDataFrame(pa.table({"file": files}))
        footers = files_df.repartition(
            spark.sparkContext.defaultParallelism
        ).mapInArrow(_read_footers, "file string, schema string, rows long")
        row_counts = map_from_entries(collect_list(struct("file", "rows")))
        files_by_schema.update(footers.groupBy("schema").agg(row_counts).collect())
        remaining_files = list(files_by_schema.pop(None, {}))
    for file in remaining_files:
        location = Location(spark, unquote(file))
        if location.size():
            schema, row_count = _fetched_footer(location)
            files_by_schema[schema][file] = row_count
    groups = [
        FileSchemaGroup(StructType.fromJson(json.loads(key)), files_by_schema[key])
        for key in files_by_schema
    ]
    return sorted(groups, key=lambda group: min(group.row_counts))


def validate_file_schemas(
    spark: SparkSession, files: list[str], schema: StructType
) -> None:
    """Raise `SchemaMismatch` unless every file has every column, in its data or partition path."""
    for group in group_files_by_schema(spark, files):
        data_fields = [
            field
            for field in schema
            if any(
                f"/{field.name.lower()}=" not in file.lower()
                for file in group.row_counts
            )
        ]
        validate_schema(group.schema, StructType(data_fields), min(group.row_counts))


def _read_footers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read_footer(file: str) -> tuple[str | None, int]:
        try:
            file_system, path = FileSystem.from_uri(file)
            return _parse_footer(pq.read_metadata(path, filesystem=file_system))
        except (OSError, ValueError, pa.ArrowException):
            return None, 0

    with ThreadPoolExecutor(_OPEN_FILES_PER_TASK) as pool:
        for batch in batches:
            schemas, row_counts = zip(*pool.map(read_footer, batch["file"].to_pylist()))
            schemas = pa.array(schemas, pa.string())
            yield pa.record_batch(
                {"file": batch["file"], "schema": schemas, "rows": row_counts}
            )


def _fetched_footer(file: Location) -> tuple[str, int]:
    trailer = file.read_end(_TRAILER_BYTES)
    footer_length = (
        int.from_bytes(trailer[:4], "little") if trailer.endswith(b"PAR1") else 0
    )
    footer = pa.BufferReader(file.read_end(footer_length + _TRAILER_BYTES))
    try:
        return _parse_footer(pq.read_metadata(footer))
    except (OSError, pa.ArrowException):
        return StructType().json(), 0


def _parse_footer(footer: pq.FileMetaData) -> tuple[str, int]:
    arrow_schema = footer.schema.to_arrow_schema()
    fields = [
        StructField(column.name, _to_spark_type(column.type)) for column in arrow_schema
    ]
    return StructType(fields).json(), footer.num_rows


def _to_spark_type(arrow_type: pa.DataType) -> DataType:
    try:
        return from_arrow_type(arrow_type, prefer_timestamp_ntz=True)
    except PySparkTypeError:
        return NullType()
