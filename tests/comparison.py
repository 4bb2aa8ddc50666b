"""Helpers for comparing a job's output with its reference SQL, run in DuckDB on the same files."""

import inspect
import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

TABLES = (
    "source_transactions",
    "source_customers",
    "customer_categories",
    "customer_changes",
    "transaction_corrections",
    "customer_merges",
    "landed_lines",
    "batch_requests",
    "orders",
    "customer",
)


def create_duckdb_connection(source_dir, **results) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB database with the source tables and the given Spark results."""
    connection = duckdb.connect()
    paths = {name: Path(source_dir, f"{name}.parquet") for name in TABLES}
    tables = {
        name: pq.read_table(path) for name, path in paths.items() if path.exists()
    }
    tables.update({name: df.toArrow() for name, df in results.items()})
    for name, table in tables.items():
        if table.num_columns:
            connection.from_arrow(table).create(name)
    return connection


def sql_file_path(job) -> Path:
    """Return the path to a job's reference SQL file, which may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def assert_matches_sql(result, job, source_dir) -> None:
    """Assert schema and rows match the SQL. `processing_timestamp` can be any non-null timestamp."""
    expected = (
        create_duckdb_connection(source_dir)
        .sql(sql_file_path(job).read_text(encoding="utf-8"))
        .to_arrow_table()
    )
    actual = result.toArrow()
    if "processing_timestamp" in actual.column_names:
        assert actual["processing_timestamp"].null_count == 0
        assert actual["processing_timestamp"].type == pa.timestamp("us")
        actual = actual.drop_columns("processing_timestamp")
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual, expected) -> None:
    """Assert two DataFrames or tuple lists are equal, ignoring row order and float rounding error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def physical_plan(df) -> str:
    """Return a DataFrame's physical plan as a string, before or after execution."""
    return df._jdf.queryExecution().executedPlan().toString()


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator counting rows read across all scans."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def largest_partition_share(df) -> float:
    """Return the fraction of rows in the largest output partition."""
    table = df.withColumn("_task", spark_partition_id()).toArrow()
    return max(Counter(table["_task"].to_pylist()).values()) / table.num_rows


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sort_rows(rows) -> list[tuple]:
    rows = rows if isinstance(rows, list) else rows.collect()
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value) -> str:
    return f"{value + 0.0:.9e}" if isinstance(value, float) else repr(value)


def _same(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
