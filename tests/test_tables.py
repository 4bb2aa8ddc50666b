"""Tests for Parquet tables, journals and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerlift import Journal, ParquetFolder, ParquetTable
from ledgerlift.errors import InvalidArgument, LoadError, SchemaMismatch
from ledgerlift.operators.merge import MergeCounts, merge_into
from ledgerlift.schemas import LONG, TIMESTAMP, build_schema
from ledgerlift.sources.partitions import Partitioning
from ledgerlift.sources.scratch import ScratchCopy, get_shared_dir
from ledgerlift.sources.sinks import OVERWRITE
from ledgerlift.sources.storage import Location
from ledgerlift.sources.tables import KeyRangeTable, PartitionedTable
from tests.comparison import assert_same_rows
from tests.faults import (
    list_data_files,
    fail_on_matching_row,
    stopping_at,
    expect_injected_failure,
)
from tests.odd_tables import at

SCHEMA = build_schema(id=LONG, time=TIMESTAMP)
JANUARY, FEBRUARY, MARCH, APRIL = (at(f"2025-0{month}-15") for month in range(1, 5))
ROWS = [(1, JANUARY), (2, FEBRUARY), (2, None), (3, MARCH), (3, MARCH), (None, MARCH)]


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable(
        spark, tmp_path / "a table", SCHEMA, Partitioning.by_month("time")
    )
    table.write(spark.createDataFrame(ROWS, SCHEMA))
    return table


def test_table_is_readable_as_plain_parquet(spark, table):
    table.rewrite(table.read(["2025-01-01"]), ["2025-01-01"])
    assert_same_rows(spark.read.parquet(table.uri).select(SCHEMA.names), ROWS)


def test_overwrite_clears_partitions_absent_from_input(spark, table):
    table.write(spark.createDataFrame([(9, None)], SCHEMA), OVERWRITE)
    assert_same_rows(table.read(), [(9, None)])


def test_overwrite_rejects_directory_with_different_layout(spark, table):
    with pytest.raises(SchemaMismatch):
        ParquetTable(spark, table.uri, SCHEMA).write(table.read(), OVERWRITE)
    assert_same_rows(table.read(), ROWS)


def test_merge_upserts_and_deletes_without_rewriting_other_partitions(spark, table):
    january_files = list_data_files(Path(table.uri, "month=2025-01-01"))
    changes = spark.createDataFrame(
        [(2, APRIL), (3, None), (4, MARCH), (5, None)], SCHEMA
    )
    counts = merge_into(table, changes, "id", delete=col("time").isNull())
    assert counts == MergeCounts(inserted=1, updated=1, deleted=1, deleted_rows=2)
    assert_same_rows(
        table.read(), [(1, JANUARY), (2, APRIL), (4, MARCH), (None, MARCH)]
    )
    assert january_files and january_files <= list_data_files(table.uri)


def test_rewrite_failing_during_computation_leaves_table_unchanged(table):
    with expect_injected_failure():
        table.rewrite(
            fail_on_matching_row(table.read(), "id", "id = 3"), table.partitions()
        )
    assert_same_rows(table.read(), ROWS)
    assert table.rewrite_count() == 0


def test_rewrite_interrupted_between_partition_swaps_loses_no_data(spark, table):
    doubled_rows = [(key and 2 * key, time) for key, time in ROWS]
    with stopping_at(Journal, "append", after=True):
        table.rewrite(table.read().withColumn("id", 2 * col("id")), table.partitions())
    for path in list_data_files(Path(table.uri, "month=2025-03-01")):
        path.unlink()
    assert_same_rows(table.read(), doubled_rows)
    assert_same_rows(table.read(["2025-01-01"]), [(2, JANUARY)])

    table.write(spark.createDataFrame([(7, APRIL)], SCHEMA))
    assert_same_rows(
        spark.read.parquet(table.uri).select(SCHEMA.names), [*doubled_rows, (7, APRIL)]
    )
    assert table.rewrite_count() == 1


def test_interrupted_rewrite_keeps_staged_data_inside_table_directory(spark, table):
    with stopping_at(Journal, "append", after=True):
        table.rewrite(table.read(), table.partitions())
    [staging_uri] = table.leftovers()
    assert Path(table.uri) in Path(staging_uri).parents


def test_overwrite_killed_between_delete_and_rename_loses_no_data(spark, tmp_path):
    table = ParquetTable(spark, tmp_path / "table", SCHEMA)
    # Simulate the state after Spark deletes the old load: the new one is staged, marked complete.
    staging_dir = Path(table.uri, ".spark-staging-1")
    ParquetTable(spark, staging_dir, SCHEMA).write(spark.createDataFrame(ROWS, SCHEMA))
    assert (staging_dir / "_SUCCESS").exists()
    assert_same_rows(table.read(), ROWS)

    table.write(spark.createDataFrame([(7, APRIL)], SCHEMA))
    for stored_df in (table.read(), spark.read.parquet(table.uri).drop("load")):
        assert_same_rows(stored_df, [*ROWS, (7, APRIL)])


def test_merge_rewrites_only_affected_key_ranges(spark, tmp_path):
    rows = [(key, JANUARY) for key in (None, -(2**63), *range(8000), 2**63 - 1)]
    KeyRangeTable(spark, tmp_path, SCHEMA, "id").write(
        spark.createDataFrame(rows, SCHEMA)
    )
    files_before = list_data_files(tmp_path)
    table = KeyRangeTable(spark, tmp_path, SCHEMA, "id")
    merge_into(
        table, spark.createDataFrame([(5000, APRIL)], SCHEMA), "id", delete=lit(False)
    )
    assert len(files_before) == 8 and len(files_before - list_data_files(tmp_path)) == 1
    assert_same_rows(
        table.read(), [(key, APRIL if key == 5000 else time) for key, time in rows]
    )


def test_initial_load_reruns_only_if_interrupted(spark, table, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    new_table = PartitionedTable(spark, tmp_path / "new", SCHEMA, table.partitioning)
    with stopping_at(PartitionedTable, "write", after=True):
        new_table.fill_if_new(lambda: df.filter("id = 1"))
    new_table.fill_if_new(lambda: df)
    for loaded_table in (new_table, table):
        loaded_table.fill_if_new(
            lambda: pytest.fail("a complete table was filled again")
        )
        assert_same_rows(loaded_table.read(), ROWS)


def test_append_once_replaces_load_with_same_name(spark, tmp_path):
    table = ParquetTable(spark, tmp_path / "table", SCHEMA)
    for load_name, rows in [("a", ROWS[:1]), ("b", ROWS), ("b", ROWS[1:3])]:
        table.append_once(spark.createDataFrame(rows, SCHEMA), load_name)
    assert_same_rows(table.read(), ROWS[:3])


def test_merge_applies_across_all_loads(spark, tmp_path):
    table = ParquetTable(spark, tmp_path / "table", SCHEMA)
    for load_name in ("a", "b"):
        table.append_once(spark.createDataFrame(ROWS, SCHEMA), load_name)
    counts = merge_into(table, spark.range(2, 4), "id", delete=lit(True))
    assert counts.deleted_rows == 8
    assert_same_rows(
        spark.read.parquet(table.uri).drop("load"), [ROWS[0], ROWS[-1]] * 2
    )


@pytest.mark.parametrize("kind", [ParquetTable, ParquetFolder])
def test_append_does_not_commit_orphaned_files_from_killed_job(spark, tmp_path, kind):
    table_dir = tmp_path / "table"
    df = spark.createDataFrame(ROWS, SCHEMA)
    target = kind(spark, table_dir, SCHEMA)
    target.write(df)
    # The output of a committed task is staged here until the job commits.
    task_output_dir = (
        table_dir / "_temporary" / "0" / "task_20250101000000_0001_m_000000"
    )
    kind(spark, task_output_dir, SCHEMA).write(df)
    target.write(df)
    assert_same_rows(target.read(), ROWS * 2)


def test_journal_is_persistent_and_append_only(spark, tmp_path):
    assert Journal(spark, tmp_path).last() == {}
    for number in range(11):
        Journal(spark, tmp_path).append(number=number, text="é")
    assert Journal(spark, tmp_path).last() == {"number": 10, "text": "é"}
    with pytest.raises(LoadError):
        Location(spark, tmp_path / "00000001.json").create_text("{}")


def test_scratch_copy_is_stored_in_shared_directory_until_discarded(spark):
    scratch_copy = ScratchCopy(spark.range(5), total=F.sum("id"))
    assert scratch_copy.uri.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert (scratch_copy.metrics, scratch_copy.rows.count()) == ({"total": 10}, 5)
    scratch_copy.discard()
    assert not Path(scratch_copy.uri).exists()


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InvalidArgument, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
