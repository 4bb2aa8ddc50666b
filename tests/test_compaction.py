"""Tests that compaction preserves rows across failures and deletes only files the table owns."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerlift import Journal
from ledgerlift.errors import InvalidArgument
from ledgerlift.maintenance.compaction import CompactionResult, compact
from ledgerlift.schemas import DOUBLE, STRING, build_schema
from ledgerlift.sources.appended import AppendedTable
from ledgerlift.sources.storage import Location
from tests.comparison import assert_same_rows
from tests.faults import list_data_files, stopping_at

SALES_SCHEMA = build_schema(amount=DOUBLE, shop=STRING)
NIGHTLY_BATCH = [
    (1.0, "a b+c/é%"),
    (1.0, "a b+c/é%"),
    (None, "a b+c/é%"),
    (float("nan"), None),
]
APPEND_BATCHES = [*[NIGHTLY_BATCH] * 5, [(2.0, None)] * 4 + [(3.0, "lone")]]
ROWS = [row for batch in APPEND_BATCHES for row in batch]
ROWS_PER_FILE = 8


def reopen_table(table):
    return AppendedTable(table.spark, table.uri, SALES_SCHEMA, "shop")


def read_table(table):
    return table.read().select(SALES_SCHEMA.names)


def read_raw_parquet(table):
    return table.spark.read.schema(SALES_SCHEMA).parquet(table.uri)


@pytest.fixture
def table(spark, tmp_path):
    table = AppendedTable(spark, tmp_path / "daily sales", SALES_SCHEMA, "shop")
    for batch in APPEND_BATCHES:
        arrow_table = pa.table(
            [pa.array(values) for values in zip(*batch)], SALES_SCHEMA.names
        )
        table.append(spark.createDataFrame(arrow_table, SALES_SCHEMA).coalesce(1))
    return table


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_compaction_merges_only_small_files_and_is_idempotent(
    table, setting, threshold
):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    files_before = list_data_files(table.uri)
    assert compact(table, ROWS_PER_FILE) == CompactionResult(12, 5, obsolete=[])
    files_after = list_data_files(table.uri)
    row_counts = {file: pq.ParquetFile(file).metadata.num_rows for file in files_after}
    assert sorted(row_counts[file] for file in files_after & files_before) == [1, 4]
    assert sorted(row_counts[file] for file in files_after - files_before) == [5, 6, 9]
    assert_same_rows(read_raw_parquet(table), ROWS)
    counts_by_file_name = Counter(
        (row.shop, row.file_name) for row in table.read().collect()
    )
    assert sorted(counts_by_file_name.values()) == sorted(row_counts.values())
    assert (
        compact(table, ROWS_PER_FILE) == CompactionResult(5, 5, [])
        and list_data_files(table.uri) == files_after
    )


@pytest.mark.parametrize(
    "stop",
    [
        pytest.param((Journal, "append", 1), id="before the note"),
        pytest.param((Location, "below", 4), id="while removing"),
        pytest.param((Location, "below", 13), id="while moving in"),
        pytest.param((Journal, "append", 2), id="at the very end"),
    ],
)
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(table, stop):
    with stopping_at(*stop):
        compact(table, ROWS_PER_FILE)
    assert_same_rows(read_table(reopen_table(table)), ROWS)
    assert compact(table, ROWS_PER_FILE).files_after == 5
    assert_same_rows(read_raw_parquet(table), ROWS)


def test_files_from_previous_run_are_marked_obsolete_but_not_deleted(table):
    files_before = list_data_files(table.uri)
    reopened = reopen_table(table)
    obsolete = compact(reopened, ROWS_PER_FILE).obsolete
    assert len(obsolete) == 10 and files_before < list_data_files(table.uri)
    assert compact(reopened, ROWS_PER_FILE) == CompactionResult(5, 5, obsolete)
    assert_same_rows(read_table(reopened), ROWS)
    assert_same_rows(read_raw_parquet(reopened), ROWS)

    for file in obsolete:
        Path(file).unlink()
    assert_same_rows(read_table(reopened), ROWS)
    assert compact(reopened, ROWS_PER_FILE) == CompactionResult(5, 5, [])
    assert_same_rows(read_raw_parquet(reopened), ROWS)


def test_compaction_handles_empty_table_and_rejects_invalid_file_rows(spark, tmp_path):
    table = AppendedTable(spark, tmp_path / "new", SALES_SCHEMA, "shop")
    assert compact(table) == CompactionResult(0, 0, []) and table.read().count() == 0
    with pytest.raises(InvalidArgument):
        compact(table, file_rows=0)
