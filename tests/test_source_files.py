"""Tests for per-file schema validation using Parquet footers. The invalid files are synthetic."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerlift import Journal, ParquetFolder, plans, reports
from ledgerlift.errors import SchemaMismatch
from ledgerlift.plans.drifting_files import SchemaEvolvingTable
from ledgerlift.schemas import CUSTOMER_SCHEMA, LONG, PAYMENT_SCHEMA, build_schema
from ledgerlift.sources import footers
from ledgerlift.sources.files import read_parquet
from ledgerlift.sources.sinks import OVERWRITE
from tests.comparison import assert_same_rows
from tests.faults import (
    list_data_files,
    fail_on_matching_row,
    stopping_at,
    expect_injected_failure,
)
from tests.odd_tables import at

NOON = at("2025-02-01 12:00")
VALID_TABLE = pa.table(
    {"customer_id": ["A"], "transaction_date": [NOON], "amount": [1.0]}
)
INVALID_TABLES = {
    "amount is missing": VALID_TABLE.drop_columns("amount"),
    "amount is string": VALID_TABLE.drop_columns("amount").append_column(
        "amount", [["1.0"]]
    ),
}


@pytest.fixture
def inbox(tmp_path):
    """Create a source with only the batch job's columns and return its transactions directory."""
    transactions_dir = tmp_path / "a source" / "source_transactions.parquet"
    transactions_dir.mkdir(parents=True)
    customers = pa.table(
        {"customer_id": ["A"], "customer_name": ["Ada"], "active": [True]}
    )
    pq.write_table(customers, transactions_dir.with_name("source_customers.parquet"))
    pq.write_table(VALID_TABLE, transactions_dir / "1.parquet")
    return transactions_dir


def test_large_file_sets_are_validated_on_executors(spark, inbox, monkeypatch):
    monkeypatch.setattr(
        footers, "_fetched_footer", lambda _: pytest.fail("not read in a task")
    )
    uppercase_table = VALID_TABLE.rename_columns(
        [name.upper() for name in VALID_TABLE.column_names]
    )
    for file_number in range(2, 50):
        pq.write_table(uppercase_table, inbox / f"{file_number}.parquet")
    assert read_parquet(spark, inbox, PAYMENT_SCHEMA).count() == 49
    pq.write_table(INVALID_TABLES["amount is missing"], inbox / "37.parquet")
    with pytest.raises(SchemaMismatch, match="37.parquet"):
        read_parquet(spark, inbox, PAYMENT_SCHEMA)


def test_files_on_hadoop_only_filesystems_are_validated(spark, inbox):
    mount_prefix = f"fs.viewfs.mounttable.{inbox.parents[1].name.replace('_', '')}"
    spark._jsc.hadoopConfiguration().set(f"{mount_prefix}.link./in", inbox.as_uri())
    for file_number in range(2, 40):
        pq.write_table(
            VALID_TABLE if file_number != 25 else INVALID_TABLES["amount is string"],
            inbox / f"{file_number}.pq",
        )
    with pytest.raises(SchemaMismatch, match="25.pq"):
        read_parquet(
            spark, f"viewfs://{mount_prefix.rpartition('.')[2]}/in", PAYMENT_SCHEMA
        )


def test_schema_validation_accepts_partition_columns(spark, tmp_path):
    df = spark.createDataFrame(
        [("A", "Ada", True), ("B", "Bo", False)], CUSTOMER_SCHEMA
    )
    df.write.partitionBy("customer_id").parquet(str(tmp_path / "customers"))
    assert_same_rows(read_parquet(spark, tmp_path / "customers", CUSTOMER_SCHEMA), df)


@pytest.mark.parametrize(
    "job",
    [
        plans.active_customers,
        plans.incremental_extract,
        plans.quality_metrics,
        reports.monthly_cohort_retention,
    ],
)
def test_jobs_do_not_require_unused_id_or_timestamp_columns(spark, inbox, job):
    assert job(spark, inbox.parent).count() == 1


def test_failed_overwrite_preserves_existing_files(spark, tmp_path):
    folder = ParquetFolder(spark, tmp_path / "out", build_schema(id=LONG))
    folder.write(spark.range(5))
    with expect_injected_failure():
        folder.write(fail_on_matching_row(spark.range(9), "id", "id = 8"), OVERWRITE)
    assert folder.count() == 5


def test_schema_evolution_adds_columns_and_quarantines_invalid_files(
    spark, inbox, tmp_path
):
    table = SchemaEvolvingTable(spark, tmp_path / "work", PAYMENT_SCHEMA)
    date_typed_data = {
        "AMOUNT": [2.0],
        "transaction_date": [date(2025, 2, 1)],
        "customer_id": ["B"],
    }
    pq.write_table(pa.table(date_typed_data), inbox / "2.parquet")
    table.ingest(str(inbox))
    files_before = list_data_files(table.uri)

    pq.write_table(VALID_TABLE.append_column("Memo", [["new"]]), inbox / "3.parquet")
    pq.write_table(VALID_TABLE.append_column("memo", [[4]]), inbox / "4.parquet")
    pq.write_table(INVALID_TABLES["amount is missing"], inbox / "5.parquet")
    with stopping_at(Journal, "append"):
        table.ingest(str(inbox))
    table.ingest(str(inbox))
    table.ingest(str(inbox))

    expected = [
        ("A", NOON, 1.0, None),
        ("B", at("2025-02-01"), 2.0, None),
        ("A", NOON, 1.0, "new"),
    ]
    assert_same_rows(table.read(), expected)
    assert table.read().columns == [
        *PAYMENT_SCHEMA.names,
        "memo",
    ] and files_before < list_data_files(table.uri)
    expected_file_log = [(1, None)] * 3 + [
        (1, "memo is bigint, not string"),
        (1, "amount is missing"),
    ]
    assert_same_rows(table.files.read().drop("file"), expected_file_log)
