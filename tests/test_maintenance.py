"""Tests for idempotency and failure recovery in table maintenance jobs."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from ledgerlift import Journal, ParquetTable, customers, maintenance
from ledgerlift.errors import IncompleteErasure
from ledgerlift.maintenance.corrections import merge_corrections, transaction_table
from ledgerlift.maintenance.erasure import erase_customers
from ledgerlift.maintenance.holding import PendingTransactionStore
from ledgerlift.maintenance.repair import repair_days
from ledgerlift.maintenance.summary import (
    SUMMARY_SCHEMA,
    compute_daily_revenue,
    refresh_summary,
)
from ledgerlift.operators.merge import MergeCounts
from ledgerlift.plans.daily_reload import build_daily_rows, daily_table, reload_days
from ledgerlift.schemas import CUSTOMER_SCHEMA, PROCESSED, TRANSACTION_SCHEMA
from ledgerlift.sources.files import (
    CATEGORIES,
    CORRECTIONS,
    CUSTOMER_CHANGES,
    CUSTOMERS,
    TRANSACTIONS,
    read_tables,
)
from tests import odd_tables
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.faults import list_data_files, stopping_at
from tests.odd_tables import at

DAY = {n: at(f"2025-02-0{n}") for n in range(1, 10)}


@pytest.fixture
def source_dir(tmp_path):
    return odd_tables.write(
        tmp_path / "source",
        source_transactions=[
            (1, "A", DAY[1], 1.0, DAY[1]),
            (2, "B", DAY[2], 2.0, DAY[2]),
            (2, "B", DAY[2], 2.0, DAY[3]),
            (3, "C", DAY[3], 4.0, DAY[3]),
        ],
        transaction_corrections=[
            (1, 1, "update", "A", DAY[4], 8.0, DAY[7]),
            (2, 1, "update", "A", DAY[5], 16.0, DAY[8]),
            (3, 2, "delete", None, None, None, DAY[8]),
            (4, 8, "update", "D", DAY[5], 32.0, DAY[8]),
            (5, 9, "delete", None, None, None, DAY[8]),
        ],
        customer_changes=[
            (1, "A", "delete", None, None, DAY[1]),
            (2, "A", "insert", "Back", True, DAY[2]),
            (3, "B", "delete", None, None, DAY[2]),
        ],
    )


@pytest.fixture
def table(spark, source_dir, tmp_path):
    table = transaction_table(spark, tmp_path)
    table.write(
        TRANSACTIONS.read(spark, source_dir).withColumn("corrected", lit(False))
    )
    return table


def test_merge_reports_counts_and_is_atomic_and_idempotent(spark, source_dir, table):
    corrections = CORRECTIONS.read(spark, source_dir)
    rows_before = table.read().collect()
    with stopping_at(Journal, "append"):
        merge_corrections(table, corrections)
    assert_same_rows(table.read(), rows_before)

    assert merge_corrections(table, corrections) == MergeCounts(1, 1, 1, deleted_rows=2)
    merge_corrections(table, corrections)
    assert_matches_sql(
        table.read(), maintenance.merge_transaction_corrections, source_dir
    )


def test_erasure_purges_rows_from_all_data_files(spark, source_dir, table):
    changes = CUSTOMER_CHANGES.read(spark, source_dir)
    assert erase_customers(table, changes) == 2
    files = list_data_files(table.uri)
    remaining_ids = [
        pq.ParquetFile(file).read()["customer_id"].to_pylist() for file in files
    ]
    assert sorted(sum(remaining_ids, [])) == ["A", "C"]
    assert erase_customers(table, changes) == 0 and list_data_files(table.uri) == files


def test_erasure_is_incomplete_when_orphaned_staging_files_remain(
    spark, source_dir, table
):
    staging_dir = f"{table.uri}/.spark-staging-1"
    table.read().write.parquet(f"{staging_dir}/_temporary/0/task_1")
    with pytest.raises(IncompleteErasure, match=staging_dir):
        erase_customers(table, CUSTOMER_CHANGES.read(spark, source_dir))
    assert sorted(row.customer_id for row in table.read().collect()) == ["A", "C"]


def test_refresh_recomputes_only_affected_days_as_corrections_arrive(
    spark, source_dir, tmp_path
):
    tables = read_tables(spark, source_dir, TRANSACTIONS, CORRECTIONS, CATEGORIES)
    transactions, corrections, categories = tables
    summary = ParquetTable(spark, tmp_path / "summary", SUMMARY_SCHEMA)
    # Store a sentinel row_count of -1 to detect which rows are recomputed.
    summary.write(
        compute_daily_revenue(transactions, categories).withColumn(
            "row_count", expr("-1L")
        )
    )
    for feed in (corrections.filter("correction_id = 1"), corrections, corrections):
        refresh_summary(summary, transactions, feed, categories)
    expected = [
        (DAY[3].date(), "Unknown", -1, 4.0),
        (DAY[5].date(), "Unknown", 2, 48.0),
    ]
    assert_same_rows(summary.read(), expected)


@pytest.mark.parametrize("after", [False, True])
def test_interrupted_or_repeated_replay_loads_rows_exactly_once(
    spark, odd_dir, tmp_path, after
):
    store = PendingTransactionStore(spark, tmp_path)
    store.hold(*read_tables(spark, odd_dir, TRANSACTIONS, CUSTOMERS))
    changes = CUSTOMER_CHANGES.read(spark, odd_dir)
    with stopping_at(Journal, "append", after=after):
        store.replay(changes)
    store.replay(changes)
    assert store.target.count() > 0 and store.held.count() > 0
    result = maintenance.late_customer_replay(spark, odd_dir, tmp_path)
    assert_matches_sql(result, maintenance.late_customer_replay, odd_dir)


def test_pending_rows_persist_across_batches_and_customer_snapshots(spark, tmp_path):
    def run_replay(step, batch_date, **tables):
        source_rows = [(1, "A", DAY[1], 1.0, DAY[1])] * 2
        step_dir = odd_tables.write(
            tmp_path / step, source_transactions=source_rows, **tables
        )
        result = maintenance.late_customer_replay(
            spark, step_dir, tmp_path, batch_date, target.uri
        )
        return [row.released for row in result.collect()]

    target = ParquetTable(spark, tmp_path / "any target", PROCESSED)
    changes = [(1, "A", "insert", "Ada", True, DAY[3])]
    assert (
        run_replay("held", "2025-02-01")
        == run_replay("later", "2025-02-02")
        == [False] * 2
    )
    assert (
        run_replay("known", "2025-02-01", source_customers=[("A", "Ada", True, DAY[2])])
        == [False] * 2
    )
    assert run_replay("released", "2025-02-03", customer_changes=changes) == [True] * 2
    assert run_replay("again", "2025-02-01", customer_changes=changes) == [True] * 2
    assert [row.customer_name for row in target.read().collect()] == ["Ada"] * 2


def test_customer_upsert_is_idempotent(spark, odd_dir, tmp_path):
    customers.upsert_customers(spark, odd_dir, tmp_path)
    rerun_df = customers.upsert_customers(spark, odd_dir, tmp_path)
    assert_matches_sql(rerun_df, customers.upsert_customers, odd_dir)


@pytest.mark.parametrize(
    "job",
    [
        maintenance.merge_transaction_corrections,
        maintenance.erase_deleted_customers,
        maintenance.incremental_summary_refresh,
    ],
)
def test_rerun_with_empty_source_preserves_existing_table(
    spark, odd_dir, empty_dir, tmp_path, job
):
    job(spark, odd_dir, tmp_path)
    assert_matches_sql(job(spark, empty_dir, tmp_path), job, odd_dir)


def test_repair_detects_value_changes_and_rewrites_only_stale_partitions(
    spark, tmp_path
):
    customers_df = spark.createDataFrame([("A", "Ada", True)], CUSTOMER_SCHEMA)
    unchanged_rows = [(2, "A", DAY[2], 2.0)]
    before = [
        (1, "A", DAY[1], 1.0),
        *unchanged_rows,
        *[(3, "A", DAY[3], 3.0)] * 2,
        (4, "A", DAY[4], 4.0),
    ]
    after = [*unchanged_rows, *[(3, "A", DAY[3], 3.5)] * 2, (5, "A", DAY[5], 5.0)]
    before, after = (
        spark.createDataFrame(rows, TRANSACTION_SCHEMA) for rows in (before, after)
    )
    target = daily_table(spark, tmp_path)
    start_date = "2025-02-02"
    reload_days(target, before, customers_df, "2025-02-01", 1)
    unchanged_files = {
        file
        for file in list_data_files(target.uri)
        if file.parent.name[-2:] in ("01", "02")
    }

    assert repair_days(target, after, customers_df, start_date) == [
        f"2025-02-0{n}" for n in (3, 4, 5)
    ]
    assert len(unchanged_files) == 2 and unchanged_files <= list_data_files(target.uri)
    reloaded = target.read().filter("run_number = 2")
    assert_same_rows(
        reloaded,
        build_daily_rows(after, customers_df, "2025-02-03", 2)[reloaded.columns],
    )
    assert (
        target.count() == 5
        and repair_days(target, after, customers_df, start_date) == []
    )
