"""Tests that streaming results are unaffected by micro-batch boundaries, failures and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from ledgerlift import streaming
from ledgerlift.errors import CountMismatch, SchemaMismatch
from ledgerlift.schemas import CUSTOMER_SCHEMA, LONG, TRANSACTION_SCHEMA, build_schema
from ledgerlift.sources.storage import Location
from ledgerlift.streaming.batch_log import BatchLog
from ledgerlift.streaming.history import TransactionHistory
from ledgerlift.streaming.monitors import hourly_quality, sliding_revenue
from ledgerlift.streaming.runner import TriggerConfig, StreamJob
from tests import odd_tables
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    create_duckdb_connection,
    physical_plan,
)
from tests.faults import INJECTED_FAILURE_MESSAGE, list_data_files, stopping_at
from tests.odd_tables import at

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
FEEDS = ("source_transactions", "customer_changes", "transaction_corrections")
ORDER_INDEPENDENT_JOBS = [
    streaming.stream_category_windows,
    streaming.stream_enrich_load,
    streaming.stream_quality_counters,
    streaming.stream_deduplicate,
    streaming.stream_customer_totals,
    streaming.stream_customer_upsert,
    streaming.stream_correction_matches,
]


class StreamingSourceDir:
    """A source directory with one landing subdirectory per streaming feed."""

    def __init__(self, folder: Path, **static_tables):
        self.folder, self.arrivals = folder, 0
        for name in FEEDS:
            (folder / f"{name}.parquet").mkdir(parents=True)
        for name, rows in static_tables.items():
            pq.write_table(
                odd_tables.make_arrow_table(name, rows), folder / f"{name}.parquet"
            )

    def deliver(self, **feeds):
        for name, rows in feeds.items():
            self.arrivals += 1
            path = self.folder / f"{name}.parquet" / f"{self.arrivals}.parquet"
            staging_path = path.with_name(".unfinished")
            pq.write_table(odd_tables.make_arrow_table(name, rows), staging_path)
            os.utime(staging_path, (1e9 + self.arrivals,) * 2)
            staging_path.rename(path)


def fail_before_batch_commit(patch, failing_batch_id):
    """Inject a failure after the given batch is written but before Spark commits it."""
    original_run = StreamJob.run

    def run_with_failure(job, name, stream, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == failing_batch_id:
                raise RuntimeError(INJECTED_FAILURE_MESSAGE)

        original_run(job, name, stream, process_then_fail)

    patch.setattr(StreamJob, "run", run_with_failure)


def test_running_job_ingests_new_files_until_stopped(spark, tmp_path):
    source = StreamingSourceDir(tmp_path / "source")
    now = at("2025-01-01")
    job = streaming.stream_customer_totals
    trigger = TriggerConfig(every="200 milliseconds")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job, spark, source.folder, tmp_path / "work", pace=trigger)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            for amount in (1.0, 2.0):
                source.deliver(source_transactions=[(1, "A", now, amount, now)])
                query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(future.result(), [("A", 2, 3.0, now, 2.0)])


def test_totals_are_exactly_once_after_interrupted_upsert(spark, tmp_path):
    source = StreamingSourceDir(tmp_path / "source")
    now = at("2025-01-01")
    for amount in (1.0, 2.0):
        source.deliver(source_transactions=[(1, "A", now, amount, now)])
    with stopping_at(Location, "create_text", call=2):
        streaming.stream_customer_totals(
            spark, source.folder, tmp_path / "work", pace=ONE_FILE_PER_BATCH
        )
    totals = streaming.stream_customer_totals(spark, source.folder, tmp_path / "work")
    assert_same_rows(totals, [("A", 2, 3.0, now, 2.0)])


@pytest.mark.parametrize("ahead, behind", [(FEEDS[0], FEEDS[2]), (FEEDS[2], FEEDS[0])])
def test_correction_matching_is_independent_of_stream_arrival_order(
    spark, tmp_path, ahead, behind
):
    tables = odd_tables.generate_edge_case_rows()
    source = StreamingSourceDir(tmp_path / "source")
    for name in (ahead, behind):
        source.deliver(**{name: tables[name]})
        result = streaming.stream_correction_matches(
            spark, source.folder, tmp_path / "work"
        )
    assert_matches_sql(result, streaming.stream_correction_matches, source.folder)


def test_late_and_future_dated_purchases_are_quarantined(spark, odd_dir, tmp_path):
    streaming.stream_category_windows(spark, odd_dir, tmp_path)
    expected = create_duckdb_connection(odd_dir).sql(
        """FROM source_transactions
           WHERE customer_id IS NOT NULL AND amount > 0 AND isfinite(amount)
             AND loaded_at NOT BETWEEN transaction_date AND transaction_date + INTERVAL 7 DAY"""
    )
    quarantined = spark.read.parquet(str(tmp_path / "untimely_purchases")).drop("load")
    assert_same_rows(quarantined, expected.fetchall())


def test_windows_are_complete_after_out_of_order_files_and_restarts(spark, tmp_path):
    source = StreamingSourceDir(tmp_path / "source", customer_categories=[])
    for day in ("2025-06-01", "2025-06-02", "2025-01-01"):
        source.deliver(source_transactions=[(1, "A", at(day), 1.0, at(day))])
        windows = streaming.stream_category_windows(
            spark, source.folder, tmp_path / "work"
        )
    assert [row.purchase_count for row in windows.collect()] == [1] * 12


def test_monitors_preaggregate_hot_key_before_join(spark, no_broadcast):
    time_expr = "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(0, 0, 0, id)"
    columns = [
        "string(id DIV 900) AS customer_id",
        "id + 1D AS amount",
        f"{time_expr} AS loaded_at",
    ]
    df = spark.range(1000).selectExpr(*columns, f"{time_expr} AS transaction_date")
    customers = spark.createDataFrame([("0", "Gold", True)], CUSTOMER_SCHEMA)
    categories = customers.withColumnRenamed("customer_name", "customer_category")
    for totals in (hourly_quality(df, customers), sliding_revenue(df, categories)):
        join_input_plan = physical_plan(totals).partition("SortMergeJoin")[2]
        assert "functions=[partial_count(1)" in join_input_plan


def test_small_customer_batch_does_not_rewrite_existing_files(spark, tmp_path):
    source = StreamingSourceDir(tmp_path / "source")
    now = at("2025-01-01")
    work_dir = tmp_path / "work"
    source.deliver(
        source_transactions=[(n, f"C{n}", now, 1.0, now) for n in range(20_000)]
    )
    streaming.stream_customer_totals(spark, source.folder, work_dir)
    files_before = list_data_files(work_dir)
    source.deliver(
        source_transactions=[(n, f"C{n}", now, 2.0, now) for n in range(100)]
    )
    totals = streaming.stream_customer_totals(spark, source.folder, work_dir)
    assert files_before < list_data_files(work_dir)
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in list_data_files(work_dir) - files_before
        )
        == 100
    )
    assert_same_rows(
        totals.groupBy("total_amount").count(), [(1.0, 19_900), (3.0, 100)]
    )


def test_batch_log_compacts_batches_and_appends_idempotently(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("ledgerlift.streaming.batch_log._FAN_IN", 3)
    log = BatchLog(spark, tmp_path, build_schema(id=LONG), "id")
    for batch_id in range(29):
        for _attempt in range(2):
            log.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        if batch_id in (8, 26, 28):
            assert_same_rows(log.read(), spark.range(batch_id + 1))
            assert_same_rows(log.read(batch_id), spark.range(batch_id))
    assert len(list(tmp_path.iterdir())) == 7
    with pytest.raises(CountMismatch):
        log.append(spark.range(1), 0)


def test_history_lookup_pushes_down_transaction_id_ranges(spark, tmp_path, setting):
    def make_undated_df(ids):
        return spark.createDataFrame(
            [(key, "A", None, 1.0) for key in ids], TRANSACTION_SCHEMA
        )

    setting("spark.sql.maxMetadataStringLength", "2000")
    history = TransactionHistory(
        spark, tmp_path, TRANSACTION_SCHEMA, "transaction_date"
    )
    null_time = lit(None)
    lookup_ids = [-(2**63), 7, 8, 2**62]
    history.append(make_undated_df([*lookup_ids, *range(2**60, 2**60 + 500)]), 0)
    matches = history.earlier(1, make_undated_df(lookup_ids), null_time, null_time)
    assert_same_rows(matches, make_undated_df(lookup_ids))
    assert "LessThanOrEqual(transaction_id,8)" in physical_plan(matches)


def test_stream_fails_on_missing_column_and_recovers_after_file_is_fixed(
    spark, tmp_path
):
    source = StreamingSourceDir(tmp_path / "source")
    now = at("2025-01-01")
    row = (1, "A", now, 1.0, now)
    path = source.folder / "source_transactions.parquet" / "2.parquet"
    source.deliver(source_transactions=[row])
    original_append = BatchLog.append

    def write_invalid_file_then_append(*args):
        pq.write_table(
            odd_tables.make_arrow_table("source_transactions", [row]).drop_columns(
                "amount"
            ),
            path,
        )
        original_append(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        SchemaMismatch, match="amount"
    ):
        patch.setattr(BatchLog, "append", write_invalid_file_then_append)
        streaming.stream_customer_totals(
            spark, source.folder, tmp_path, TriggerConfig("200 milliseconds")
        )
    source.deliver(source_transactions=[row])
    assert (
        streaming.stream_customer_totals(spark, source.folder, tmp_path).first()[1] == 2
    )


def test_live_enrichment_uses_latest_available_customer_record(spark, tmp_path):
    day = {n: at(f"2025-01-0{n}") for n in range(1, 9)}
    source = StreamingSourceDir(
        tmp_path / "source", source_customers=[("C001", "Snapshot", True, day[3])]
    )
    change_batches = [
        [(1, "C001", "update", "Stale", True, day[3])],
        [
            (2, "C001", "update", "Renamed", False, day[5]),
            (3, "B", "insert", "New", True, day[5]),
        ],
        [
            (4, "C001", "update", "Late", True, day[4]),
            (5, "B", "delete", None, None, day[6]),
        ],
    ]
    for batch_id, changes in enumerate(change_batches):
        transactions = [
            (batch_id, customer_id, day[1], 1.0, day[8])
            for customer_id in ("C001", "B")
        ]
        source.deliver(source_transactions=transactions, customer_changes=changes)
        result = streaming.stream_enrich_live_customers(
            spark, source.folder, tmp_path / "work"
        )
    expected = [
        (0, "C001", "active", "Snapshot"),
        (0, "B", "unknown", None),
        (1, "C001", "inactive", "Renamed"),
        (1, "B", "active", "New"),
        (2, "C001", "inactive", "Renamed"),
        (2, "B", "deleted", None),
    ]
    actual = result.select(
        "transaction_id", "customer_id", "customer_state", "customer_name"
    )
    assert_same_rows(actual, expected)


def test_live_enrichment_emits_each_transaction_exactly_once(spark, odd_dir):
    result = streaming.stream_enrich_live_customers(spark, odd_dir)
    expected = [
        row[:4] for row in odd_tables.generate_edge_case_rows()["source_transactions"]
    ]
    assert_same_rows([row[:4] for row in result.collect()], expected)
