"""Tests for incremental loads that track progress by bookmark, daily partition or landed file."""

import pytest

from ledgerlift import Journal, ParquetTable, maintenance, plans
from ledgerlift.plans.bookmarked import BookmarkedLoad
from ledgerlift.plans.daily_reload import daily_table, reload_days
from ledgerlift.plans.landed_files import FileIngest
from ledgerlift.plans.star_schema import StarSchema
from ledgerlift.schemas import CUSTOMER_SCHEMA
from ledgerlift.sources.files import CUSTOMERS, LANDED_LINES, TRANSACTIONS, read_tables
from ledgerlift.sources.scratch import get_shared_dir
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    with_read_counter,
    create_duckdb_connection,
)
from tests.faults import list_data_files, stopping_at
from tests.odd_tables import at


@pytest.fixture(scope="module")
def sources(spark, small_dir):
    return read_tables(spark, small_dir, TRANSACTIONS, CUSTOMERS)


def test_failure_before_bookmark_commit_creates_no_duplicates(
    spark, small_dir, sources, tmp_path
):
    BookmarkedLoad(spark, tmp_path).run(*sources, "2025-03-01")
    with stopping_at(Journal, "append"):
        BookmarkedLoad(spark, tmp_path).run(*sources, "2025-06-01")
    job = BookmarkedLoad(spark, tmp_path)
    assert job.arrivals.bookmark().loaded_before == at("2025-03-01")

    job.run(*sources, "2025-05-01")
    job.run(*sources)
    files = list_data_files(tmp_path)
    job.run(*sources)
    assert (
        list_data_files(tmp_path) == files and job.arrivals.bookmark().run_number == 3
    )
    expected = create_duckdb_connection(small_dir).sql(
        """SELECT transaction_id, customer_id, customer_name, transaction_date, amount,
                  1 + (loaded_at >= '2025-03-01')::INT + (loaded_at >= '2025-05-01')::INT
           FROM source_transactions JOIN source_customers USING (customer_id)
           WHERE active AND transaction_date >= '2025-01-01' AND amount > 0"""
    )
    assert_same_rows(job.target.read().drop("customer_category"), expected.fetchall())


def test_batches_with_same_arrival_timestamp_load_exactly_once(spark, tmp_path):
    noon = at("2025-02-01 12:00")
    later = at("2025-02-01 12:05")
    customers = spark.createDataFrame([("A", "Ada", True)], CUSTOMER_SCHEMA)
    job = BookmarkedLoad(spark, tmp_path)
    source_rows = []
    for batch in ([(1, noon)], [(1, noon), (2, noon)], [], [(3, noon), (4, later)]):
        source_rows += [(key, "A", noon, 1.0, loaded_at) for key, loaded_at in batch]
        source_df = spark.createDataFrame(source_rows, TRANSACTIONS.schema)
        if len(batch) == 2:
            with stopping_at(Journal, "append"):
                job.run(source_df, customers)
        job.run(source_df, customers)
    loaded_df = job.target.read().select("transaction_id", "run_number")
    assert_same_rows(loaded_df, [(1, 1), (1, 2), (2, 2), (3, 3), (4, 3)])


def test_run_scans_for_bookmark_boundary_rows_at_most_once(
    spark, no_broadcast, tmp_path
):
    days = [at(f"2025-02-0{day}") for day in range(1, 6)]
    source_rows = [(key, "A", day, 1.0, day) for key, day in enumerate(days)]
    customers = spark.createDataFrame([("A", "Ada", True)], CUSTOMER_SCHEMA)
    job = BookmarkedLoad(spark, tmp_path)
    scan_counts = []
    for row_count, until in [
        (4, days[1]),
        (4, days[2]),
        (4, days[2]),
        (4, None),
        (5, None),
    ]:
        source_df, rows_read = with_read_counter(
            spark.createDataFrame(source_rows[:row_count], TRANSACTIONS.schema)
        )
        job.run(source_df, customers, until)
        scan_counts.append(rows_read.value / row_count)
    # Two scans for the join, two if there is no cutoff, and one if boundary rows were already loaded.
    assert scan_counts == [2, 2, 0, 4, 5]
    loaded_df = job.target.read().select("transaction_id", "run_number")
    assert_same_rows(loaded_df, [(0, 1), (1, 2), (2, 3), (3, 3), (4, 4)])


def test_edge_case_boundary_rows_are_processed_once_and_advance_bookmark(
    spark, tmp_path
):
    early, noon, late = (at(f"2025-02-01 {hour}:00") for hour in (11, 12, 13))
    customers = spark.createDataFrame(
        [("A", None, True), (None, "Nobody", True)], CUSTOMER_SCHEMA
    )
    source_rows = [
        (1, "A", noon, 1.0, early),
        *[(2, "A", noon, float("nan"), noon)] * 2,
        (3, None, noon, 1.0, noon),
        (4, "A", noon, 1.0, None),
        *[(5, "A", None, None, late)] * 2,
    ]
    job = BookmarkedLoad(spark, tmp_path)
    run_numbers = []
    for rows, until in [
        ([], None),
        (source_rows, noon),
        ([], None),
        (source_rows, None),
        (source_rows, None),
    ]:
        job.run(spark.createDataFrame(rows, TRANSACTIONS.schema), customers, until)
        run_numbers.append(job.arrivals.bookmark().run_number)
    assert (
        run_numbers == [0, 1, 1, 2, 2] and job.arrivals.bookmark().loaded_before == late
    )
    loaded_df = job.target.read().select(
        "transaction_id", "customer_name", "run_number"
    )
    assert_same_rows(loaded_df, [(1, None, 1), (2, None, 2), (2, None, 2)])


def test_run_cleans_up_scratch_files_even_on_failure(spark, sources, tmp_path):
    files_before = list_data_files(get_shared_dir(spark))
    job = BookmarkedLoad(spark, tmp_path)
    transactions, customers = sources
    job.run(transactions.filter("loaded_at < '2025-03-01'"), customers)
    with stopping_at(job, "write", after=True):
        job.run(*sources)
    job.run(*sources)
    assert list_data_files(get_shared_dir(spark)) == files_before


def test_daily_jobs_preserve_partitions_before_batch_date(spark, small_dir, tmp_path):
    repaired = maintenance.repair_stale_days(
        spark, small_dir, tmp_path, "2025-06-20"
    ).collect()
    reloaded = plans.daily_partition_reload(spark, small_dir, tmp_path, "2025-06-25")
    expected = [
        (*row[:-1], 1 + (row.transaction_date >= at("2025-06-25"))) for row in repaired
    ]
    assert_same_rows(reloaded, expected)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_surrogate_keys_are_stable_across_failures_and_reruns(
    spark, request, tmp_path, folder
):
    source_dir = request.getfixturevalue(folder)
    initial_members = plans.star_schema_load(
        spark, source_dir, tmp_path, until="2025-05-01"
    ).collect()
    with stopping_at(Journal, "append"):
        plans.star_schema_load(spark, source_dir, tmp_path)
    plans.star_schema_load(spark, source_dir, tmp_path)
    final_members = plans.star_schema_load(spark, source_dir, tmp_path).collect()
    expected = create_duckdb_connection(source_dir).sql(
        """WITH paid AS (
               SELECT customer_id, min(loaded_at) AS since, count(*) AS facts
               FROM source_transactions
               WHERE transaction_date >= '2025-01-01' AND amount > 0 GROUP BY 1
           ), known AS (
               SELECT customer_id, max(customer_name) AS name FROM source_customers GROUP BY 1
           )
           SELECT customer_id, name, IF(known.customer_id IS NULL AND since >= '2025-05-01', 2, 1),
                  known.customer_id IS NULL, coalesce(facts, 0)
           FROM paid FULL JOIN known USING (customer_id) WHERE customer_id IS NOT NULL"""
    )
    assert_same_rows([row[:1] + row[2:] for row in final_members], expected.fetchall())
    assert {row[:2] for row in initial_members} <= {row[:2] for row in final_members}
    for members in (initial_members, final_members):
        assert sorted(row.customer_key for row in members) == list(
            range(1, len(members) + 1)
        )


def test_late_arriving_customer_updates_inferred_member(spark, tmp_path):
    star = StarSchema(spark, tmp_path)
    now = at("2025-02-01")
    transactions = spark.createDataFrame(
        [(1, "B", now, 1.0, now)] * 2, TRANSACTIONS.schema
    )
    for customer_rows in ([], [("B", "Bo", True), ("A", "Al", True)]):
        star.run(transactions, spark.createDataFrame(customer_rows, CUSTOMER_SCHEMA))
    expected = [("B", 1, "Bo", 1, False, 2), ("A", 2, "Al", 2, False, 0)]
    assert_same_rows(star.members_with_fact_rows(), expected)


def test_star_schema_run_scans_customers_once(spark, tmp_path):
    star = StarSchema(spark, tmp_path)
    now = at("2025-02-01")
    transactions = spark.createDataFrame([(1, "B", now, 1.0, now)], TRANSACTIONS.schema)
    star.run(transactions, spark.createDataFrame([], CUSTOMER_SCHEMA))
    customer_rows = [("B", "Bo", True), ("A", "Al", True)]
    customers, rows_read = with_read_counter(
        spark.createDataFrame(customer_rows, CUSTOMER_SCHEMA)
    )
    star.run(transactions, customers)
    assert rows_read.value == len(customer_rows)


def test_dimension_and_fact_loads_share_one_source_scan(spark, no_broadcast, tmp_path):
    star = StarSchema(spark, tmp_path)
    now = at("2025-02-01")
    source_rows = [
        *[(1, "B", now, 1.0, now)] * 50,
        (2, None, now, 1.0, now),
        (3, "C", now, None, now),
    ]
    source_df, rows_read = with_read_counter(
        spark.createDataFrame(source_rows, TRANSACTIONS.schema)
    )
    star.run(source_df, spark.createDataFrame([], CUSTOMER_SCHEMA), "2025-03-01")
    assert rows_read.value == len(source_rows) and star.facts.count() == 51
    assert_same_rows(star.members_with_fact_rows(), [("B", 1, None, 1, True, 50)])


def test_star_schema_handles_empty_input_nulls_and_duplicates(spark, tmp_path):
    star = StarSchema(spark, tmp_path)
    source_rows = []
    batches = [
        ([], []),
        (["B", "B", "C", "D", None], [("E", "Ed"), (None, "Nobody")]),
        (
            ["", "D", None],
            [("A", None), ("B", None), ("C", "Cy"), ("C", "Cat"), ("E", "Eve")],
        ),
    ]
    for day, (customer_ids, customer_rows) in enumerate(batches, 1):
        now = at(f"2025-02-0{day}")
        source_rows += [
            (day, customer_id, now, 1.0, now) for customer_id in customer_ids
        ]
        customers = spark.createDataFrame(
            [(*row, None) for row in customer_rows], CUSTOMER_SCHEMA
        )
        star.run(spark.createDataFrame(source_rows, TRANSACTIONS.schema), customers)
    expected = [
        ("B", 1, None, 1, False, 2),
        ("C", 2, "Cy", 1, False, 1),
        ("D", 3, None, 1, True, 2),
        ("E", 4, "Ed", 1, False, 0),
        ("", 5, None, 2, True, 1),
        ("A", 6, None, 2, False, 0),
    ]
    assert_same_rows(star.members_with_fact_rows(), expected)
    assert star.facts.read().filter("customer_key IS NULL").count() == 2


def test_reload_overwrites_only_partitions_in_date_range(spark, sources, tmp_path):
    transactions, customers = sources
    target = daily_table(spark, tmp_path)
    reload_days(target, transactions, customers, "2025-06-10", 1)
    older_files = {
        file
        for file in list_data_files(target.uri)
        if file.parent.name[-10:] < "2025-06-20"
    }

    filtered_df = transactions.filter("transaction_date < '2025-06-28'")
    reload_days(target, filtered_df, customers, "2025-06-20", 2)
    rows = target.read().collect()
    assert older_files and older_files <= list_data_files(target.uri)
    assert all(row.run_number == 1 + (row.transaction_day.day >= 20) for row in rows)
    assert max(row.transaction_day.day for row in rows) == 27

    reload_days(target, filtered_df, customers, "2025-06-20", 2)
    assert_same_rows(target.read(), rows)


def test_landed_files_are_ingested_exactly_once_after_failure(spark, odd_dir, tmp_path):
    lines = LANDED_LINES.read(spark, odd_dir)
    ingest = FileIngest(spark, tmp_path)
    ingest.run(lines.filter("file_name = 'inbox/0.csv'"))
    with stopping_at(ParquetTable, "append_once", call=3):
        ingest.run(lines)
    ingest.run(lines)
    result = plans.landed_file_ingest(spark, odd_dir, tmp_path)
    assert_matches_sql(result, plans.landed_file_ingest, odd_dir)

    quarantined_df = ingest.quarantine.read().select(lines.columns)
    assert quarantined_df.count() > 0 and quarantined_df.exceptAll(lines).isEmpty()
