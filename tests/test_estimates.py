"""Tests that compare sketch estimates and samples against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from ledgerlift import audits, reports
from ledgerlift.audits.sampling import stratified_sample
from ledgerlift.reports.estimates import (
    PERCENTILES,
    daily_customer_sketches,
    frequent_customers,
    rolling_customers,
)
from ledgerlift.sources.files import CATEGORIES, TRANSACTIONS, read_tables
from tests.comparison import assert_same_rows, create_duckdb_connection

ATTRIBUTED_TRANSACTIONS_SQL = """(
    SELECT *, transaction_date::DATE AS day, date_trunc('month', transaction_date)::DATE AS month,
           coalesce(customer_category, 'Unknown') AS category
    FROM source_transactions LEFT JOIN customer_categories USING (customer_id)
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL)"""


@pytest.fixture(params=["medium_dir", "odd_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def test_rolling_customer_estimates_are_within_five_percent(spark, source_dir):
    exact = create_duckdb_connection(source_dir).sql(
        f"""SELECT d.day, count(*) FILTER (t.day = d.day),
                   count(DISTINCT customer_id) FILTER (t.day = d.day), count(DISTINCT customer_id)
            FROM (SELECT DISTINCT day FROM {ATTRIBUTED_TRANSACTIONS_SQL}) d
            JOIN {ATTRIBUTED_TRANSACTIONS_SQL} t ON t.day BETWEEN d.day - 29 AND d.day GROUP BY 1 ORDER BY 1"""
    )
    estimates = sorted(reports.approx_rolling_customers(spark, source_dir).collect())
    for estimate, expected in zip(estimates, exact.fetchall(), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05)


def test_sketches_from_separate_runs_are_mergeable(spark, odd_dir):
    transactions = TRANSACTIONS.read(spark, odd_dir)
    early_sketches, late_sketches = [
        daily_customer_sketches(
            transactions.filter(f"loaded_at {operator} '2025-03-05'")
        )
        for operator in ("<", ">=")
    ]
    expected = rolling_customers(daily_customer_sketches(transactions))
    assert_same_rows(rolling_customers(early_sketches.union(late_sketches)), expected)


def test_percentile_rank_error_is_within_half_a_percent(spark, source_dir):
    exact = create_duckdb_connection(source_dir).sql(
        f"""SELECT month, category, list(amount ORDER BY amount) FROM {ATTRIBUTED_TRANSACTIONS_SQL}
            WHERE amount > 0 AND isfinite(amount) GROUP BY 1, 2 ORDER BY 1, 2"""
    )
    estimates = sorted(reports.approx_amount_percentiles(spark, source_dir).collect())
    for row, (month, category, amounts) in zip(
        estimates, exact.fetchall(), strict=True
    ):
        assert row[:3] == (month, category, len(amounts))
        for name, quantile in PERCENTILES.items():
            assert bisect_left(amounts, row[name]) / len(amounts) <= quantile + 0.005
            assert bisect_right(amounts, row[name]) / len(amounts) >= quantile - 0.005


def assert_hot_ids_found(estimates, exact):
    reported = {
        (month, customer_id): (count, total)
        for month, customer_id, count, total in estimates
    }
    for month, customer_id, count, total in exact:
        if (month, customer_id) in reported:
            estimate, reported_total = reported.pop((month, customer_id))
            assert reported_total == total and count >= total / 200 >= abs(
                estimate - count
            )
        else:
            assert count < total / 100
    assert not reported


def test_detects_hot_keys_per_month(spark, source_dir):
    exact = create_duckdb_connection(source_dir).sql(
        f"""SELECT month, customer_id, count(*), sum(count(*)) OVER (PARTITION BY month)
            FROM {ATTRIBUTED_TRANSACTIONS_SQL} GROUP BY 1, 2"""
    )
    assert_hot_ids_found(
        reports.approx_hot_keys(spark, source_dir).collect(), exact.fetchall()
    )


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    transactions = spark.range(100_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN 'just hot' WHEN id % 202 = 1 THEN 'just cold' "
        "ELSE STRING(id % 30000) END AS customer_id",
        "TIMESTAMP_NTZ '2025-01-01 00:00:00' AS transaction_date",
    )
    counts = transactions.groupBy("customer_id").count()
    exact = counts.selectExpr("DATE '2025-01-01'", "*", "100000")
    assert_hot_ids_found(frequent_customers(transactions).collect(), exact.collect())


def test_audit_sample_is_unbiased_subset_with_expected_stratum_sizes(spark, source_dir):
    sample = audits.stratified_audit_sample(spark, source_dir)
    strata = (
        create_duckdb_connection(source_dir, drawn=sample).sql("""WITH population AS (
               SELECT DISTINCT transaction_id, customer_id, transaction_date, amount,
                      coalesce(customer_category, 'Unknown') AS category,
                      amount IS NOT NULL AS valid
               FROM source_transactions LEFT JOIN customer_categories USING (customer_id)
           ), halves AS (
               SELECT *,
                      ntile(2) OVER (PARTITION BY category, valid ORDER BY transaction_id) AS half
               FROM population
           )
           SELECT count(*), list(DISTINCT stratum_rows) FILTER (stratum_rows IS NOT NULL),
                  count(stratum_rows), count(stratum_rows) FILTER (half = 1)
           FROM halves p LEFT JOIN drawn d ON d.transaction_id = p.transaction_id
            AND (d.customer_id, d.transaction_date, d.amount, d.customer_category, d.is_valid = 1)
                IS NOT DISTINCT FROM (p.customer_id, p.transaction_date, p.amount, category, valid)
           GROUP BY category, valid""").fetchall()
    )
    assert sample.count() == sum(min(stratum_size, 100) for stratum_size, *_ in strata)
    for stratum_size, reported_sizes, sample_size, lower_half_count in strata:
        assert (reported_sizes, sample_size) == ([stratum_size], min(stratum_size, 100))
        assert stratum_size < 1000 or 25 <= lower_half_count <= 75


def test_audit_sample_depends_on_seed_not_row_order(spark, odd_dir):
    transactions, categories = read_tables(spark, odd_dir, TRANSACTIONS, CATEGORIES)
    sample = stratified_sample(transactions, categories, 5, seed=1)
    assert_same_rows(
        stratified_sample(transactions.repartition(5), categories, 5, seed=1), sample
    )
    assert (
        not stratified_sample(transactions, categories, 5, seed=2)
        .exceptAll(sample)
        .isEmpty()
    )
