"""Tests for the enrichment library API."""

import pytest
from pyspark.sql.functions import substring

from ledgerlift import RecordCounts, count_records, enrich
from ledgerlift.errors import DuplicateKey, SchemaMismatch
from ledgerlift.operators.categories import with_category
from ledgerlift.plans import category_lookup, enrich_transactions
from ledgerlift.schemas import CUSTOMER_NAME_SCHEMA, PAYMENT_SCHEMA, PROCESSED
from tests import odd_tables
from tests.comparison import assert_same_rows, physical_plan
from tests.faults import fail_first_attempt
from tests.odd_tables import NAN, at

RUN_TIME = at("2025-07-01 03:00")


@pytest.fixture(scope="module")
def transactions(spark):
    rows = [
        ("C001", at("2024-12-31 23:59:59.999999"), 1.0),
        ("C001", at("2025-01-01"), 12.5),
        ("C001", None, 2.0),
        ("C002", at("2025-02-03"), None),
        ("C003", at("2025-02-04"), -4.0),
        ("C004", at("2025-02-05"), NAN),
        ("c001", at("2025-02-06"), 3.0),
        (None, at("2025-02-07"), 4.0),
    ]
    return spark.createDataFrame(rows, PAYMENT_SCHEMA)


@pytest.fixture(scope="module")
def customers(spark):
    rows = [("C001", "A"), ("C002", None), ("C003", "C"), ("C003", "C2"), ("C004", "D")]
    return spark.createDataFrame([*rows, (None, "E")], CUSTOMER_NAME_SCHEMA)


def test_joined_rows_are_categorised_timestamped_and_counted(transactions, customers):
    result = enrich(transactions, customers, run_time=RUN_TIME)
    expected = [
        ("C001", "A", at("2025-01-01"), 12.5, "Gold"),
        ("C002", None, at("2025-02-03"), None, "Silver"),
        ("C003", "C", at("2025-02-04"), -4.0, "Bronze"),
        ("C003", "C2", at("2025-02-04"), -4.0, "Bronze"),
        ("C004", "D", at("2025-02-05"), NAN, "Unknown"),
    ]
    assert result.columns == PROCESSED.names
    assert_same_rows(result, [(*row, RUN_TIME, "PROCESSED") for row in expected])
    assert count_records(result) == RecordCounts(processed_records=4, invalid_records=1)
    assert count_records(fail_first_attempt(result)) == count_records(result)


def test_processing_timestamp_is_constant_across_actions(transactions, customers):
    timestamps_df = enrich(transactions, customers).select("processing_timestamp")
    assert len(set(timestamps_df.collect() + timestamps_df.distinct().collect())) == 1


@pytest.mark.parametrize("size", [0, 1, 500])
def test_supports_category_maps_of_any_size(transactions, customers, size):
    categories = {f"C{n + 4:03d}": "Listed" for n in range(size)}
    result = enrich(transactions, customers, categories, batch_date="2025-02-04")
    actual = {row.customer_id: row.customer_category for row in result.collect()}
    assert actual == {"C003": "Unknown", "C004": "Listed" if size else "Unknown"}


@pytest.mark.parametrize("id_type", ["string", "bigint", "decimal(9, 0)"])
@pytest.mark.parametrize("size", [3, 64, 65])
def test_map_and_table_lookups_match_across_sizes_and_id_types(spark, id_type, size):
    exprs = [
        "'old' AS customer_category",
        "id",
        f"CAST(id AS {id_type}) AS customer_id",
    ]
    df = spark.range(3).selectExpr(*exprs)
    mapping = dict.fromkeys([*range(2, size + 1), "C001"], "Listed")
    entries = [(str(key), category) for key, category in mapping.items()]
    lookup_df = spark.createDataFrame(
        entries, "customer_id string, customer_category string"
    )
    for categories in (mapping, lookup_df):
        result = with_category(df, categories)
        assert result.columns == ["id", "customer_id", "customer_category"]
        assert [row[-1] for row in sorted(result.collect())] == [
            "Unknown",
            "Unknown",
            "Listed",
        ]


def test_default_map_categorises_numeric_ids_as_unknown(transactions, customers):
    numeric_id = substring("customer_id", 2, 3).cast("long")
    input_dfs = [
        df.withColumn("customer_id", numeric_id) for df in (transactions, customers)
    ]
    assert {row.customer_category for row in enrich(*input_dfs).collect()} == {
        "Unknown"
    }


def test_rejects_duplicate_keys_in_category_lookup(
    spark, transactions, customers, tmp_path
):
    entries = [("C001", "Gold"), ("C001", "Gold")]
    lookup_df = spark.createDataFrame(
        entries, "customer_id string, customer_category string"
    )
    with pytest.raises(DuplicateKey, match="C001"):
        enrich(transactions, customers, lookup_df)
    with pytest.raises(DuplicateKey, match="C001"):
        category_lookup(spark, odd_tables.write(tmp_path, customer_categories=entries))


def test_schema_mismatch_reports_missing_columns(transactions, customers):
    with pytest.raises(SchemaMismatch, match="amount"):
        enrich(transactions.drop("amount"), customers)


def test_plan_uses_broadcast_join_predicate_pushdown_and_column_pruning(
    spark, small_dir, setting
):
    setting("spark.sql.maxMetadataStringLength", "1000")
    plan = physical_plan(enrich_transactions(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert (
        "GreaterThanOrEqual(transaction_date" in plan and "EqualTo(active,true)" in plan
    )
    assert (
        "struct<customer_id:string,transaction_date:timestamp_ntz,amount:double>"
        in plan
    )
