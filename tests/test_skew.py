"""Tests that skew handling distributes hot keys across tasks and files without changing results."""

from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id, struct

from ledgerlift import plans
from ledgerlift.errors import InvalidArgument
from ledgerlift.functions.salts import salt
from ledgerlift.operators import hot_keys
from ledgerlift.operators.sizing import estimate_input_bytes
from ledgerlift.operators.skew import repartition_for_write, join_dimension, salted_join
from ledgerlift.schemas import TRANSACTION_SCHEMA
from ledgerlift.sources.files import TRANSACTIONS
from tests import odd_tables
from tests.comparison import assert_same_rows, largest_partition_share, physical_plan
from tests.faults import list_data_files, fail_first_attempt


def make_skewed_rows(spark, row_count, hot_key, value_expr="id"):
    """Build a DataFrame with keys 0 to 499, replacing every third row's key with `hot_key`."""
    key_expr = f"IF(id % 3 = 0, {hot_key}, id % 500) AS k"
    return spark.range(0, row_count, numPartitions=16).selectExpr(
        key_expr, f"{value_expr} AS v"
    )


@pytest.fixture
def dimension(spark):
    return spark.range(600).selectExpr("nullif(id % 400, 5) AS k", "id AS name")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key, ways", [("7", 1), ("NULL", 10), ("450", 37)])
def test_salted_join_matches_native_join(
    spark, no_broadcast, dimension, how, hot_key, ways
):
    facts = make_skewed_rows(spark, 3000, hot_key)
    salted = salted_join(facts, dimension, "k", how, ways=ways)
    assert_same_rows(salted, facts.join(dimension, "k", how))


def test_salted_join_handles_skew_on_both_sides_with_task_retries(spark, no_broadcast):
    facts = make_skewed_rows(spark, 300, "7")
    dimension = make_skewed_rows(spark, 300, "7").toDF("k", "name")
    salted = salted_join(fail_first_attempt(facts), dimension, "k", like=facts)
    assert_same_rows(salted, facts.join(dimension, "k"))


@pytest.mark.parametrize("hot_key, value", [("7", "id"), ("NULL", "id"), ("7", "0")])
def test_join_balances_hot_keys_nulls_and_duplicates(
    spark, fixed_partitions, dimension, hot_key, value
):
    facts = make_skewed_rows(spark, 30000, hot_key, value)
    assert largest_partition_share(facts.join(dimension, "k", "left")) > 0.25
    assert largest_partition_share(join_dimension(facts, dimension, "k", "left")) < 0.12


def test_join_balances_hot_key_in_dimension(spark, fixed_partitions):
    facts = spark.range(500).toDF("k")
    assert (
        largest_partition_share(
            join_dimension(facts, make_skewed_rows(spark, 30000, "7"), "k")
        )
        < 0.12
    )


def test_dimension_is_broadcast_only_within_threshold(spark, dimension, setting):
    facts = make_skewed_rows(spark, 30000, "7")
    broadcast_plan = physical_plan(join_dimension(facts, dimension, "k"))
    assert (
        "BroadcastHashJoin" in broadcast_plan
        and "Exchange hashpartitioning" not in broadcast_plan
    )
    setting("spark.sql.autoBroadcastJoinThreshold", "100")
    shuffle_plan = physical_plan(join_dimension(facts, dimension, "k"))
    assert "ShuffledHashJoin" in shuffle_plan and "Broadcast" not in shuffle_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_small_batch_is_broadcast_when_dimension_is_large(
    spark, dimension, setting, how
):
    setting("spark.sql.autoBroadcastJoinThreshold", "2000")
    facts = make_skewed_rows(spark, 60, "NULL")
    joined = join_dimension(facts, dimension, "k", how)
    assert "BroadcastHashJoin" in physical_plan(joined) and "salt" not in physical_plan(
        joined
    )
    assert_same_rows(joined, facts.join(dimension, "k", how))


def test_hot_keys_are_detected_from_sampled_files(spark, tmp_path, monkeypatch):
    make_skewed_rows(spark, 60000, "7").write.option("maxRecordsPerFile", 750).parquet(
        f"{tmp_path}/facts"
    )
    facts = spark.read.parquet(f"{tmp_path}/facts")
    [full_estimate] = hot_keys.find_hot_keys([facts], "k")
    monkeypatch.setattr(hot_keys, "_SAMPLE_FILES", 20)
    [sampled_estimate] = hot_keys.find_hot_keys([facts], "k")
    assert list(full_estimate.weights) == [7]
    assert sampled_estimate.weights == pytest.approx(full_estimate.weights, rel=0.1)

    sample, fraction = hot_keys._sample_key_hashes(facts, "k", wanted_bytes=10**9)
    assert fraction == 0.25 and sample.count() % 750 == 0 and sample.count() < 40000


def test_dimension_too_large_to_hash_uses_sort_merge_join(spark, no_broadcast):
    large_dimension = spark.range(10**12).toDF("k")
    plan = physical_plan(
        join_dimension(make_skewed_rows(spark, 3000, "7"), large_dimension, "k", "left")
    )
    assert "SortMergeJoin" in plan and "HashJoin" not in plan


@pytest.mark.parametrize("key_type", ["int", "double", "decimal(12, 2)"])
def test_salted_join_matches_keys_of_different_types(spark, dimension, key_type):
    facts = make_skewed_rows(spark, 3000, "7").withColumn("k", col("k").cast(key_type))
    assert_same_rows(salted_join(facts, dimension, "k"), facts.join(dimension, "k"))


@pytest.mark.parametrize("threshold", ["10m", "-1"])
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_join_respects_collation_with_and_without_broadcast(
    spark, setting, threshold, how
):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    key_expr = "array('a', 'a', 'a', 'A', 'b', 'c')[id % 6] COLLATE UTF8_LCASE AS k"
    facts = spark.range(600).selectExpr("id", key_expr)
    names = spark.range(3, 5).selectExpr("id AS name", key_expr)
    assert_same_rows(
        join_dimension(facts, names, "k", how), facts.join(names, "k", how)
    )


@pytest.mark.parametrize("how", ["right", "full"])
def test_salted_join_rejects_right_and_full_outer_joins(dimension, how):
    with pytest.raises(InvalidArgument):
        salted_join(dimension, dimension, "k", how)


def test_repartition_for_write_splits_only_hot_key(spark, setting):
    setting("spark.sql.shuffle.partitions", "32")
    repartitioned = repartition_for_write(make_skewed_rows(spark, 900_000, "7"), "k")
    assert largest_partition_share(repartitioned) < 0.12
    partitions_per_key = (
        repartitioned.select("k", spark_partition_id()).distinct().groupBy("k").count()
    )
    assert [row.k for row in partitions_per_key.filter("count > 1").collect()] == [7]


def test_salt_is_deterministic_when_retry_reorders_rows(spark):
    df = make_skewed_rows(spark, 300, "7").repartition(3, "v")
    asc_df = df.sortWithinPartitions("v")
    desc_df = df.sortWithinPartitions(desc("v"))
    assert_same_rows(
        asc_df.select("v", salt(asc_df, 10)), desc_df.select("v", salt(desc_df, 10))
    )


@pytest.fixture
def copies_dir(tmp_path):
    now = odd_tables.at("2025-01-01")
    rows = [(min(n, 1500), "C001" if n else None, now, 1.0, now) for n in range(3000)]
    return odd_tables.write(tmp_path / "source", source_transactions=rows)


def test_salted_keys_are_balanced_despite_duplicates(spark, copies_dir):
    salt_counts = Counter(
        row.salt for row in plans.salt_customer_keys(spark, copies_dir).collect()
    )
    assert salt_counts.pop(None) == 1
    assert sorted(salt_counts) == [f"C001_{bucket}" for bucket in range(10)]
    assert all(0.05 < count / 3000 < 0.15 for count in salt_counts.values())


def test_file_layout_is_balanced_and_overwrites_previous_output(
    spark, copies_dir, tmp_path
):
    plans.balanced_file_layout(spark, copies_dir, tmp_path / "work", file_count=7)
    result = plans.balanced_file_layout(spark, copies_dir, tmp_path / "work")
    rows_per_file = Counter(row.file_number for row in result.collect())
    assert (
        sorted(rows_per_file) == [1, 2, 3, 4]
        and len(list_data_files(tmp_path / "work")) == 4
    )
    assert all(0.2 < count / 3000 < 0.3 for count in rows_per_file.values())
    source_df = TRANSACTIONS.read(spark, copies_dir)
    assert_same_rows(
        result.drop("file_number"), source_df.select(TRANSACTION_SCHEMA.names)
    )


@pytest.mark.parametrize("folder", ["odd_dir", "copies_dir"])
def test_clustered_files_have_balanced_non_overlapping_key_ranges(
    spark, request, folder
):
    source_dir = request.getfixturevalue(folder)
    result = plans.clustered_customer_export(spark, source_dir, file_count=8)
    source_df = TRANSACTIONS.read(spark, source_dir).select(TRANSACTION_SCHEMA.names)
    assert_same_rows(result.drop("file_number"), source_df)

    key = struct(expr("customer_id IS NOT NULL"), expr("coalesce(customer_id, '')"))
    aggregates = [
        F.min(key).alias("low"),
        F.max(key).alias("high"),
        F.count("*").alias("rows"),
    ]
    file_stats = sorted(result.groupBy("file_number").agg(*aggregates).collect())
    assert [stats.file_number for stats in file_stats] == list(range(1, 9))
    assert all(
        previous.high <= current.low for previous, current in pairwise(file_stats)
    )
    assert max(stats.rows for stats in file_stats) < 0.2 * source_df.count()


def test_clustered_file_count_scales_with_input_size(spark, medium_dir):
    input_bytes = estimate_input_bytes(TRANSACTIONS.read(spark, medium_dir))
    expected_count = spark.sparkContext.defaultParallelism + 12
    result = plans.clustered_customer_export(
        spark, medium_dir, file_bytes=input_bytes // expected_count + 1
    )
    assert result.select("file_number").distinct().count() == expected_count


def test_hot_key_sample_size_is_independent_of_input_size(spark):
    sample_sizes = [
        n * hot_keys._sample_key_hashes(spark.range(n), "id", 10**6)[1]
        for n in (10**9, 10**13)
    ]
    assert sample_sizes[1] == pytest.approx(sample_sizes[0])
