"""Tests sliced windows, ranking and chain resolution against native windows and brute force."""

import random
from time import monotonic

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, lag, lead, rank, row_number

from ledgerlift.errors import InvalidArgument
from ledgerlift.operators.chains import resolve_chains
from ledgerlift.operators.ordered import OrderedSlices, WindowFrame, Running
from ledgerlift.operators.ranking import top_n_per_group, with_descending_rank
from tests.comparison import assert_same_rows, largest_partition_share, physical_plan


def make_skewed_timeline(spark, time_expr, rows=3000, hot_key="7"):
    """Build a skewed time series in which every third row has `hot_key` as its key."""
    return spark.range(0, rows, numPartitions=16).selectExpr(
        "id",
        f"IF(id % 3 = 0, {hot_key}, id % 500) AS k",
        f"{time_expr} AS t",
        "nullif(id % 5, 0) AS v",
    )


@pytest.mark.parametrize("order", [["t"], ["period", "t"]])
@pytest.mark.parametrize("hot_key", ["7", "NULL", "id"])
@pytest.mark.parametrize(
    "time", ["hash(id)", "nullif(id % 11, 4)", "IF(id % 2 = 0, 50, id % 100)"]
)
def test_running_aggregates_match_native_windows(spark, time, hot_key, order):
    df = make_skewed_timeline(spark, time, hot_key=hot_key).withColumn(
        "period", expr("floor(t / 4)")
    )
    value = col("v")
    window = Window.partitionBy("k")
    result = OrderedSlices(df, ["k"], order).running(
        df,
        up_to=Running.sum(value),
        greatest_onward=Running.max(value, WindowFrame.TIES | WindowFrame.AFTER),
        whole=Running.sum(value, WindowFrame.WHOLE),
        sum_onward=Running.sum(value, WindowFrame.TIES | WindowFrame.AFTER),
    )
    expected = df.select(
        "*",
        F.sum(value).over(window.orderBy("t")),
        F.max(value).over(window.orderBy(desc("t"))),
        F.sum(value).over(window),
        F.sum(value).over(window.orderBy(desc("t"))),
    )
    assert_same_rows(result, expected)


def test_adjacent_values_match_lag_and_lead_with_reused_slice_boundaries(spark):
    slices = OrderedSlices(make_skewed_timeline(spark, "id"), ["k"], ["t"])
    df = make_skewed_timeline(spark, "id").filter("id NOT BETWEEN 500 AND 2000")
    time_col = col("t")
    window = Window.partitionBy("k").orderBy("t")
    result = slices.running(
        df,
        before=Running.max(time_col, WindowFrame.BEFORE),
        after=Running.min(time_col, WindowFrame.AFTER),
    )
    expected = df.select("*", lag(time_col).over(window), lead(time_col).over(window))
    assert_same_rows(result, expected)


@pytest.mark.parametrize("time", ["id", "id DIV 1000000", "nullif(id, id)"])
def test_hot_key_is_split_across_partitions_even_with_ties(
    spark, fixed_partitions, time
):
    df = make_skewed_timeline(spark, time, rows=30000)
    result = OrderedSlices(df, ["k"], ["t"]).running(df, total=Running.sum(col("v")))
    assert largest_partition_share(result) < 0.12


def test_planning_scales_to_large_slice_counts(spark, monkeypatch):
    monkeypatch.setattr("ledgerlift.operators.ordered.work_shares", lambda _: 50_000)
    df = make_skewed_timeline(spark, "id", rows=100_000)
    start_time = monotonic()
    result = OrderedSlices(df, ["k"], ["t"]).running(df, total=Running.sum(col("v")))
    expected_total = F.sum("v").over(Window.partitionBy("k").orderBy("t"))
    assert (
        result.withColumn("plain", expected_total).filter("total <=> plain").count()
        == 100_000
    )
    assert monotonic() - start_time < 60


def test_rank_is_exact_and_parallel(spark, fixed_partitions):
    df = make_skewed_timeline(spark, "IF(id % 3 = 0, 5, id % 700)").select("id", "t")
    ranked = with_descending_rank(df, "t").drop("ranked_rows")
    assert_same_rows(
        ranked, df.withColumn("rank", rank().over(Window.orderBy(desc("t"))))
    )
    assert largest_partition_share(ranked) < 0.12


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = make_skewed_timeline(spark, "id")
    assert "row_number(), 3, Partial" in physical_plan(
        top_n_per_group(df, ["k"], [asc("t")], 3)
    )
    with pytest.raises(InvalidArgument):
        top_n_per_group(df, ["k"], [asc("t")], 0)


@pytest.mark.parametrize("count", [1000, 1001])
def test_top_n_supports_large_limits(spark, count):
    df = make_skewed_timeline(spark, "id", rows=6000)
    ranked = df.withColumn(
        "position", row_number().over(Window.partitionBy("k").orderBy("t"))
    )
    expected = ranked.filter(col("position") <= count)
    assert_same_rows(top_n_per_group(df, ["k"], [asc("t")], count), expected)


def test_resolve_chains_matches_brute_force_traversal(spark):
    rng = random.Random(3)
    long_chain = {n: n + 1 for n in range(130)}
    cycle_with_tail = {n: 201 + (n - 200) % 8 for n in range(200, 209)}
    random_edges = {n: rng.randrange(300, 520) for n in range(300, 500)}
    edges = long_chain | cycle_with_tail | random_edges

    def traverse(origin):
        node = origin
        for hops in range(len(edges) + 1):
            if node not in edges:
                return origin, node, hops
            node = edges[node]
        return origin, None, None

    edges_df = spark.createDataFrame(list(edges.items()), "origin long, target long")
    assert_same_rows(resolve_chains(edges_df), [traverse(origin) for origin in edges])
