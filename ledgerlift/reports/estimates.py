"""Approximate monitoring metrics from fixed-size sketches, built per task and merged by Spark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    when,
    xxhash64,
)

from ledgerlift.functions.dates import truncate_to_day, date_sequence, truncate_to_month
from ledgerlift.operators.categories import with_category
from ledgerlift.operators.extract import (
    filter_with_customer_and_date,
    filter_valid_purchases,
)
from ledgerlift.schemas import BINARY, DATE, LONG, PAYMENT_SCHEMA, build_schema
from ledgerlift.sources.files import CATEGORIES, PAYMENTS, read_tables
from ledgerlift.sources.scratch import resolve_work_dir
from ledgerlift.sources.sinks import OVERWRITE
from ledgerlift.sources.storage import join
from ledgerlift.sources.tables import ParquetTable

DAILY_SKETCH_SCHEMA = build_schema(
    transaction_day=DATE, row_count=LONG, customers=BINARY
)
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2**14 registers give a standard error of 0.8 percent in at most 16 KB.
_HLL_LOG_REGISTERS = 14
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
# Tracking this many ids per possible hot key keeps the error under a quarter of the threshold.
_TRACKED_PER_HOT_ID = 20


def daily_customer_sketches(transactions: DataFrame) -> DataFrame:
    """Compute each day's exact row count and a HyperLogLog sketch of its customer ids."""
    # Hash the ids first: the sketch ignores empty strings, which are valid ids here.
    sketch = hll_sketch_agg(xxhash64("customer_id"), _HLL_LOG_REGISTERS)
    return (
        filter_with_customer_and_date(transactions)
        .groupBy(truncate_to_day("transaction_date").alias("transaction_day"))
        .agg(count("*").alias("row_count"), sketch.alias("customers"))
    )


def rolling_customers(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct customers per day and over the trailing `days` from daily sketches.

    A day may have several sketches, so sketches of late-arriving data can be appended.
    """
    exploded = sketches.withColumnRenamed("transaction_day", "sketched_day").withColumn(
        "transaction_day", explode(date_sequence(col("sketched_day"), days))
    )
    is_same_day = col("sketched_day") == col("transaction_day")
    merged = exploded.groupBy("transaction_day").agg(
        F.sum(when(is_same_day, col("row_count"))).alias("row_count"),
        hll_union_agg(when(is_same_day, col("customers"))).alias("of_day"),
        hll_union_agg("customers").alias("of_period"),
    )
    return merged.filter(col("row_count").isNotNull()).select(
        "transaction_day",
        "row_count",
        hll_sketch_estimate("of_day").alias("day_customers"),
        hll_sketch_estimate("of_period").alias(f"customers_{days}d"),
    )


def amount_percentiles(transactions: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute exact purchase counts and approximate amount percentiles by month and category."""
    quantiles = percentile_approx(
        "amount", list(PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        with_category(
            filter_valid_purchases(transactions).select(PAYMENT_SCHEMA.names),
            categories,
        )
        .groupBy(
            truncate_to_month("transaction_date").alias("transaction_month"),
            "customer_category",
        )
        .agg(
            count("*").alias("purchase_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(PERCENTILES)],
        )
    )


def frequent_customers(transactions: DataFrame, share_divisor: int = 100) -> DataFrame:
    """Find the customer ids that account for at least `1 / share_divisor` of a month's rows.

    The cutoff is three quarters of that threshold to allow for sketch error in either direction:
    every id that meets the threshold is reported, and no id below half of it is.
    """
    sketch = expr(
        f"approx_top_k(customer_id, {2 * share_divisor}, {_TRACKED_PER_HOT_ID * share_divisor})"
    )
    return (
        filter_with_customer_and_date(transactions)
        .groupBy(truncate_to_month("transaction_date").alias("transaction_month"))
        .agg(sketch.alias("top"), count("*").alias("month_rows"))
        .select(
            "transaction_month",
            inline("top").alias("customer_id", "estimated_rows"),
            "month_rows",
        )
        .filter(4 * share_divisor * col("estimated_rows") >= 3 * col("month_rows"))
    )


def approx_rolling_customers(
    spark: SparkSession, source_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store daily customer sketches and estimate daily and 30-day distinct customers from them."""
    uri = join(resolve_work_dir(spark, work_dir), "daily_customer_sketches")
    table = ParquetTable(spark, uri, DAILY_SKETCH_SCHEMA)
    table.write(daily_customer_sketches(PAYMENTS.read(spark, source_dir)), OVERWRITE)
    return rolling_customers(table.read())


def approx_amount_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate median and tail amounts per month and category for drift monitoring."""
    return amount_percentiles(*read_tables(spark, source_dir, PAYMENTS, CATEGORIES))


def approx_hot_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect each month's hot customer ids without computing exact per-customer counts."""
    return frequent_customers(PAYMENTS.read(spark, source_dir))
