"""Cumulative and rolling spend per customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, lit, log2, when

from ledgerlift.functions.dates import hours_interval
from ledgerlift.functions.fixed_point import FixedPoint
from ledgerlift.operators.extract import filter_valid_purchases
from ledgerlift.operators.ordered import OrderedSlices, Running
from ledgerlift.schemas import TRANSACTION_SCHEMA
from ledgerlift.sources.files import PAYMENTS_WITH_ID


def with_running_spend(transactions: DataFrame, days: int = 30) -> DataFrame:
    """Add `running_amount` and the count and amount over the last `days` days to each purchase.

    Spark recomputes a sliding window frame for every row, which is too slow for hot keys.
    Instead, each purchase is added to a running sum at its timestamp and subtracted `days` days
    later. The sum uses fixed-point arithmetic, so large amounts leave no residual rounding error.
    """
    purchases = filter_valid_purchases(transactions).select(TRANSACTION_SCHEMA.names)
    # Safe to collect: one row per power of two, and doubles have only about two thousand.
    buckets = purchases.groupBy(floor(log2("amount")))
    buckets = buckets.agg(
        count("*").alias("rows"), F.min("amount"), F.max("amount")
    ).collect()
    purchase_count = sum(bucket.rows for bucket in buckets)
    fixed_point = FixedPoint(
        [amount for bucket in buckets for amount in bucket[-2:]] or [1.0],
        purchase_count,
    )

    sign = col("sign")
    is_addition = col("sign") == 1
    offset = when(is_addition, hours_interval(0)).otherwise(hours_interval(24 * days))
    events = purchases.withColumn("sign", explode(lit([1, -1]))).withColumn(
        "transaction_date", col("transaction_date") + offset
    )
    digit_sums = {
        f"digit_{index}": Running.sum(sign * digit)
        for index, digit in enumerate(fixed_point.digits(col("amount")))
    }
    slices = OrderedSlices(
        events, ["customer_id"], ["transaction_date"], row_count=2 * purchase_count
    )
    totals = slices.running(
        events,
        running_amount=Running.sum(when(is_addition, col("amount"))),
        in_frame=Running.sum(sign),
        **digit_sums,
    )
    return totals.filter(is_addition).select(
        *TRANSACTION_SCHEMA.names,
        "running_amount",
        col("in_frame").alias(f"count_{days}d"),
        fixed_point.value([col(name) for name in digit_sums]).alias(f"amount_{days}d"),
    )


def customer_running_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the customer's cumulative and rolling 30-day spend to each purchase."""
    return with_running_spend(PAYMENTS_WITH_ID.read(spark, source_dir))
