"""Detect suspicious transactions that pass every load rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_dt_interval, struct

from ledgerlift.operators.extract import filter_valid_purchases
from ledgerlift.operators.ordered import (
    OrderedSlices,
    WindowFrame,
    Running,
    compute_lower_medians,
)
from ledgerlift.operators.skew import join_dimension
from ledgerlift.schemas import TRANSACTION_SCHEMA
from ledgerlift.sources.files import PAYMENTS_WITH_ID
from ledgerlift.sources.scratch import materialize


def find_duplicate_charges(
    transactions: DataFrame, within_seconds: int = 60
) -> DataFrame:
    """Find charges that closely follow one with the same customer and amount but a different id.

    A redelivered row is either paired with its own duplicate or produces the same match as that
    duplicate, so only the small result needs deduplicating, not the input.
    """
    charges = filter_valid_purchases(transactions).select(TRANSACTION_SCHEMA.names)
    order_by = ["transaction_date", "transaction_id"]
    with_previous = OrderedSlices(charges, ["customer_id", "amount"], order_by).running(
        charges, previous=Running.max(struct(*order_by), WindowFrame.BEFORE)
    )
    time_gap = col("transaction_date") - col("previous_date")
    return (
        with_previous.select(
            *TRANSACTION_SCHEMA.names,
            col("previous.transaction_id").alias("previous_transaction_id"),
            col("previous.transaction_date").alias("previous_date"),
        )
        .filter("previous_transaction_id != transaction_id")
        .filter(time_gap <= make_dt_interval(secs=lit(within_seconds)))
        .distinct()
    )


def find_amount_outliers(
    transactions: DataFrame, factor: float = 8.0, min_purchases: int = 10
) -> DataFrame:
    """Find purchases above `factor` times the customer's exact median amount.

    Customers with fewer than `min_purchases` purchases are skipped.
    """
    purchases = filter_valid_purchases(transactions).select(TRANSACTION_SCHEMA.names)
    customers_with_outliers = (
        compute_lower_medians(purchases, "customer_id", "amount")
        .filter(col("row_count") >= min_purchases)
        .filter(col("maximum") > col("median") * factor)
        .select("customer_id", col("median").alias("median_amount"))
    )
    return (
        join_dimension(purchases, materialize(customers_with_outliers), "customer_id")
        .filter(col("amount") > col("median_amount") * factor)
        .select(*TRANSACTION_SCHEMA.names, "median_amount")
    )


def double_charge_suspects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find transactions that repeat a customer's charge within a minute under a new id."""
    return find_duplicate_charges(PAYMENTS_WITH_ID.read(spark, source_dir))


def amount_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find amounts that are valid but more than eight times the customer's median."""
    return find_amount_outliers(PAYMENTS_WITH_ID.read(spark, source_dir))
