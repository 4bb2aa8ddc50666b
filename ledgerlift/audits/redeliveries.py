"""Detect transactions that the source delivered more than once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from ledgerlift.sources.files import TRANSACTIONS


def find_duplicate_deliveries(transactions: DataFrame) -> DataFrame:
    """Return the delivery count, load time range and varying fields per duplicated transaction."""
    return (
        transactions.groupBy("transaction_id")
        .agg(
            count("*").alias("deliveries"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            _has_multiple_values("customer_id").alias("customer_varies"),
            _has_multiple_values("transaction_date").alias("date_varies"),
            _has_multiple_values("amount").alias("amount_varies"),
        )
        .filter(col("deliveries") > 1)
    )


def redelivered_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """List transactions a plain load double-counts, distinguishing duplicates from restatements."""
    return find_duplicate_deliveries(TRANSACTIONS.read(spark, source_dir))


def _has_multiple_values(column_name: str) -> Column:
    """Check whether a column has more than one distinct value within a group.

    Hashes treat null as a value, and their fixed width avoids a sort-based aggregation.
    """
    return F.min(xxhash64(column_name)) != F.max(xxhash64(column_name))
