"""Detect hot customer keys and balance their rows across tasks and output files."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, lit

from ledgerlift.functions.salts import salt
from ledgerlift.operators.extract import (
    count_active_rows_per_customer,
    extract_customers,
)
from ledgerlift.operators.sizing import estimate_input_bytes
from ledgerlift.operators.skew import DEFAULT_SALT_BUCKETS, salted_join
from ledgerlift.schemas import TRANSACTION_SCHEMA
from ledgerlift.sources.files import ACCOUNTS, PAYMENTS_WITH_ID, PAYMENTS, read_tables
from ledgerlift.sources.scratch import resolve_work_dir
from ledgerlift.sources.sinks import OVERWRITE, ParquetFolder
from ledgerlift.sources.storage import join


def hot_customer_keys(
    spark: SparkSession, source_dir: str, one_in: int = 100
) -> DataFrame:
    """Return customer IDs with at least 1/`one_in` of all transactions, and their join row counts."""
    transactions, customers = read_tables(spark, source_dir, PAYMENTS, ACCOUNTS)
    total_rows = transactions.count()
    return (
        transactions.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") * one_in >= total_rows)
        .withColumn("row_share", col("row_count") / total_rows)
        .join(count_active_rows_per_customer(customers), "customer_id", "left")
        .fillna(0, "active_rows")
        .withColumn("joined_rows", col("row_count") * col("active_rows"))
    )


def skew_safe_customer_join(
    spark: SparkSession, source_dir: str, ways: int = DEFAULT_SALT_BUCKETS
) -> DataFrame:
    """Join all transactions to active customers, with at least `ways` salt buckets per hot key."""
    transactions = PAYMENTS_WITH_ID.read(spark, source_dir)
    customers = extract_customers(ACCOUNTS.read(spark, source_dir))
    return salted_join(transactions, customers, "customer_id", ways=ways).select(
        "transaction_id", "customer_id", "customer_name", "transaction_date", "amount"
    )


def salt_customer_keys(
    spark: SparkSession, source_dir: str, ways: int = DEFAULT_SALT_BUCKETS
) -> DataFrame:
    """Add a salted customer key, such as `C001_7`, to each transaction using `ways` salt buckets."""
    transactions = PAYMENTS_WITH_ID.only("transaction_id", "customer_id").read(
        spark, source_dir
    )
    salt_suffix = salt(transactions, ways).cast("string")
    return transactions.withColumn("salt", concat("customer_id", lit("_"), salt_suffix))


def balanced_file_layout(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    file_count: int = 4,
) -> DataFrame:
    """Export transactions to `file_count` evenly sized files; return the rows with file numbers.

    Each file is written by a single task, so choose `file_count` to suit the data volume.
    """
    uri = join(resolve_work_dir(spark, work_dir), "balanced_transactions")
    sink = ParquetFolder(spark, uri, TRANSACTION_SCHEMA, file_count)
    sink.write(PAYMENTS_WITH_ID.read(spark, source_dir), OVERWRITE)
    return sink.read_numbered()


def clustered_customer_export(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    file_count: int = 0,
    file_bytes: int = 256 * 2**20,
) -> DataFrame:
    """Export transactions sorted by customer and date; return the rows with file numbers.

    Clustering lets queries for one customer skip unrelated files. File sizes stay roughly even
    because a hot customer's rows can span several files. `file_count` defaults to one file per
    `file_bytes` of input, with a minimum of one per core.
    """
    uri = join(resolve_work_dir(spark, work_dir), "transactions_by_customer")
    transactions = PAYMENTS_WITH_ID.read(spark, source_dir)
    estimated_file_count = math.ceil(estimate_input_bytes(transactions) / file_bytes)
    file_count = file_count or max(
        estimated_file_count, spark.sparkContext.defaultParallelism
    )
    sink = ParquetFolder(
        spark, uri, TRANSACTION_SCHEMA, file_count, ["customer_id", "transaction_date"]
    )
    sink.write(transactions, OVERWRITE)
    return sink.read_numbered()
