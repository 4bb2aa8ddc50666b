"""Audit the rows that a load drops or duplicates.

Transactions are aggregated by customer before being joined to customers, which avoids join skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, when

from ledgerlift.functions.amounts import finite_sum, is_positive
from ledgerlift.functions.dates import DEFAULT_BATCH_DATE, DateLike, truncate_to_day
from ledgerlift.functions.ids import normalise_id
from ledgerlift.operators.extract import (
    count_active_rows_per_customer,
    extract_customers,
    extract_transactions,
    is_in_batch,
)
from ledgerlift.sources.files import (
    ACCOUNTS,
    PAYMENTS_WITH_LOAD_TIME,
    PAYMENTS,
    read_tables,
)


def compute_row_count_funnel(
    transactions: DataFrame, customers: DataFrame, batch_date: DateLike | None = None
) -> DataFrame:
    """Count the rows dropped at each step, kept and loaded, per load day."""
    is_extracted = is_in_batch(batch_date) & is_positive()
    customer_counts = transactions.groupBy(
        truncate_to_day("loaded_at").alias("load_day"),
        when(is_extracted, col("customer_id")).alias("customer_id"),
    ).agg(
        count("*").alias("arrived"),
        count_if(is_in_batch(batch_date)).alias("dated"),
        count_if(is_extracted).alias("extracted"),
    )
    joined = customer_counts.join(
        count_active_rows_per_customer(customers), "customer_id", "left"
    )
    return (
        joined.fillna(0, "active_rows")
        .groupBy("load_day")
        .agg(
            expr("sum(arrived) AS source_rows"),
            expr("sum(arrived - dated) AS dropped_by_date"),
            expr("sum(dated - extracted) AS dropped_by_amount"),
            expr("sum(IF(active_rows = 0, extracted, 0)) AS dropped_by_customer"),
            expr("sum(IF(active_rows > 0, extracted, 0)) AS kept_rows"),
            expr("sum(extracted * active_rows) AS loaded_rows"),
        )
    )


def find_unmatched_ids(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Find ids with no active customer row and suggest an active id with the same normal form."""
    id_stats = (
        transactions.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            count("*").alias("row_count"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )
    suggested_ids = (
        extract_customers(customers)
        .groupBy(normalise_id().alias("spelling"))
        .agg(F.min("customer_id").alias("suggested_id"))
    )
    return (
        id_stats.join(count_active_rows_per_customer(customers), "customer_id", "left")
        .filter("coalesce(active_rows, 0) = 0")
        .withColumn("reason", expr("IF(active_rows IS NULL, 'unknown', 'inactive')"))
        .withColumn("spelling", normalise_id())
        .join(suggested_ids, "spelling", "left")
        .select(
            "customer_id",
            "reason",
            "row_count",
            "first_date",
            "last_date",
            "suggested_id",
        )
    )


def compute_join_fanout(
    transactions: DataFrame, customers: DataFrame, batch_date: DateLike | None = None
) -> DataFrame:
    """Return ids with multiple active rows and the extra rows and amount from join fan-out."""
    duplicate_customers = (
        extract_customers(customers)
        .filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            count("*").alias("active_rows"),
            count_distinct("customer_name").alias("distinct_names"),
        )
        .filter(col("active_rows") > 1)
    )
    batch_totals = (
        extract_transactions(transactions, batch_date)
        .groupBy("customer_id")
        .agg(count("*").alias("transaction_rows"), finite_sum().alias("amount"))
    )
    return (
        duplicate_customers.join(batch_totals, "customer_id", "left")
        .fillna(0, ["transaction_rows", "amount"])
        .selectExpr(
            *duplicate_customers.columns,
            "transaction_rows",
            "transaction_rows * (active_rows - 1) AS extra_rows",
            "amount * (active_rows - 1) AS extra_amount",
        )
    )


def load_row_accounting(
    spark: SparkSession, source_dir: str, batch_date: str = DEFAULT_BATCH_DATE
) -> DataFrame:
    """Break down the difference between source and loaded row counts per load day."""
    return compute_row_count_funnel(
        *read_tables(spark, source_dir, PAYMENTS_WITH_LOAD_TIME, ACCOUNTS), batch_date
    )


def unmatched_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the ids whose transactions the join drops, with the reason and a suggested match."""
    return find_unmatched_ids(*read_tables(spark, source_dir, PAYMENTS, ACCOUNTS))


def duplicate_customer_fanout(
    spark: SparkSession, source_dir: str, batch_date: str = DEFAULT_BATCH_DATE
) -> DataFrame:
    """Show how much duplicate customer records inflate the loaded row count and revenue."""
    return compute_join_fanout(
        *read_tables(spark, source_dir, PAYMENTS, ACCOUNTS), batch_date
    )
