"""Batch job steps that can each run independently against a source directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from ledgerlift.functions.amounts import not_null_flag
from ledgerlift.functions.dates import DEFAULT_BATCH_DATE, parse_batch_date
from ledgerlift.operators.categories import with_category
from ledgerlift.operators.enrich import enrich
from ledgerlift.operators.extract import (
    count_active_rows_per_customer,
    extract_customers,
    extract_transactions,
    is_in_batch,
)
from ledgerlift.operators.quality import require_unique
from ledgerlift.schemas import TRANSACTION_SCHEMA
from ledgerlift.sources.files import (
    ACCOUNTS,
    CATEGORIES,
    PAYMENTS_WITH_ID,
    PAYMENTS,
    TRANSACTIONS,
)


def incremental_extract(
    spark: SparkSession, source_dir: str, batch_date: str = DEFAULT_BATCH_DATE
) -> DataFrame:
    """Extract positive transactions on or after the batch date, without joining customers."""
    start_date = parse_batch_date(batch_date)
    return extract_transactions(PAYMENTS.read(spark, source_dir), start_date)


def active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the id and name of the active customer rows that transactions are joined to."""
    return extract_customers(ACCOUNTS.read(spark, source_dir))


def category_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up each transaction's category. Customer ids in the lookup table must be unique."""
    categories = require_unique(
        CATEGORIES.read(spark, source_dir), "customer_id", CATEGORIES.name
    )
    transactions = TRANSACTIONS.only("transaction_id", "customer_id").read(
        spark, source_dir
    )
    categorised = with_category(transactions, categories)
    return categorised.select("transaction_id", "customer_id", "customer_category")


def validity_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add `is_valid` to each transaction: 0 if the amount is null, otherwise 1."""
    transactions = PAYMENTS_WITH_ID.read(spark, source_dir)
    return transactions.select(
        *TRANSACTION_SCHEMA.names, not_null_flag().alias("is_valid")
    )


def enrich_transactions(
    spark: SparkSession, source_dir: str, batch_date: str | None = None
) -> DataFrame:
    """Enrich transactions without the extract's amount filter, so invalid rows are retained."""
    transactions = PAYMENTS.read(spark, source_dir)
    return enrich(
        transactions, active_customers(spark, source_dir), batch_date=batch_date
    )


def quality_metrics(
    spark: SparkSession, source_dir: str, batch_date: str = DEFAULT_BATCH_DATE
) -> DataFrame:
    """Return one row with the total, processed and invalid counts of `enrich_transactions`.

    Multiplies per-customer counts to avoid materializing the enriched rows.
    """
    transaction_counts = (
        PAYMENTS.read(spark, source_dir)
        .filter(is_in_batch(batch_date))
        .groupBy("customer_id")
        .agg(count("*").alias("total"), count("amount").alias("valid"))
    )
    active_counts = count_active_rows_per_customer(ACCOUNTS.read(spark, source_dir))
    return transaction_counts.join(active_counts, "customer_id").selectExpr(
        "coalesce(sum(total * active_rows), 0) AS total_records",
        "coalesce(sum(valid * active_rows), 0) AS processed_records",
        "coalesce(sum((total - valid) * active_rows), 0) AS invalid_records",
    )
