"""Incrementally refresh the daily revenue summary from transaction corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count

from ledgerlift.functions.amounts import is_revenue
from ledgerlift.functions.dates import truncate_to_day, is_on_days
from ledgerlift.operators.categories import with_category
from ledgerlift.operators.feeds import apply_corrections
from ledgerlift.operators.skew import semi_join
from ledgerlift.schemas import DATE, DOUBLE, LONG, PAYMENT_SCHEMA, STRING, build_schema
from ledgerlift.sources.files import CATEGORIES, CORRECTIONS, PAYMENTS_WITH_ID
from ledgerlift.sources.scratch import resolve_work_dir
from ledgerlift.sources.storage import join
from ledgerlift.sources.tables import ParquetTable

SUMMARY_SCHEMA = build_schema(
    transaction_day=DATE, customer_category=STRING, row_count=LONG, total_amount=DOUBLE
)


def compute_daily_revenue(
    transactions: DataFrame, categories: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Count and sum positive amounts per day and category, excluding rows with a null date."""
    revenue_df = transactions.filter(col("transaction_date").isNotNull() & is_revenue())
    return (
        with_category(revenue_df.select(PAYMENT_SCHEMA.names), categories, like=like)
        .groupBy(
            truncate_to_day("transaction_date").alias("transaction_day"),
            "customer_category",
        )
        .agg(count("*").alias("row_count"), F.sum("amount").alias("total_amount"))
    )


def find_affected_days(transactions: DataFrame, corrections: DataFrame) -> list[str]:
    """Return the current and previous days of all corrected transactions.

    Superseded corrections are included because an earlier refresh may have applied them. The
    result has one entry per day, so it is safe to collect.
    """
    transaction_dates = transactions.select("transaction_id", "transaction_date")
    corrected = semi_join(transaction_dates, corrections, "transaction_id")
    dates = corrected.select("transaction_date").union(
        corrections.select("transaction_date")
    )
    return dates.agg(
        collect_set(truncate_to_day("transaction_date")).cast("array<string>")
    ).first()[0]


def refresh_summary(
    summary: ParquetTable,
    transactions: DataFrame,
    corrections: DataFrame,
    categories: DataFrame,
) -> None:
    """Recompute the affected days and keep the stored rows for all other days. Idempotent."""
    affected_days = find_affected_days(transactions, corrections)
    if not affected_days:
        return
    is_affected = is_on_days("transaction_date", affected_days)
    original = transactions.filter(is_affected)
    corrected = apply_corrections(original, corrections).filter(is_affected)
    unaffected = summary.read().filter(~is_on_days("transaction_day", affected_days))
    summary.rewrite_all(
        unaffected.unionByName(
            compute_daily_revenue(corrected, categories, like=original)
        )
    )


def incremental_summary_refresh(
    spark: SparkSession, source_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refresh the stored revenue summary for days affected by corrections and return it.

    The first run in a work directory builds the summary from the uncorrected transactions.
    """
    summary = ParquetTable(
        spark, join(resolve_work_dir(spark, work_dir), "daily_revenue"), SUMMARY_SCHEMA
    )
    transactions = PAYMENTS_WITH_ID.read(spark, source_dir)
    categories = CATEGORIES.read(spark, source_dir)
    summary.fill_if_new(lambda: compute_daily_revenue(transactions, categories))
    refresh_summary(
        summary, transactions, CORRECTIONS.read(spark, source_dir), categories
    )
    return summary.read()
