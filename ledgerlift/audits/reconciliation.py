"""Reconcile loaded data against what a load of the current source would produce."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from ledgerlift.functions.amounts import finite_sum
from ledgerlift.functions.dates import DEFAULT_BATCH_DATE, DateLike, truncate_to_day
from ledgerlift.operators.extract import (
    count_active_rows_per_customer,
    extract_customers,
    extract_transactions,
)
from ledgerlift.operators.feeds import get_corrected_transactions
from ledgerlift.operators.skew import join_dimension, semi_join
from ledgerlift.plans.batch_load import target_table
from ledgerlift.schemas import CUSTOMER_NAME_SCHEMA, PAYMENT_SCHEMA
from ledgerlift.sources.files import (
    ACCOUNTS,
    CORRECTIONS,
    PAYMENTS_WITH_ID,
    PAYMENTS,
    read_tables,
)
from ledgerlift.sources.scratch import materialize, resolve_work_dir


def reconcile_days(
    target: DataFrame,
    transactions: DataFrame,
    customers: DataFrame,
    batch_date: DateLike | None = None,
) -> DataFrame:
    """Compare expected row counts and amounts with those in `target`, per transaction day."""
    day = truncate_to_day("transaction_date").alias("transaction_day")
    expected = (
        extract_transactions(transactions, batch_date)
        .groupBy(day, "customer_id")
        .agg(count("*").alias("row_count"), finite_sum().alias("amount"))
        .join(
            count_active_rows_per_customer(customers).filter("active_rows > 0"),
            "customer_id",
        )
        .groupBy("transaction_day")
        .agg(
            expr("sum(row_count * active_rows) AS expected_rows"),
            expr("sum(amount * active_rows) AS expected_amount"),
        )
    )
    actual = target.groupBy(day).agg(
        count("*").alias("target_rows"), finite_sum().alias("target_amount")
    )
    verdict = (
        when(col("expected_rows") == col("target_rows"), "match")
        .when(col("target_rows") == 0, "missing")
        .otherwise("differs")
    )
    metric_columns = [
        "expected_rows",
        "target_rows",
        "expected_amount",
        "target_amount",
    ]
    joined = expected.join(actual, "transaction_day", "full").fillna(0, metric_columns)
    return joined.select("transaction_day", *metric_columns, verdict.alias("verdict"))


def compute_correction_impact(
    transactions: DataFrame,
    customers: DataFrame,
    corrections: DataFrame,
    batch_date: DateLike | None = None,
) -> DataFrame:
    """Return the loaded rows whose occurrence count changes once corrections are applied.

    Only payments with corrected ids can change, so their deltas are computed first. The rest of
    the batch is only scanned for identical payments, and customers are joined only to the deltas.
    """
    payment = struct(*PAYMENT_SCHEMA.names).alias("payment")
    batch = extract_transactions(transactions, batch_date).select(
        "transaction_id", payment
    )
    removed = semi_join(batch, corrections, "transaction_id").selectExpr(
        "payment", "-1 AS change"
    )
    corrected = extract_transactions(
        get_corrected_transactions(corrections), batch_date
    )
    deltas = materialize(
        removed.union(corrected.select(payment, lit(1)))
        .groupBy("payment")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )
    payment_groups = semi_join(batch.select("payment"), deltas, "payment").groupBy(
        "payment"
    )
    payment_counts = deltas.join(
        payment_groups.agg(count("*").alias("before")), "payment", "left"
    )
    payment_counts = payment_counts.selectExpr(
        "payment.*", "coalesce(before, 0) AS before", "change"
    )
    name_counts = (
        extract_customers(customers).groupBy(CUSTOMER_NAME_SCHEMA.names).count()
    )
    enriched = join_dimension(
        payment_counts, name_counts, "customer_id", like=deltas.select("payment.*")
    )
    return enriched.selectExpr(
        *CUSTOMER_NAME_SCHEMA.names,
        "transaction_date",
        "amount",
        "before * count AS rows_before",
        "(before + change) * count AS rows_after",
    )


def reconcile_daily_totals(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    batch_date: str = DEFAULT_BATCH_DATE,
) -> DataFrame:
    """Find the days on which the target in the work directory no longer matches the source."""
    target = target_table(spark, resolve_work_dir(spark, work_dir))
    sources = read_tables(spark, source_dir, PAYMENTS, ACCOUNTS)
    return reconcile_days(target.read(), *sources, batch_date)


def diff_between_runs(
    spark: SparkSession, source_dir: str, batch_date: str = DEFAULT_BATCH_DATE
) -> DataFrame:
    """Show what an overwrite would change in the target once the source has been corrected."""
    sources = read_tables(spark, source_dir, PAYMENTS_WITH_ID, ACCOUNTS, CORRECTIONS)
    return compute_correction_impact(*sources, batch_date)
