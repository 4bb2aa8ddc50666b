"""Batch load that quarantines rejected rows with a rejection reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, when

from ledgerlift.functions.amounts import is_positive
from ledgerlift.functions.dates import DEFAULT_BATCH_DATE, DateLike
from ledgerlift.operators.categories import with_category
from ledgerlift.operators.enrich import with_audit_columns
from ledgerlift.operators.extract import (
    count_active_rows_per_customer,
    extract_customers,
    is_in_batch,
)
from ledgerlift.operators.quality import require_count
from ledgerlift.operators.skew import join_dimension
from ledgerlift.plans.batch_load import target_table
from ledgerlift.schemas import STRING, TRANSACTION_SCHEMA, build_schema
from ledgerlift.sources.files import ACCOUNTS, PAYMENTS_WITH_ID
from ledgerlift.sources.scratch import ScratchCopy, materialize, resolve_work_dir
from ledgerlift.sources.sinks import OVERWRITE, Sink
from ledgerlift.sources.storage import join
from ledgerlift.sources.tables import ParquetTable

QUARANTINE_SCHEMA = build_schema(TRANSACTION_SCHEMA, reason=STRING)


def with_rejection_reason(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Set `reason` to each row's first failed check and join valid rows to active customers.

    A rejected row appears once. An accepted row has a null reason and appears `active_rows` times.
    """
    transaction_error = (
        when(col("transaction_date").isNull(), "missing_date")
        .when(col("amount").isNull(), "missing_amount")
        .when(~is_positive(), "non_positive_amount")
        .when(col("customer_id").isNull(), "missing_customer_id")
    )
    customer_error = when(col("active_rows").isNull(), "unknown_customer").when(
        col("active_rows") == 0, "inactive_customer"
    )
    lookup_df = count_active_rows_per_customer(customers).join(
        extract_customers(customers), "customer_id", "left"
    )
    lookup_df = materialize(lookup_df.withColumnRenamed("customer_id", "sought_id"))
    keyed_df = transactions.withColumn(
        "sought_id", when(transaction_error.isNull(), col("customer_id"))
    )
    joined_df = join_dimension(keyed_df, lookup_df, "sought_id", "left").drop(
        "sought_id"
    )
    return joined_df.withColumn("reason", coalesce(transaction_error, customer_error))


def load_with_quarantine(
    transactions: DataFrame,
    customers: DataFrame,
    target: Sink,
    quarantine: Sink,
    batch_date: DateLike | None = None,
) -> None:
    """Validate the batch once, overwrite the target and quarantine, and reconcile row counts."""
    batch_df = transactions.filter(
        is_in_batch(batch_date) | col("transaction_date").isNull()
    )
    is_accepted = col("reason").isNull()
    validated_df = with_rejection_reason(
        batch_df.select(TRANSACTION_SCHEMA.names), customers
    )
    with ScratchCopy(validated_df, pairs=count_if(is_accepted)) as staged:
        accepted_df = staged.rows.filter(is_accepted)
        quarantine.write(staged.rows.filter(~is_accepted), OVERWRITE)
        target.write(with_audit_columns(with_category(accepted_df)), OVERWRITE)
        pre_join_count_df = (
            accepted_df.groupBy("active_rows")
            .count()
            .selectExpr("sum(count DIV active_rows)")
        )
        accepted_count = pre_join_count_df.first()[0] or 0
    require_count(
        accepted_count + quarantine.count(), batch_df.count(), "accepted and rejected"
    )
    require_count(target.count(), staged.metrics["pairs"], "the target")


def quarantine_load(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    batch_date: str = DEFAULT_BATCH_DATE,
) -> DataFrame:
    """Run the load and return the quarantined transactions with their rejection reasons."""
    work_dir = resolve_work_dir(spark, work_dir)
    quarantine = ParquetTable(
        spark, join(work_dir, "quarantined_transactions"), QUARANTINE_SCHEMA
    )
    load_with_quarantine(
        PAYMENTS_WITH_ID.read(spark, source_dir),
        ACCOUNTS.read(spark, source_dir),
        target_table(spark, work_dir),
        quarantine,
        batch_date,
    )
    return quarantine.read()
