"""Per-customer tables maintained incrementally from a stream.

Customer state never expires, so it is kept in the table itself rather than duplicated in Spark's
state store. Each batch appends rows only for the customers it contains, and these are merged with
earlier rows on read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from ledgerlift.operators.categories import with_category
from ledgerlift.operators.extract import filter_valid_purchases
from ledgerlift.operators.feeds import (
    is_delete,
    last_changes,
    deduplicate_customers,
    customer_state_columns,
)
from ledgerlift.operators.skew import join_dimension, semi_join
from ledgerlift.schemas import (
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    TRANSACTION_SCHEMA,
    build_schema,
)
from ledgerlift.sources.files import (
    CUSTOMER_CHANGES,
    CUSTOMERS,
    PAYMENTS_WITH_ID,
    PAYMENTS,
)
from ledgerlift.sources.tables import ParquetTable
from ledgerlift.streaming.batch_log import BatchLog
from ledgerlift.streaming.runner import TriggerConfig, StreamJob, batch_load_name

TOTALS_SCHEMA = build_schema(
    customer_id=STRING,
    purchase_count=LONG,
    total_amount=DOUBLE,
    last_purchase=TIMESTAMP,
    last_amount=DOUBLE,
)
LIVE_ENRICHED_SCHEMA = build_schema(
    TRANSACTION_SCHEMA,
    customer_state=STRING,
    customer_name=STRING,
    customer_updated_at=TIMESTAMP,
    customer_category=STRING,
)

# A customer's snapshot row takes precedence over any change with the same timestamp.
_SNAPSHOT_CHANGE_ID = 2**63 - 1


def enrich_with_latest_changes(
    transactions: DataFrame, latest_changes: DataFrame
) -> DataFrame:
    """Enrich transactions by left-joining `latest_changes`, which must have one row per customer."""
    records = latest_changes.select(
        "customer_id",
        struct("change_type", "customer_name", "active", "changed_at").alias("record"),
    )
    return (
        with_category(join_dimension(transactions, records, "customer_id", "left"))
        .withColumns(customer_state_columns("record"))
        .withColumn("customer_updated_at", col("record.changed_at"))
        .select(LIVE_ENRICHED_SCHEMA.names)
    )


def stream_customer_totals(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update each customer's lifetime purchase totals as transactions arrive."""
    job = StreamJob(spark, source_dir, work_dir, pace)
    table = BatchLog(
        spark,
        job.uri("customer_totals"),
        TOTALS_SCHEMA,
        "customer_id",
        _aggregate_totals,
    )
    partial_totals = filter_valid_purchases(job.read(PAYMENTS)).selectExpr(
        "customer_id",
        "1L AS purchase_count",
        "amount AS total_amount",
        "transaction_date AS last_purchase",
        "amount AS last_amount",
    )
    job.run("customer_totals", partial_totals, table.append)
    return table.read()


def stream_customer_upsert(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert customers from a CDC stream that may contain out-of-order and duplicate events."""
    job = StreamJob(spark, source_dir, work_dir, pace)
    table = _latest_changes_log(job, "last_customer_changes")
    job.run("customer_upsert", job.read(CUSTOMER_CHANGES), table.append)
    current_customers = (
        table.read().filter(~is_delete()).withColumnRenamed("changed_at", "updated_at")
    )
    return current_customers.select(CUSTOMERS.schema.names)


def stream_enrich_live_customers(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Enrich each transaction on arrival with the latest customer record received so far.

    Both streams feed one query. Each batch applies its customer changes (on top of the customer
    snapshot in the first batch) and then enriches its transactions. Transactions are never
    buffered or updated later; those without a customer record get the state `unknown`.
    """
    job = StreamJob(spark, source_dir, work_dir, pace)
    customers = _latest_changes_log(job, "live_customers")
    target = ParquetTable(
        spark, job.uri("live_enriched_transactions"), LIVE_ENRICHED_SCHEMA
    )

    def enrich_batch(batch: DataFrame, batch_id: int) -> None:
        changes = batch.filter("change_id IS NOT NULL").select(
            CUSTOMER_CHANGES.schema.names
        )
        if batch_id == 0:
            changes = changes.unionByName(
                _snapshot_to_changes(CUSTOMERS.read(spark, source_dir))
            )
        customers.append(changes, batch_id)
        transactions = batch.filter("change_id IS NULL").select(
            TRANSACTION_SCHEMA.names
        )
        latest_changes = customers.read(
            narrow=lambda rows: semi_join(rows, transactions, "customer_id")
        )
        target.append_once(
            enrich_with_latest_changes(transactions, latest_changes),
            batch_load_name(batch_id),
        )

    transaction_stream = job.read(PAYMENTS_WITH_ID)
    change_stream = job.read(CUSTOMER_CHANGES)
    combined_stream = transaction_stream.unionByName(
        change_stream, allowMissingColumns=True
    )
    job.run("enrich_live_customers", combined_stream, enrich_batch)
    return target.read()


def _latest_changes_log(job: StreamJob, name: str) -> BatchLog:
    """Return a log of the latest change for each customer.

    Deletes are kept as tombstones so that older, late-arriving changes cannot undo them.
    """
    return BatchLog(
        job.spark, job.uri(name), CUSTOMER_CHANGES.schema, "customer_id", last_changes
    )


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    aggregated_df = totals.groupBy("customer_id").agg(
        F.sum("purchase_count").alias("purchase_count"),
        F.sum("total_amount").alias("total_amount"),
        F.max(struct("last_purchase", "last_amount")).alias("last"),
    )
    return aggregated_df.select("*", "last.*").drop("last")


def _snapshot_to_changes(customers: DataFrame) -> DataFrame:
    return (
        deduplicate_customers(customers)
        .withColumnRenamed("updated_at", "changed_at")
        .withColumns(
            {"change_id": lit(_SNAPSHOT_CHANGE_ID), "change_type": lit("insert")}
        )
    )
