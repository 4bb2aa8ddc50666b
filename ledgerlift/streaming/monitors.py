"""Streaming counts and revenue, stored as partial aggregates per micro-batch.

Each batch is pre-aggregated to one row per customer and period before the dimension join, which
avoids skew from hot keys. State never expires, so rows and files may arrive in any order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, window
from pyspark.sql.types import StructType

from ledgerlift.functions.dates import (
    to_event_time,
    from_event_time,
    truncate_to_hour,
    hours_interval,
)
from ledgerlift.operators.categories import totals_with_category
from ledgerlift.operators.extract import get_active_customer_ids, filter_valid_purchases
from ledgerlift.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from ledgerlift.sources.files import ACCOUNTS, CATEGORIES, TRANSACTIONS
from ledgerlift.sources.tables import ParquetTable
from ledgerlift.streaming.batch_log import BatchLog
from ledgerlift.streaming.runner import TriggerConfig, StreamJob, batch_load_name

HOURLY_COUNTS_SCHEMA = build_schema(
    load_hour=TIMESTAMP,
    received_records=LONG,
    processed_records=LONG,
    invalid_records=LONG,
    unmatched_records=LONG,
)
WINDOW_TOTALS_SCHEMA = build_schema(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    customer_category=STRING,
    purchase_count=LONG,
    total_amount=DOUBLE,
)
MAX_LATENESS_HOURS = 168


def hourly_quality(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Count received, processed, invalid and unmatched (no active customer) rows per load hour."""
    return (
        transactions.groupBy(
            "customer_id", truncate_to_hour("loaded_at").alias("load_hour")
        )
        .agg(count("*").alias("received"), count("amount").alias("valid"))
        .join(
            get_active_customer_ids(customers).withColumn("known", lit(True)),
            "customer_id",
            "left",
        )
        .groupBy("load_hour")
        .agg(
            expr("sum(received) AS received_records"),
            expr("sum(IF(known, valid, 0)) AS processed_records"),
            expr("sum(IF(known, received - valid, 0)) AS invalid_records"),
            expr("sum(IF(known, 0, received)) AS unmatched_records"),
        )
    )


def is_on_time() -> Column:
    """Check that a row was loaded between zero and `MAX_LATENESS_HOURS` after its event time."""
    event_time = col("transaction_date")
    return col("loaded_at").between(
        event_time, event_time + hours_interval(MAX_LATENESS_HOURS)
    )


def sliding_revenue(transactions: DataFrame, categories: DataFrame) -> DataFrame:
    """Aggregate on-time purchases per category over 24-hour windows that slide every six hours."""
    six_hour_window = window(to_event_time("transaction_date"), "6 hours")
    customer_totals = (
        filter_valid_purchases(transactions)
        .filter(is_on_time())
        .groupBy("customer_id", six_hour_window["start"].alias("happened"))
        .agg(count("*").alias("purchases"), F.sum("amount").alias("amount"))
    )
    return (
        totals_with_category(customer_totals, categories)
        .groupBy(window("happened", "24 hours", "6 hours"), "customer_category")
        .agg(
            F.sum("purchases").alias("purchase_count"),
            F.sum("amount").alias("total_amount"),
        )
        .withColumn("window_start", from_event_time(col("window.start")))
        .withColumn("window_end", from_event_time(col("window.end")))
        .select(WINDOW_TOTALS_SCHEMA.names)
    )


def stream_quality_counters(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain hourly counts of processed, invalid and unmatched transactions."""
    job = StreamJob(spark, source_dir, work_dir, pace)
    counts = _totals_log(job, "hourly_quality", HOURLY_COUNTS_SCHEMA, ["load_hour"])
    customers = ACCOUNTS.read(spark, source_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts.append(hourly_quality(batch_df, customers), batch_id)

    stream_df = job.read(TRANSACTIONS.only("customer_id", "amount", "loaded_at"))
    job.run("quality_counters", stream_df, process_batch)
    return counts.read()


def stream_category_windows(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track revenue per category in sliding windows; quarantine late or future-dated purchases."""
    job = StreamJob(spark, source_dir, work_dir, pace)
    totals = _totals_log(
        job, "window_totals", WINDOW_TOTALS_SCHEMA, WINDOW_TOTALS_SCHEMA.names[:3]
    )
    quarantine = ParquetTable(spark, job.uri("untimely_purchases"), TRANSACTIONS.schema)
    categories = CATEGORIES.read(spark, source_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.append_once(
            batch_df.filter(~is_on_time()), batch_load_name(batch_id)
        )
        totals.append(sliding_revenue(batch_df, categories), batch_id)

    job.run(
        "category_windows",
        filter_valid_purchases(job.read(TRANSACTIONS)),
        process_batch,
    )
    return totals.read()


def _totals_log(
    job: StreamJob, name: str, schema: StructType, keys: list[str]
) -> BatchLog:
    sums = [
        F.sum(column).alias(column) for column in schema.names if column not in keys
    ]
    uri = job.uri(name)
    return BatchLog(
        job.spark, uri, schema, keys[0], lambda df: df.groupBy(keys).agg(*sums)
    )
