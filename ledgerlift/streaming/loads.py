"""Streaming transaction ingestion."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.functions.dates import DEFAULT_BATCH_DATE, parse_batch_date
from ledgerlift.operators.enrich import enrich
from ledgerlift.operators.extract import extract_customers, extract_transactions
from ledgerlift.operators.quality import RecordCounts, record_metrics
from ledgerlift.plans.batch_load import target_table
from ledgerlift.schemas import TRANSACTION_SCHEMA
from ledgerlift.sources.files import ACCOUNTS, PAYMENTS_WITH_ID, PAYMENTS
from ledgerlift.streaming.history import TransactionHistory
from ledgerlift.streaming.runner import TriggerConfig, StreamJob, batch_load_name

log = logging.getLogger(__name__)


def stream_enrich_load(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    batch_date: str = DEFAULT_BATCH_DATE,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Enrich incoming transactions and append each exactly once, logging counts per batch."""
    parsed_date = parse_batch_date(batch_date)
    job = StreamJob(spark, source_dir, work_dir, pace)
    target = target_table(spark, job.work_dir)
    customers = extract_customers(ACCOUNTS.read(spark, source_dir))

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        enriched_df = enrich(batch, customers, batch_date=parsed_date)
        write_metrics = target.append_once(
            enriched_df, batch_load_name(batch_id), **record_metrics()
        )
        log.info("batch %d: %s", batch_id, RecordCounts(**write_metrics))

    job.run(
        "enrich_load", extract_transactions(job.read(PAYMENTS), parsed_date), load_batch
    )
    return target.read()


def stream_deduplicate(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Drop exact duplicate transactions from the stream while keeping restated ones.

    Duplicates can arrive arbitrarily late, so no watermark could bound a state store. The output
    table serves as the deduplication state instead.
    """
    job = StreamJob(spark, source_dir, work_dir, pace)
    table = TransactionHistory(
        spark, job.uri("first_deliveries"), TRANSACTION_SCHEMA, "transaction_date"
    )
    job.run("deduplicate", job.read(PAYMENTS_WITH_ID), table.append_unseen)
    return table.read()
