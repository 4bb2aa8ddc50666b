"""Detect and reload daily target partitions that have drifted from the source."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, xxhash64

from ledgerlift.functions.dates import DEFAULT_BATCH_DATE, DateLike
from ledgerlift.operators.extract import is_in_batch
from ledgerlift.plans.daily_reload import (
    build_daily_rows,
    daily_table,
    next_run_number,
    reload_days,
)
from ledgerlift.schemas import ENRICHED_WITH_ID_SCHEMA
from ledgerlift.sources.files import ACCOUNTS, PAYMENTS_WITH_ID, read_tables
from ledgerlift.sources.partitions import collect_partition_labels
from ledgerlift.sources.scratch import resolve_work_dir
from ledgerlift.sources.tables import PartitionedTable

log = logging.getLogger(__name__)


def find_stale_days(stored: DataFrame, expected: DataFrame) -> list[str]:
    """Return the days whose row counts or values differ. One entry per day is safe to collect.

    Each side is aggregated to a row count and a sum of row hashes per day. This avoids shuffling
    individual rows and detects a changed name or amount even when the counts match.
    """
    checksums = _compute_daily_checksums(stored, "stored").join(
        _compute_daily_checksums(expected, "expected"), "transaction_day", "full"
    )
    mismatches = checksums.filter("stored IS DISTINCT FROM expected")
    return sorted(
        mismatches.agg(collect_partition_labels(col("transaction_day"))).first()[0]
    )


def repair_days(
    target: PartitionedTable,
    transactions: DataFrame,
    customers: DataFrame,
    batch_date: DateLike,
    run_number: int = 0,
) -> list[str]:
    """Reload and return stale days from `batch_date` on. `run_number` defaults to the next run."""
    run_number = run_number or next_run_number(target)
    expected = build_daily_rows(transactions, customers, batch_date, run_number)
    stale_days = find_stale_days(
        target.read().filter(is_in_batch(batch_date)), expected
    )
    if stale_days:
        reload_days(
            target, transactions, customers, batch_date, run_number, only=stale_days
        )
    log.info("reloaded %d stale days", len(stale_days))
    return stale_days


def repair_stale_days(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    batch_date: str = DEFAULT_BATCH_DATE,
    run_number: int = 0,
) -> DataFrame:
    """Reload only the daily target partitions that are missing or no longer match the source."""
    target = daily_table(spark, resolve_work_dir(spark, work_dir))
    sources = read_tables(spark, source_dir, PAYMENTS_WITH_ID, ACCOUNTS)
    repair_days(target, *sources, batch_date, run_number)
    return target.read()


def _compute_daily_checksums(df: DataFrame, output_col: str) -> DataFrame:
    # Sum as decimals: a 64-bit sum would overflow, and XOR would cancel out duplicate pairs.
    hash_sum = F.sum(xxhash64(*ENRICHED_WITH_ID_SCHEMA.names).cast("decimal(28, 0)"))
    return df.groupBy("transaction_day").agg(
        struct(count("*"), hash_sum).alias(output_col)
    )
