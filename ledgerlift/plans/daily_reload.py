"""Reload a target's recent daily partitions, leaving older partitions unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerlift.functions.dates import (
    DEFAULT_BATCH_DATE,
    DateLike,
    truncate_to_day,
    is_on_days,
    parse_batch_date,
)
from ledgerlift.operators.enrich import extract_and_enrich
from ledgerlift.operators.extract import extract_transactions
from ledgerlift.operators.skew import repartition_for_write
from ledgerlift.schemas import DATE, ENRICHED_WITH_ID_SCHEMA, INT, build_schema
from ledgerlift.sources.files import ACCOUNTS, PAYMENTS_WITH_ID, read_tables
from ledgerlift.sources.partitions import Partitioning
from ledgerlift.sources.scratch import resolve_work_dir
from ledgerlift.sources.storage import join
from ledgerlift.sources.tables import PartitionedTable


def daily_table(spark: SparkSession, work_dir: str) -> PartitionedTable:
    """Return the target table, partitioned by transaction day."""
    return PartitionedTable(
        spark,
        join(work_dir, "daily_transactions"),
        build_schema(ENRICHED_WITH_ID_SCHEMA, transaction_day=DATE, run_number=INT),
        Partitioning("transaction_day", col("transaction_day")),
    )


def list_days_since(target: PartitionedTable, batch_date: DateLike) -> list[str]:
    """List the existing daily partitions on or after `batch_date`."""
    first_day = parse_batch_date(batch_date).isoformat()
    return [day for day in target.partitions() if day >= first_day]


def build_daily_rows(
    transactions: DataFrame, customers: DataFrame, batch_date: DateLike, run_number: int
) -> DataFrame:
    """Enrich transactions and add the daily target's partition column and run number."""
    enriched_df = extract_and_enrich(
        transactions, customers, batch_date, keep=["transaction_id"]
    )
    return enriched_df.withColumns(
        {
            "transaction_day": truncate_to_day("transaction_date"),
            "run_number": lit(run_number),
        }
    )


def reload_days(
    target: PartitionedTable,
    transactions: DataFrame,
    customers: DataFrame,
    batch_date: DateLike,
    run_number: int,
    only: list[str] | None = None,
) -> None:
    """Overwrite all partitions on or after `batch_date`, or just those listed in `only`.

    A partition is replaced even if the source no longer has rows for it.
    """
    if only is not None:
        transactions = transactions.filter(is_on_days("transaction_date", only))
    daily_df = build_daily_rows(transactions, customers, batch_date, run_number)
    day = truncate_to_day("transaction_date").alias("transaction_day")
    source_days = extract_transactions(transactions, batch_date).select(day)
    partitions = list_days_since(target, batch_date) if only is None else only
    target.replace_partitions(
        repartition_for_write(daily_df, "transaction_day", like=source_days), partitions
    )


def next_run_number(target: PartitionedTable) -> int:
    """Return the highest run number in the daily target plus one, or 1 if it is empty."""
    return (target.read().agg(F.max("run_number")).first()[0] or 0) + 1


def daily_partition_reload(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    batch_date: str = DEFAULT_BATCH_DATE,
    run_number: int = 0,
) -> DataFrame:
    """Overwrite the daily partitions on or after `batch_date`, leaving earlier ones unchanged.

    Rows are tagged with `run_number`; pass 0 to use the next available number.
    """
    target = daily_table(spark, resolve_work_dir(spark, work_dir))
    sources = read_tables(spark, source_dir, PAYMENTS_WITH_ID, ACCOUNTS)
    reload_days(target, *sources, batch_date, run_number or next_run_number(target))
    return target.read()
