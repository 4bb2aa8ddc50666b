"""Merge the transaction corrections feed into stored tables without a full reload."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerlift.operators.feeds import is_delete, get_latest_corrections
from ledgerlift.operators.merge import MergeCounts, merge_into
from ledgerlift.schemas import BOOLEAN, TRANSACTION_SCHEMA, build_schema
from ledgerlift.sources.files import CORRECTIONS, PAYMENTS_WITH_ID
from ledgerlift.sources.scratch import resolve_work_dir
from ledgerlift.sources.storage import join
from ledgerlift.sources.tables import KeyRangeTable, PartitionedTable

log = logging.getLogger(__name__)


def transaction_table(spark: SparkSession, work_dir: str) -> PartitionedTable:
    """Return the transactions table, range-partitioned by id so merges skip unaffected ranges."""
    schema = build_schema(TRANSACTION_SCHEMA, corrected=BOOLEAN)
    return KeyRangeTable(
        spark, join(work_dir, "transactions"), schema, "transaction_id"
    )


def merge_corrections(table: PartitionedTable, corrections: DataFrame) -> MergeCounts:
    """Apply each transaction's latest correction as an upsert or delete. Idempotent."""
    changes = get_latest_corrections(corrections).withColumn("corrected", lit(True))
    counts = merge_into(table, changes, "transaction_id", delete=is_delete())
    log.info("merged corrections: %s", counts)
    return counts


def merge_transaction_corrections(
    spark: SparkSession, source_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the corrections into the stored transactions and return the merged table.

    The first run in a work directory initialises the table from the source transactions.
    """
    table = transaction_table(spark, resolve_work_dir(spark, work_dir))
    table.fill_if_new(
        lambda: PAYMENTS_WITH_ID.read(spark, source_dir).withColumn(
            "corrected", lit(False)
        )
    )
    merge_corrections(table, CORRECTIONS.read(spark, source_dir))
    return table.read()
