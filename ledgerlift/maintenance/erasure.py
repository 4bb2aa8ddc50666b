"""Erase deleted customers from loaded data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerlift.errors import IncompleteErasure
from ledgerlift.functions.dates import DEFAULT_BATCH_DATE
from ledgerlift.operators.enrich import extract_and_enrich
from ledgerlift.operators.feeds import is_delete, last_changes
from ledgerlift.operators.merge import merge_into
from ledgerlift.schemas import ENRICHED_WITH_ID_SCHEMA
from ledgerlift.sources.files import (
    ACCOUNTS,
    CUSTOMER_CHANGES,
    PAYMENTS_WITH_ID,
    read_tables,
)
from ledgerlift.sources.scratch import resolve_work_dir
from ledgerlift.sources.storage import join
from ledgerlift.sources.tables import KeyRangeTable, PartitionedTable

log = logging.getLogger(__name__)


def erase_customers(table: PartitionedTable, changes: DataFrame) -> int:
    """Hard-delete rows of customers whose latest change is a delete and return the row count.

    Affected files are rewritten, and no older versions are retained. Raises `IncompleteErasure`
    listing any hidden directories left by interrupted writes. These may still contain the deleted
    rows, so erasure is complete only after their owner removes them.
    """
    deleted_ids = last_changes(changes).filter(is_delete()).select("customer_id")
    deleted_count = merge_into(
        table, deleted_ids, "customer_id", delete=lit(True)
    ).deleted_rows
    log.info("erased %d rows of deleted customers", deleted_count)
    if orphaned_dirs := table.leftovers():
        raise IncompleteErasure(
            f"remove these folders of stopped writes: {', '.join(orphaned_dirs)}"
        )
    return deleted_count


def erase_deleted_customers(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    batch_date: str = DEFAULT_BATCH_DATE,
) -> DataFrame:
    """Erase deleted customers from the customer-partitioned target and return the remaining rows.

    The first run in a work directory loads the target with data from `batch_date` onwards.
    """
    uri = join(resolve_work_dir(spark, work_dir), "customer_transactions")
    target = KeyRangeTable(spark, uri, ENRICHED_WITH_ID_SCHEMA, "customer_id")
    sources = read_tables(spark, source_dir, PAYMENTS_WITH_ID, ACCOUNTS)
    target.fill_if_new(
        lambda: extract_and_enrich(*sources, batch_date, keep=["transaction_id"])
    )
    erase_customers(target, CUSTOMER_CHANGES.read(spark, source_dir))
    return target.read()
