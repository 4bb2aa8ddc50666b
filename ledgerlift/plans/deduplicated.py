"""Batch load that deduplicates transactions."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.functions.dates import DEFAULT_BATCH_DATE, DateLike
from ledgerlift.operators.enrich import enrich
from ledgerlift.operators.extract import extract_customers, extract_transactions
from ledgerlift.operators.feeds import deduplicate_customers, deduplicate_transactions
from ledgerlift.operators.quality import require_unique
from ledgerlift.schemas import ENRICHED_WITH_ID_SCHEMA
from ledgerlift.sources.files import CUSTOMERS, TRANSACTIONS, read_tables
from ledgerlift.sources.scratch import resolve_work_dir
from ledgerlift.sources.sinks import OVERWRITE
from ledgerlift.sources.storage import join
from ledgerlift.sources.tables import ParquetTable


def enrich_deduplicated(
    transactions: DataFrame, customers: DataFrame, batch_date: DateLike | None = None
) -> DataFrame:
    """Enrich the latest version of each transaction with the latest record for its customer.

    Deduplication runs before filtering, so a superseded row is not loaded when its latest version
    is filtered out for a zero amount, a changed date or an inactive status.
    """
    return enrich(
        extract_transactions(deduplicate_transactions(transactions), batch_date),
        extract_customers(deduplicate_customers(customers)),
        batch_date=batch_date,
        keep=["transaction_id"],
        like=extract_transactions(transactions, batch_date),
    )


def deduplicated_load(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    batch_date: str = DEFAULT_BATCH_DATE,
) -> DataFrame:
    """Overwrite the target with the deduplicated batch and verify `transaction_id` is unique."""
    uri = join(resolve_work_dir(spark, work_dir), "unique_transactions")
    target = ParquetTable(spark, uri, ENRICHED_WITH_ID_SCHEMA)
    transactions, customers = read_tables(spark, source_dir, TRANSACTIONS, CUSTOMERS)
    target.write(enrich_deduplicated(transactions, customers, batch_date), OVERWRITE)
    return require_unique(target.read(), "transaction_id", "the target")
