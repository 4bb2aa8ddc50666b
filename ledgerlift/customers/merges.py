"""Resolve merged customer accounts to their surviving ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from ledgerlift.functions.dates import DEFAULT_BATCH_DATE
from ledgerlift.operators.chains import resolve_chains
from ledgerlift.operators.extract import extract_customers, extract_transactions
from ledgerlift.operators.ranking import get_max_row_per_key
from ledgerlift.operators.skew import join_dimension
from ledgerlift.schemas import (
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    TRANSACTION_SCHEMA,
    build_schema,
)
from ledgerlift.sources.files import ACCOUNTS, CUSTOMER_MERGES, PAYMENTS_WITH_ID
from ledgerlift.sources.scratch import resolve_work_dir
from ledgerlift.sources.sinks import OVERWRITE
from ledgerlift.sources.storage import join
from ledgerlift.sources.tables import ParquetTable

REASSIGNED_TRANSACTION_SCHEMA = build_schema(
    transaction_id=LONG,
    source_customer_id=STRING,
    customer_id=STRING,
    customer_name=STRING,
    transaction_date=TIMESTAMP,
    amount=DOUBLE,
)


def resolve_surviving_ids(merges: DataFrame) -> DataFrame:
    """Map each retired id to the last id in its merge chain, or null if the chain has a cycle.

    An id that was merged more than once follows its latest merge.
    """
    valid_merges = merges.filter("old_customer_id != new_customer_id")
    latest_merges = get_max_row_per_key(
        valid_merges, ["old_customer_id"], ["merged_at", "merge_id"]
    )
    edges = latest_merges.selectExpr(
        "old_customer_id AS origin", "new_customer_id AS target"
    )
    return resolve_chains(edges).selectExpr(
        "origin AS customer_id",
        "target AS surviving_id",
        "INT(hops) AS hops",
        "target IS NULL AS in_loop",
    )


def with_surviving_ids(transactions: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace retired ids with surviving ids, keeping the original in `source_customer_id`.

    Ids whose merge chain has a cycle are left unchanged.
    """
    id_mapping = resolve_surviving_ids(merges).select("customer_id", "surviving_id")
    return (
        join_dimension(transactions, id_mapping, "customer_id", "left")
        .withColumnRenamed("customer_id", "source_customer_id")
        .withColumn("customer_id", coalesce("surviving_id", "source_customer_id"))
        .drop("surviving_id")
    )


def resolve_merged_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve every retired customer id to its surviving id and flag cycles."""
    return resolve_surviving_ids(CUSTOMER_MERGES.read(spark, source_dir))


def merged_customer_load(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    batch_date: str = DEFAULT_BATCH_DATE,
) -> DataFrame:
    """Load the batch under surviving ids, recovering transactions that the join would drop."""
    batch = extract_transactions(PAYMENTS_WITH_ID.read(spark, source_dir), batch_date)
    merges = CUSTOMER_MERGES.read(spark, source_dir)
    reassigned = with_surviving_ids(batch.select(TRANSACTION_SCHEMA.names), merges)
    customers = extract_customers(ACCOUNTS.read(spark, source_dir))
    uri = join(resolve_work_dir(spark, work_dir), "reassigned_transactions")
    target = ParquetTable(spark, uri, REASSIGNED_TRANSACTION_SCHEMA)
    target.write(join_dimension(reassigned, customers, "customer_id"), OVERWRITE)
    return target.read()
