"""Customer history (SCD Type 2) and point-in-time enrichment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from ledgerlift.operators.feeds import CHANGE_ORDER, is_delete, customer_state_columns
from ledgerlift.operators.ordered import OrderedSlices, WindowFrame, Running, asof_join
from ledgerlift.operators.ranking import get_max_row_per_key
from ledgerlift.schemas import (
    BOOLEAN,
    STRING,
    TIMESTAMP,
    TRANSACTION_SCHEMA,
    build_schema,
)
from ledgerlift.sources.files import CUSTOMER_CHANGES, PAYMENTS_WITH_ID, read_tables
from ledgerlift.sources.scratch import resolve_work_dir
from ledgerlift.sources.sinks import OVERWRITE
from ledgerlift.sources.storage import join
from ledgerlift.sources.tables import ParquetTable

CUSTOMER_VERSION_SCHEMA = build_schema(
    customer_id=STRING,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    customer_name=STRING,
    active=BOOLEAN,
    is_current=BOOLEAN,
)


def build_scd2_history(changes: DataFrame) -> DataFrame:
    """Return one row per period in which a customer existed with the same name and active flag.

    `valid_to` is exclusive and null for the current version.
    """
    valid_changes = changes.filter(col("customer_id").isNotNull())
    slices = OrderedSlices(valid_changes, ["customer_id"], ["changed_at"])
    states = get_max_row_per_key(
        valid_changes, ["customer_id", "changed_at"], ["change_id"]
    ).select(
        "customer_id",
        "changed_at",
        when(~is_delete(), struct("customer_name", "active")).alias("record"),
    )
    with_previous = slices.running(
        states, previous=Running.max(struct("changed_at", "record"), WindowFrame.BEFORE)
    )
    transitions = with_previous.filter("record IS DISTINCT FROM previous.record").drop(
        "previous"
    )
    periods = slices.running(
        transitions, valid_to=Running.min(col("changed_at"), WindowFrame.AFTER)
    )
    return periods.filter("record IS NOT NULL").selectExpr(
        "customer_id",
        "changed_at AS valid_from",
        "valid_to",
        "record.*",
        "valid_to IS NULL AS is_current",
    )


def enrich_as_of(transactions: DataFrame, changes: DataFrame) -> DataFrame:
    """Add `customer_state` and `customer_name` as of each transaction's date."""
    facts = transactions.select(TRANSACTION_SCHEMA.names)
    joined = asof_join(facts, changes, "customer_id", "transaction_date", CHANGE_ORDER)
    return joined.withColumns(customer_state_columns("version")).drop("version")


def customer_history(
    spark: SparkSession, source_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build and store the versioned customer dimension from the change feed."""
    uri = join(resolve_work_dir(spark, work_dir), "customer_history")
    table = ParquetTable(spark, uri, CUSTOMER_VERSION_SCHEMA)
    table.write(build_scd2_history(CUSTOMER_CHANGES.read(spark, source_dir)), OVERWRITE)
    return table.read()


def point_in_time_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich transactions with the point-in-time customer name and state, for backfills."""
    return enrich_as_of(
        *read_tables(spark, source_dir, PAYMENTS_WITH_ID, CUSTOMER_CHANGES)
    )
