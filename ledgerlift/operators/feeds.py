"""Deduplication and change data capture for sources that deliver multiple versions of a record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from ledgerlift.operators.hot_keys import find_hot_keys
from ledgerlift.operators.ranking import get_max_row_per_key
from ledgerlift.operators.skew import anti_join
from ledgerlift.schemas import TRANSACTION_SCHEMA

CHANGE_ORDER = ["changed_at", "change_id"]


def is_delete(col_name: str = "change_type") -> Column:
    """Match the exact change type `delete`. Any other type is a full-row upsert."""
    return col(col_name) == "delete"


def customer_state_columns(change_col: str) -> dict[str, Column]:
    """Derive `customer_state` and `customer_name` from a nullable change struct column."""
    is_deleted = is_delete(f"{change_col}.change_type")
    state = (
        when(col(change_col).isNull(), "unknown")
        .when(is_deleted, "deleted")
        .when(col(f"{change_col}.active"), "active")
        .otherwise("inactive")
    )
    name = when(~is_deleted, col(f"{change_col}.customer_name"))
    return {"customer_state": state, "customer_name": name}


def deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Keep the most recently loaded row per transaction, breaking ties by column values.

    Duplicate ids are rare, so map-side aggregation would add a second sort without reducing the
    shuffle. It is therefore used only for hot keys.
    """
    key = "transaction_id"
    order_by = ["loaded_at", "amount", "transaction_date", "customer_id"]
    [hot_keys] = find_hot_keys([transactions], f"xxhash64({key})")
    non_hot_df = transactions.filter(hot_keys.ways() == 1).repartition(key)
    hot_df = transactions.filter(hot_keys.ways() > 1)
    return get_max_row_per_key(non_hot_df, [key], order_by).union(
        get_max_row_per_key(hot_df, [key], order_by)
    )


def deduplicate_customers(customers: DataFrame) -> DataFrame:
    """Keep the latest row per non-null customer id, preferring active rows on ties."""
    non_null_df = customers.filter(col("customer_id").isNotNull())
    return get_max_row_per_key(
        non_null_df, ["customer_id"], ["updated_at", "active", "customer_name"]
    )


def last_changes(changes: DataFrame) -> DataFrame:
    """Return each customer's latest change by event time rather than arrival time."""
    non_null_df = changes.filter(col("customer_id").isNotNull())
    return get_max_row_per_key(non_null_df, ["customer_id"], CHANGE_ORDER)


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return each transaction's latest correction by event time rather than arrival time."""
    return get_max_row_per_key(
        corrections, ["transaction_id"], ["corrected_at", "correction_id"]
    )


def apply_corrections(transactions: DataFrame, corrections: DataFrame) -> DataFrame:
    """Replace or delete all rows of each corrected transaction using its latest correction."""
    unchanged_df = anti_join(
        transactions.select(TRANSACTION_SCHEMA.names), corrections, "transaction_id"
    )
    return unchanged_df.unionByName(get_corrected_transactions(corrections))


def get_corrected_transactions(corrections: DataFrame) -> DataFrame:
    """Return the final row for each corrected transaction, excluding deleted transactions."""
    return (
        get_latest_corrections(corrections)
        .filter(~is_delete())
        .select(TRANSACTION_SCHEMA.names)
    )
