"""Transaction enrichment used by every load: customer name, category and audit columns."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgerlift.functions.dates import DateLike, timestamp_literal, utc_now
from ledgerlift.operators.categories import (
    BUILT_IN_CATEGORIES,
    CategoryMap,
    with_category,
)
from ledgerlift.operators.extract import (
    extract_customers,
    extract_transactions,
    is_in_batch,
)
from ledgerlift.operators.quality import require_unique
from ledgerlift.operators.skew import join_dimension
from ledgerlift.schemas import (
    CUSTOMER_NAME_SCHEMA,
    PAYMENT_SCHEMA,
    PROCESSED,
    require_columns,
)

PROCESSED_STATUS = "PROCESSED"


def enrich(
    transactions: DataFrame,
    customers: DataFrame,
    categories: CategoryMap = BUILT_IN_CATEGORIES,
    *,
    batch_date: DateLike | None = None,
    run_time: datetime | None = None,
    keep: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Join transactions dated on or after `batch_date` to all matching rows of `customers`.

    Ids may be of any type. Amounts are not filtered: rows with a null amount are retained, and
    `count_records` reports them as invalid. The result has the transaction columns listed in
    `keep`, followed by those of `schemas.PROCESSED`. `run_time` defaults to the current UTC
    time and is captured once, so every action on the result sees the same timestamp. For `like`,
    see `salted_join`.
    """
    require_columns(transactions, [*keep, *PAYMENT_SCHEMA.names], "transactions")
    require_columns(customers, CUSTOMER_NAME_SCHEMA.names, "customers")
    if isinstance(categories, DataFrame):
        require_unique(categories, "customer_id", "the category map")

    batch_df = transactions.filter(is_in_batch(batch_date)).select(
        *keep, *PAYMENT_SCHEMA.names
    )
    like = batch_df if like is None else like
    joined_df = join_dimension(
        batch_df, customers.select(CUSTOMER_NAME_SCHEMA.names), "customer_id", like=like
    )
    categorised_df = with_category(joined_df, categories, like=like)
    return with_audit_columns(categorised_df, run_time).select(*keep, *PROCESSED.names)


def with_audit_columns(df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Add the `processing_timestamp` (current UTC time by default) and `status` audit columns."""
    return df.withColumns(
        {
            "processing_timestamp": timestamp_literal(run_time or utc_now()),
            "status": lit(PROCESSED_STATUS),
        }
    )


def extract_and_enrich(
    transactions: DataFrame,
    customers: DataFrame,
    batch_date: DateLike | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build a load's output rows from the raw transactions and customers."""
    return enrich(
        extract_transactions(transactions, batch_date),
        extract_customers(customers),
        batch_date=batch_date,
        keep=keep,
    )
