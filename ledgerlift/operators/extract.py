"""Input filters for loads and reports. All predicates are pushed down to the scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from ledgerlift.functions.amounts import is_positive, is_revenue
from ledgerlift.functions.dates import DateLike, timestamp_literal, parse_batch_date


def is_in_batch(batch_date: DateLike | None) -> Column:
    """Match transactions dated at or after midnight on the batch date, with no upper bound."""
    return col("transaction_date") >= timestamp_literal(parse_batch_date(batch_date))


def extract_transactions(
    transactions: DataFrame, batch_date: DateLike | None = None
) -> DataFrame:
    """Return the transactions in the batch that have a positive amount."""
    return transactions.filter(is_in_batch(batch_date) & is_positive())


def extract_customers(customers: DataFrame) -> DataFrame:
    """Return the id and name of every active customer row, without deduplicating ids."""
    return customers.filter(col("active")).select("customer_id", "customer_name")


def get_active_customer_ids(customers: DataFrame) -> DataFrame:
    """Return the distinct non-null customer ids that have an active row."""
    return (
        customers.filter("active AND customer_id IS NOT NULL")
        .select("customer_id")
        .distinct()
    )


def filter_loaded_before(transactions: DataFrame, cutoff: DateLike | None) -> DataFrame:
    """Return transactions loaded strictly before `cutoff`, or all of them if it is None."""
    if cutoff is None:
        return transactions
    return transactions.filter(col("loaded_at") < timestamp_literal(cutoff))


def count_active_rows_per_customer(customers: DataFrame) -> DataFrame:
    """Count `active_rows` per non-null customer id, which is a transaction's join fan-out."""
    non_null_df = customers.filter(col("customer_id").isNotNull())
    return non_null_df.groupBy("customer_id").agg(
        count_if("active").alias("active_rows")
    )


def filter_with_customer_and_date(transactions: DataFrame) -> DataFrame:
    """Return transactions with a non-null customer id and transaction date."""
    return transactions.filter(
        "customer_id IS NOT NULL AND transaction_date IS NOT NULL"
    )


def filter_valid_purchases(
    transactions: DataFrame, below: float = float("inf")
) -> DataFrame:
    """Return transactions with a customer, a date and a positive amount that is safe to sum."""
    return filter_with_customer_and_date(transactions).filter(is_revenue(below=below))
