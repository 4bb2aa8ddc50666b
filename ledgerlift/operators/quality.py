"""Valid and invalid record counts, and data quality checks that fail a job."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from ledgerlift.errors import CountMismatch, DuplicateKey


@dataclass(frozen=True)
class RecordCounts:
    """Counts of processed (non-null amount) and invalid (null amount) records."""

    processed_records: int
    invalid_records: int

    @property
    def total_records(self) -> int:
        return self.processed_records + self.invalid_records


def record_metrics() -> dict[str, Column]:
    """Return the aggregate expressions for `RecordCounts`, to pass to a sink's `write`."""
    return {
        "processed_records": count("amount"),
        "invalid_records": count_if(col("amount").isNull()),
    }


def count_records(df: DataFrame) -> RecordCounts:
    """Count processed and invalid records in any DataFrame with an `amount` column.

    The counts come from an aggregation, so retries cannot inflate them.
    """
    totals = df.agg(*[metric.alias(name) for name, metric in record_metrics().items()])
    return RecordCounts(**totals.first().asDict())


def require_unique(df: DataFrame, key: str, source_name: str) -> DataFrame:
    """Return `df` if `key` is unique, otherwise raise `DuplicateKey` with an example."""
    # Without a sort, `first` would scan the partitions in successive jobs of 1, 4, 16, ... tasks.
    duplicate = df.groupBy(key).count().filter(col("count") > 1).orderBy(key).first()
    if duplicate is not None:
        raise DuplicateKey(
            f"{source_name} lists {key} {duplicate[key]!r} {duplicate['count']} times"
        )
    return df


def require_count(actual: int, expected: int, description: str) -> None:
    """Raise `CountMismatch` if the actual row count differs from the expected count."""
    if actual != expected:
        raise CountMismatch(f"{description}: found {actual} rows, expected {expected}")
