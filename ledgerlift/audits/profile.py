"""Exact column profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, grouping, inline, lit, struct, when

from ledgerlift.sources.files import ACCOUNTS, PAYMENTS


def profile_columns(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Compute row, null, distinct and most-frequent-value counts per column in a single scan."""
    value_counts = df.groupingSets([[name] for name in columns], *columns).agg(
        count("*").alias("_rows"),
        *[(grouping(name) == 0).alias(f"_counts_{name}") for name in columns],
    )
    profiles = []
    for name in columns:
        frequency = when(col(f"_counts_{name}"), col("_rows"))
        is_null = col(name).isNull()
        profiles.append(
            struct(
                lit(table_name).alias("table_name"),
                lit(name).alias("column_name"),
                F.sum(frequency).alias("row_count"),
                F.sum(when(is_null, frequency)).alias("null_count"),
                count(name).alias("distinct_count"),
                F.max(when(~is_null, frequency)).alias("top_value_count"),
            )
        )
    return (
        value_counts.agg(array(profiles).alias("all")).select(inline("all")).fillna(0)
    )


def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the transaction and customer columns that the load depends on."""
    transaction_profile, customer_profile = [
        profile_columns(table.read(spark, source_dir), table.name, table.schema.names)
        for table in (PAYMENTS, ACCOUNTS)
    ]
    return transaction_profile.unionByName(customer_profile)
