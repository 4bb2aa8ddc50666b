"""Customer category lookups."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from ledgerlift.operators.skew import join_dimension

# Default category mapping for a load, and the fallback category for unmapped customers.
BUILT_IN_CATEGORIES = {"C001": "Gold", "C002": "Silver", "C003": "Bronze"}
UNKNOWN_CATEGORY = "Unknown"

CategoryMap = Mapping | DataFrame


def with_category(
    df: DataFrame,
    categories: CategoryMap = BUILT_IN_CATEGORIES,
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add `customer_category` as the last column, looked up by exact `customer_id` match.

    `categories` is a mapping or a lookup table of any size with one row per `customer_id`. Its ids
    are cast to the id type of `df`, and ids that fail the cast never match. Rows with null or
    unmapped ids get `Unknown`. For `like`, see `salted_join`.
    """
    df = df.drop("customer_category")
    id_type = df.select("customer_id").schema[0].dataType
    if isinstance(categories, Mapping):
        ids_by_category = defaultdict(list)
        for customer_id, category in categories.items():
            ids_by_category[category].append(
                lit(customer_id).cast("string").try_cast(id_type)
            )
        cases = [
            when(col("customer_id").isin(ids), name)
            for name, ids in ids_by_category.items()
        ]
        return df.withColumn(
            "customer_category", coalesce(*cases, lit(UNKNOWN_CATEGORY))
        )
    lookup_df = categories.select(
        col("customer_id").try_cast(id_type), "customer_category"
    )
    joined_df = join_dimension(df, lookup_df, "customer_id", "left", like=like)
    return _fill_unknown_category(joined_df.select(*df.columns, "customer_category"))


def totals_with_category(totals: DataFrame, categories: DataFrame) -> DataFrame:
    """Add `customer_category` to per-customer aggregates, which need no skew handling."""
    lookup_df = categories.select("customer_id", "customer_category")
    return _fill_unknown_category(totals.join(lookup_df, "customer_id", "left"))


def _fill_unknown_category(df: DataFrame) -> DataFrame:
    return df.fillna(UNKNOWN_CATEGORY, "customer_category")
