"""Enrich sources with custom column names, join key types and active-customer filters."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlift.functions.dates import DateLike
from ledgerlift.operators.categories import CategoryMap
from ledgerlift.operators.enrich import enrich
from ledgerlift.schemas import PAYMENT_SCHEMA, require_columns
from ledgerlift.sources.storage import join


@dataclass(frozen=True)
class SourceMapping:
    """Maps a source's schema to the inputs that `enrich` expects.

    Both column mappings go from canonical names to source names. Transaction columns beyond the
    required three are passed through. `active_when` is a SQL predicate selecting active customers.
    """

    transaction_columns: Mapping[str, str]
    customer_columns: Mapping[str, str]
    active_when: str
    categories: CategoryMap


ORDERS_MAPPING = SourceMapping(
    transaction_columns={
        "transaction_id": "o_orderkey",
        "customer_id": "o_custkey",
        "transaction_date": "o_orderdate",
        "amount": "o_totalprice",
    },
    customer_columns={"customer_id": "c_custkey", "customer_name": "c_name"},
    active_when="c_acctbal > 0 OR isnan(c_acctbal)",
    categories={1: "Gold", 2: "Silver", 3: "Bronze"},
)


def enrich_mapped(
    transactions: DataFrame,
    customers: DataFrame,
    mapping: SourceMapping,
    batch_date: DateLike | None = None,
) -> DataFrame:
    """Apply `mapping` to the raw source tables and run `enrich` on the result."""
    return enrich(
        _apply_column_mapping(
            transactions, mapping.transaction_columns, "transactions"
        ),
        _apply_column_mapping(
            customers.filter(mapping.active_when), mapping.customer_columns, "customers"
        ),
        mapping.categories,
        batch_date=batch_date,
        keep=[
            name
            for name in mapping.transaction_columns
            if name not in PAYMENT_SCHEMA.names
        ],
    )


def enrich_integer_keyed_orders(
    spark: SparkSession, source_dir: str, batch_date: str = "1998-01-01"
) -> DataFrame:
    """Enrich an order system's `orders` table with its `customer` table."""
    orders = spark.read.parquet(join(source_dir, "orders.parquet"))
    customers = spark.read.parquet(join(source_dir, "customer.parquet"))
    return enrich_mapped(orders, customers, ORDERS_MAPPING, batch_date)


def _apply_column_mapping(
    df: DataFrame, column_map: Mapping[str, str], table_name: str
) -> DataFrame:
    require_columns(df, list(column_map.values()), table_name)
    return df.select(
        [col(source).alias(target) for target, source in column_map.items()]
    )
