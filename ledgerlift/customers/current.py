"""Maintain one current row per customer (SCD Type 1)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from ledgerlift.operators.feeds import is_delete, last_changes, deduplicate_customers
from ledgerlift.schemas import STRING, build_schema
from ledgerlift.sources.files import CUSTOMER_CHANGES, CUSTOMERS
from ledgerlift.sources.scratch import resolve_work_dir
from ledgerlift.sources.storage import join
from ledgerlift.sources.tables import ParquetTable

CURRENT_CUSTOMER_SCHEMA = build_schema(CUSTOMERS.schema, outcome=STRING)


def apply_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge each customer's latest change into `current`, which has one row per id.

    A change is skipped if the existing row is at least as recent. `outcome` is set to `inserted`
    or `updated` for upserted rows and is otherwise unchanged.
    """
    latest_changes = last_changes(changes).select(
        "customer_id", struct("*").alias("change")
    )
    is_stale = coalesce(col("change.changed_at") <= col("updated_at"), lit(False))
    should_apply = col("change").isNotNull() & ~is_stale
    updates = {
        "customer_name": col("change.customer_name"),
        "active": col("change.active"),
        "updated_at": col("change.changed_at"),
        "outcome": when(col("outcome").isNull(), "inserted").otherwise("updated"),
    }
    merged_columns = {
        name: when(should_apply, value).otherwise(col(name))
        for name, value in updates.items()
    }
    return (
        current.join(latest_changes, "customer_id", "full")
        .filter(~(should_apply & is_delete("change.change_type")))
        .withColumns(merged_columns)
        .select(CURRENT_CUSTOMER_SCHEMA.names)
    )


def upsert_customers(
    spark: SparkSession, source_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply the change feed to the customer table and return the updated table.

    The first run in a work directory seeds the table with each customer's latest source row.
    """
    uri = join(resolve_work_dir(spark, work_dir), "current_customers")
    table = ParquetTable(spark, uri, CURRENT_CUSTOMER_SCHEMA)
    initial_snapshot = deduplicate_customers(CUSTOMERS.read(spark, source_dir))
    table.fill_if_new(lambda: initial_snapshot.withColumn("outcome", lit("kept")))
    table.rewrite_all(
        apply_changes(table.read(), CUSTOMER_CHANGES.read(spark, source_dir))
    )
    return table.read()
