"""Keyed upserts and deletes that rewrite only the affected partitions of a table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count_distinct, count_if, when

from ledgerlift.operators.skew import join_dimension
from ledgerlift.sources.partitions import collect_partition_labels
from ledgerlift.sources.scratch import ScratchCopy
from ledgerlift.sources.tables import PartitionedTable


@dataclass(frozen=True)
class MergeCounts:
    """Counts of keys inserted, updated and deleted by a merge, and of target rows deleted."""

    inserted: int
    updated: int
    deleted: int
    deleted_rows: int


def merge_into(
    table: PartitionedTable, changes: DataFrame, key: str, delete: Column
) -> MergeCounts:
    """Atomically merge `changes`, which must have at most one row per key, into `table`.

    Each change removes all existing rows for its key. Unless it matches `delete`, it is then
    inserted as that key's row, possibly in another partition. Columns missing from `changes` are
    set to null.
    """
    target_df = table.read()
    source_df = changes.withColumn("_delete", delete)
    source_df = target_df.filter("false").unionByName(
        source_df, allowMissingColumns=True
    )
    source_df = source_df.select(*table.schema.names, "_delete")
    is_upsert = ~col("_delete")

    with ScratchCopy(source_df, new_rows=count_if(is_upsert)) as scratch:
        upserts_df = scratch.rows.filter(is_upsert).drop("_delete")
        matched_df = join_dimension(target_df, scratch.rows.select(key, "_delete"), key)
        summary = _summarise_changes(matched_df, upserts_df, key, table)
        if summary.touched:
            affected_partitions = table.holding(summary.touched)
            unchanged_df = join_dimension(
                table.read(affected_partitions),
                scratch.rows.select(key),
                key,
                "left_anti",
            )
            table.rewrite(unchanged_df.unionByName(upserts_df), affected_partitions)
    inserted = scratch.metrics["new_rows"] - summary.updated
    return MergeCounts(inserted, summary.updated, summary.deleted, summary.deleted_rows)


def _summarise_changes(
    matched_df: DataFrame, upserts_df: DataFrame, key: str, table: PartitionedTable
) -> Row:
    """Count updates and deletes among matched rows, and collect all affected partitions."""
    combined_df = matched_df.unionByName(upserts_df, allowMissingColumns=True)
    is_deleted = col("_delete")
    return combined_df.agg(
        count_distinct(when(~is_deleted, col(key))).alias("updated"),
        count_distinct(when(is_deleted, col(key))).alias("deleted"),
        count_if(is_deleted).alias("deleted_rows"),
        collect_partition_labels(table.partitioning.value).alias("touched"),
    ).first()
