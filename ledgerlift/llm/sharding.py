"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, with no hash ring or lookup table.
Growing from n to m shards moves a fraction 1 - n/m of the rows, all of them into the new shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, md5, struct, to_json, xxhash64

from ledgerlift.llm.frames import require_positive, with_offsets
from ledgerlift.sources.scratch import materialize
from ledgerlift.sources.shipping import ship_library

# The multiplier of the published algorithm's linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key: its last pseudo-random jump that stays in range."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_idx = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active_idx):
        state = state * _MULTIPLIER + 1
        target = (shard_ids[active_idx] + 1.0) * (2.0**31 / ((state >> 33) + 1))
        in_range = target < shards
        active_idx = active_idx[in_range]
        state = state[in_range]
        shard_ids[active_idx] = target[in_range]
    return shard_ids


def with_shard(
    df: DataFrame, shards: int, key: str = "doc_id", name: str = "shard"
) -> DataFrame:
    """Add or replace the column `name` with each row's zero-based shard id, without a shuffle.

    Keys are hashed as strings, so widening their type moves no rows. Null is a valid key.
    """
    require_positive(shards=shards)
    ship_library(df.sparkSession)

    @arrow_udf("int")
    def compute_shard(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), shards))

    return df.withColumn(name, compute_shard(_stable_hash(key)))


def assign_shards(df: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Add or replace `shard` and `slot`, the row's zero-based position within its shard.

    Slots are ordered deterministically by a hash of the row's contents, and each shard is numbered
    in parallel across all tasks. Rows with equal keys, including nulls, share a shard but get
    distinct slots.
    """
    sharded_df = with_shard(df, shards, key).drop("slot")
    row = struct("*")
    hashed_df = sharded_df.select(
        row.alias("row"), "shard", md5(to_json(row)).alias("content")
    )
    numbered_df = with_offsets(
        materialize(hashed_df), "shard", ["content"], lit(1), "slot"
    )
    return numbered_df.select("row.*", "slot")


def shard_moves(
    df: DataFrame, shards: int, new_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with `shard` and `new_shard`."""
    sharded_df = with_shard(with_shard(df, shards, key), new_shards, key, "new_shard")
    return sharded_df.filter(col("shard") != col("new_shard"))


def write_shards(
    df: DataFrame, output_dir: str, shards: int, key: str = "doc_id"
) -> None:
    """Write Parquet partitioned by `shard` to a new directory. Large shards span several files."""
    sharded_df = with_shard(df, shards, key).hint("rebalance", "shard")
    sharded_df.write.partitionBy("shard").parquet(str(output_dir))


def _stable_hash(key: str) -> Column:
    return xxhash64(col(key).cast("string"))
