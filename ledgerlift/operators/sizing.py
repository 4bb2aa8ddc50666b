"""Data size and parallelism estimates for choosing partitioning and join strategies."""

from pyspark.sql import DataFrame, SparkSession

_SHARES_PER_TASK = 16
_MAX_SHARES = 50_000
_SAMPLE_ROWS_PER_RANGE = 32

# Size estimates are in compressed bytes. An in-memory hash table is roughly 20 times larger.
_MAX_HASH_JOIN_BYTES_PER_TASK = 8 * 1024 * 1024


def target_task_count(spark: SparkSession) -> int:
    """Return the task count for a wide stage: the greater of shuffle partitions and cores."""
    return max(_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def work_shares(spark: SparkSession) -> int:
    """Return the number of equal shares to split work into, enough to balance load across tasks.

    A key is hot if it holds more than one share. This number therefore bounds every list of
    hot keys or range boundaries in the library, regardless of data size.
    """
    return min(_SHARES_PER_TASK * target_task_count(spark), _MAX_SHARES)


def compute_range_boundaries(df: DataFrame, key: str, min_rows_per_range: int) -> list:
    """Sample `key` to find sorted boundaries that split `df` into even ranges, up to one per task."""
    keys_df = df.select(key).dropna()
    total_rows = keys_df.count()
    num_ranges = min(
        target_task_count(df.sparkSession),
        _MAX_SHARES,
        total_rows // min_rows_per_range,
    )
    if num_ranges < 2:
        return []
    sample_df = keys_df.sample(
        min(num_ranges * _SAMPLE_ROWS_PER_RANGE / total_rows, 1.0), seed=0
    )
    values = sorted(sample_df.toArrow()[key].to_pylist())
    return sorted({values[len(values) * i // num_ranges] for i in range(1, num_ranges)})


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df` in bytes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total estimated size in bytes of the leaf nodes in the plan for `df`."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def input_file_count(df: DataFrame) -> int:
    """Return the length of `df.inputFiles()` without fetching each path into Python."""
    return len(df._jdf.inputFiles())


def can_broadcast(df: DataFrame) -> bool:
    """Whether `rows` is a batch within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return (
        not df.isStreaming
        and estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()
    )


def can_hash_join(df: DataFrame) -> bool:
    """Return whether each shuffle partition of `df` fits in task memory, assuming no skew."""
    num_partitions = _shuffle_partitions(df.sparkSession)
    return estimate_size_bytes(df) <= num_partitions * _MAX_HASH_JOIN_BYTES_PER_TASK


def _shuffle_partitions(spark: SparkSession) -> int:
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
