"""Detection of hot keys, which have too many rows for a single task.

Hot keys are detected by sampling and identified only by their 64-bit hashes. This is sufficient
because they affect only partitioning, never query results.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit, pmod, xxhash64

from ledgerlift.functions.salts import file_metadata
from ledgerlift.operators.sizing import (
    estimate_size_bytes,
    estimate_input_bytes,
    input_file_count,
    work_shares,
)

_SAMPLE_BYTES_PER_SHARE = 1024
_SAMPLE_FILES = 5000
# Spark estimates sources of unknown size in exabytes, which would otherwise give an empty sample.
_UNKNOWN_SIZE_BYTES = 2**60
_UNKNOWN_SIZE_SAMPLE_FRACTION = 0.001
_MIN_SAMPLED_ROWS = 8


@dataclass(frozen=True)
class HotKeys:
    """Hot key weights in work shares, indexed by hash. `key_hash` is the SQL hash expression."""

    key_hash: str
    weights: dict[int, float]

    def ways(self, min_buckets: int = 1) -> Column:
        """Return the number of salt buckets for each row's key.

        Hot keys get a weight-based count of at least `min_buckets`; other keys get 1. Weights are
        rounded up to powers of two, so each row needs only a few set lookups.
        """
        hashes_by_bucket_count = defaultdict(list)
        for hash_value, weight in self.weights.items():
            hashes_by_bucket_count[
                max(2 ** math.ceil(math.log2(weight)), min_buckets)
            ].append(f"{hash_value:d}L")
        cases = [
            f"WHEN {self.key_hash} IN ({', '.join(hashes)}) THEN {bucket_count:d}"
            for bucket_count, hashes in hashes_by_bucket_count.items()
        ]
        return expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else lit(1)


def find_hot_keys(
    dfs: list[DataFrame], key_hash: str, min_rows: int = 1
) -> list[HotKeys]:
    """Find the keys in each DataFrame that exceed both one of its `work_shares` and `min_rows`.

    All inputs are sampled eagerly in a single action that returns at most one row per share.
    """
    num_shares = work_shares(dfs[0].sparkSession)
    candidate_dfs = [
        _estimate_hot_key_counts(df, key_hash, num_shares).withColumn(
            "side", lit(index)
        )
        for index, df in enumerate(dfs)
    ]
    candidates = reduce(DataFrame.union, candidate_dfs).collect()

    def build_hot_keys(index: int) -> HotKeys:
        row_counts = {row.hash: row.rows for row in candidates if row.side == index}
        threshold = max(row_counts.pop(None, 0) / num_shares, min_rows)
        return HotKeys(
            key_hash,
            {
                key: count / threshold
                for key, count in row_counts.items()
                if count > threshold
            },
        )

    return [build_hot_keys(index) for index in range(len(dfs))]


def _estimate_hot_key_counts(
    rows: DataFrame, key_hash: str, num_shares: int
) -> DataFrame:
    """Estimate `rows` for each candidate hot key `hash`. The null hash holds the grand total."""
    sample_df, fraction = _sample_key_hashes(
        rows, key_hash, num_shares * _SAMPLE_BYTES_PER_SHARE
    )
    counts = sample_df.rollup("hash").count().filter(f"count >= {_MIN_SAMPLED_ROWS}")
    # At most `num_shares` keys can each fill a share, and the grand total sorts ahead of them.
    top_counts = counts.orderBy(desc("count")).limit(num_shares + 1)
    return top_counts.select("hash", (col("count") / fraction).alias("rows"))


def _sample_key_hashes(
    rows: DataFrame, key_hash: str, wanted_bytes: int
) -> tuple[DataFrame, float]:
    """Return a sample of key hashes and the overall sampling fraction.

    For inputs with very many files, only a subset of the files is read.
    """
    file_stride = max(input_file_count(rows) // _SAMPLE_FILES, 1)
    if file_stride > 1 and (file_path := file_metadata(rows, "file_path")) is not None:
        rows = rows.filter(pmod(xxhash64(file_path), file_stride) == 0)
    else:
        file_stride = 1
    hashes = rows.selectExpr(f"{key_hash} AS hash")
    # Spark greatly overestimates join output size, so cap the estimate at the input size.
    input_bytes = estimate_input_bytes(hashes)
    fraction = wanted_bytes / max(min(estimate_size_bytes(hashes), input_bytes), 1)
    if input_bytes >= _UNKNOWN_SIZE_BYTES:
        fraction = max(fraction, _UNKNOWN_SIZE_SAMPLE_FRACTION)
    per_file_fraction = min(fraction * file_stride, 1.0)
    return hashes.sample(per_file_fraction, seed=0), per_file_fraction / file_stride
