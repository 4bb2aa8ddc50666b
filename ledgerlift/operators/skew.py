"""Skew-resistant joins and repartitioning for data with hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, explode, lit, sequence, when
from pyspark.sql.types import DataType, StringType

from ledgerlift.errors import InvalidArgument
from ledgerlift.functions.salts import salt
from ledgerlift.operators.hot_keys import find_hot_keys
from ledgerlift.operators.sizing import can_broadcast, can_hash_join, target_task_count

DEFAULT_SALT_BUCKETS = 10

_SALTABLE_JOINS = ("inner", "left", "left_semi", "left_anti")
_MIN_ROWS_PER_FILE = 25_000


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join skewed facts to a dimension, choosing the cheapest join strategy for their sizes.

    A small dimension is broadcast. If only the facts are small, they are broadcast so the dimension
    is scanned without a shuffle. If both sides are large, fall back to `salted_join`.
    """
    _require_saltable_join(how)
    if can_broadcast(dimension):
        return facts.join(broadcast(dimension), key, how)
    if not can_broadcast(facts):
        return salted_join(facts, dimension, key, how, like=like)
    if how == "inner":
        return broadcast(facts).join(dimension, key)
    filtered_dimension = dimension.join(
        broadcast(facts.select(key).distinct()), key, "left_semi"
    )
    return facts.join(filtered_dimension, key, how)


def semi_join(facts: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the facts whose key exists in `other`. Either side may have hot keys."""
    return join_dimension(facts, other.select(key).distinct(), key, "left_semi")


def anti_join(facts: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the facts whose key does not exist in `other`. Either side may have hot keys."""
    return join_dimension(facts, other.select(key).distinct(), key, "left_anti")


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    *,
    ways: int = DEFAULT_SALT_BUCKETS,
    like: DataFrame | None = None,
) -> DataFrame:
    """Compute `facts.join(dimension, key, how)`, salting hot keys to spread them across tasks.

    Each hot key's facts are split into at least `ways` salt buckets, scaled by the key's weight,
    and only that key's dimension rows are replicated to each bucket. Inner joins also salt keys
    that are hot in the dimension; other join types are lookups and assume no dimension skew.
    Nothing is broadcast, so neither side has to fit on one machine.

    Hot key detection scans the join keys once. If `facts` is streaming or expensive to compute,
    pass a cheap DataFrame with a similar key distribution as `like`.
    """
    _require_saltable_join(how)
    if ways < 1:
        raise InvalidArgument(f"ways must be at least 1, got {ways}")
    has_key = col(key).isNotNull()
    like = facts if like is None else like
    dimension = dimension.filter(has_key)
    if how in ("inner", "left_semi"):
        facts = facts.filter(has_key)
        like = like.filter(has_key)
    # A shuffle hash join avoids sorting the facts, provided each dimension partition fits in memory.
    use_hash_join = can_hash_join(dimension)

    key_type = _common_type(like, dimension, key)
    if isinstance(key_type, StringType) and not key_type.isUTF8BinaryCollation():
        # Keys that are equal under a non-binary collation may hash differently, so salt every key.
        facts, dimension = _add_salt(facts, dimension, lit(ways), "_fact_salt")
        return facts.join(dimension, [key, "_fact_salt"], how).drop("_fact_salt")

    sides = [like, dimension if how == "inner" else dimension.filter("false")]
    fact_hot_keys, dim_hot_keys = find_hot_keys(sides, _key_hash(key, key_type))
    salt_columns = []
    if fact_hot_keys.weights:
        facts, dimension = _add_salt(
            facts, dimension, fact_hot_keys.ways(ways), "_fact_salt"
        )
        salt_columns.append("_fact_salt")
    if dim_hot_keys.weights:
        dimension, facts = _add_salt(
            dimension, facts, dim_hot_keys.ways(2), "_dimension_salt"
        )
        salt_columns.append("_dimension_salt")
    if use_hash_join:
        dimension = dimension.hint("shuffle_hash")
    return facts.join(dimension, [key, *salt_columns], how).drop(*salt_columns)


def repartition_for_write(
    df: DataFrame, key: str, *, like: DataFrame | None = None
) -> DataFrame:
    """Repartition by `key` before a partitioned write, splitting hot keys across several tasks.

    Spark's `rebalance` hint is similar, but uses compressed sizes and so misses skew in highly
    compressible rows. See `salted_join` for `like`.
    """
    like = df if like is None else like
    [hot_keys] = find_hot_keys(
        [like], _key_hash(key, _common_type(like, df, key)), _MIN_ROWS_PER_FILE
    )
    salted_df = df.withColumn("_salt", salt(df, hot_keys.ways()))
    return salted_df.repartition(target_task_count(df.sparkSession), key, "_salt").drop(
        "_salt"
    )


def _require_saltable_join(how: str) -> None:
    if how not in _SALTABLE_JOINS:
        raise InvalidArgument(
            f"a {how} join would repeat the copied rows; use {_SALTABLE_JOINS}"
        )


def _common_type(left: DataFrame, right: DataFrame, key: str) -> DataType:
    return left.select(key).union(right.select(key)).schema[0].dataType


def _key_hash(key: str, common_type: DataType) -> str:
    """Return a SQL expression that hashes equal keys identically on both sides of a join."""
    return f"xxhash64(CAST(`{key}` AS {common_type.simpleString()}))"


def _add_salt(
    skewed_df: DataFrame, replicated_df: DataFrame, ways: Column, salt_name: str
) -> tuple[DataFrame, DataFrame]:
    """Assign each `skewed_df` row one salt and explode `replicated_df` over all salts for its key."""
    row_salt = when(ways > 1, salt(skewed_df, ways)).otherwise(0)
    all_salts = explode(sequence(lit(0), ways - 1))
    return skewed_df.withColumn(salt_name, row_salt), replicated_df.withColumn(
        salt_name, all_salts
    )
