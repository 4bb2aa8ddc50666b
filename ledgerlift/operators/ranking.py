"""Top-N selection and ranking within groups of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, struct

from ledgerlift.errors import InvalidArgument
from ledgerlift.functions.salts import salt
from ledgerlift.operators.ordered import OrderedSlices, WindowFrame, Running
from ledgerlift.operators.sizing import target_task_count

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def get_max_row_per_key(
    df: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Return the greatest row per key by `order_by`, with nulls lowest and NaN highest.

    The remaining columns break ties, so the result never depends on row order. Partial
    aggregation reduces a hot key to one row per task before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_winner")
    )
    return max_df.select(
        [name if name in keys else f"_winner.{name}" for name in df.columns]
    )


def top_n_per_group(
    df: DataFrame, keys: list[str], order_by: list[Column], count: int
) -> DataFrame:
    """Return the first `count` rows of each group, numbered from 1 in `position`.

    Each task emits at most `count` rows per group, so groups can be any size. Spark applies this
    limit itself up to a configurable threshold; above it, rows are first ranked per salt bucket.
    """
    if count < 1:
        raise InvalidArgument(f"count must be at least 1, got {count}")

    def take_top_n(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn("position", position).filter(
            col("position") <= count
        )

    if count > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        salted_df = df.withColumn("_part", salt(df, target_task_count(df.sparkSession)))
        df = take_top_n(salted_df, *keys, "_part").drop("_part", "position")
    return take_top_n(df, *keys)


def with_descending_rank(
    df: DataFrame, value_col: str, row_count: int | None = None
) -> DataFrame:
    """Add `rank` (1 plus the count of rows with a greater value) and `ranked_rows` (the total).

    Unlike `rank()` over an unpartitioned window, this runs in parallel. Passing `row_count` saves
    one pass over the data.
    """
    one = lit(1)
    single_group_df = df.withColumn("_everyone", lit(True))
    counts_df = OrderedSlices(
        single_group_df, ["_everyone"], [value_col], row_count
    ).running(
        single_group_df,
        _at_or_below=Running.sum(one),
        ranked_rows=Running.sum(one, WindowFrame.WHOLE),
    )
    rank = col("ranked_rows") - col("_at_or_below") + 1
    return counts_df.select(*df.columns, rank.alias("rank"), "ranked_rows")
