"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    lit,
    regexp_extract_all,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from ledgerlift.errors import InvalidArgument
from ledgerlift.operators.sizing import work_shares
from ledgerlift.operators.skew import join_dimension

# `substring` scans from the start of a string, so long texts are split into chunks of this size.
_CHUNK_CHARS = 256


def require_positive(**settings: float) -> None:
    """Raise `InvalidArgument` if any setting is not positive."""
    for name, value in settings.items():
        if not value > 0:
            raise InvalidArgument(f"{name} must be positive, got {value}")


def bounded_sample(df: DataFrame, size: int, key: str) -> DataFrame:
    """Sample the `size` rows with the lowest key hashes, independently of partitioning."""
    scaled_hash = shiftrightunsigned(xxhash64(key), 11) / float(2**53)
    # Filter first, or every partition would send `size` rows to the final task.
    return (
        df.filter(scaled_hash < (2 * size + 100) / max(df.count(), 1))
        .orderBy(scaled_hash)
        .limit(size)
    )


def skew_aware_join(
    df: DataFrame, key: Column, lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup`, matching `key` to its first column and spreading hot keys over tasks.

    The columns of `df` are returned nested in the `row` struct to avoid name collisions.
    """
    key_name = lookup.columns[0]
    nested = df.select(struct("*").alias("row"), key.alias(key_name))
    return join_dimension(nested, lookup, key_name, how)


def with_offsets(
    df: DataFrame,
    group_col: str,
    order_cols: list[str],
    weight: Column,
    output_col: str,
    rank: Column | None = None,
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `weight` per `group_col`, which must be non-null.

    Rows are ordered by a hash of `order_cols` and then by those columns. Each group is
    range-partitioned by the hash into even slices, so a group of any size is spread over all tasks
    and the result does not depend on the task count. `df` is read twice and shuffled once.

    If given, `rank` replaces the hash and should be equally uniform over all 64-bit integers.
    """
    slice_bits = work_shares(df.sparkSession).bit_length()
    rank = xxhash64(lit(output_col), *order_cols) if rank is None else rank
    sliced = df.withColumn("_slice", shiftright(rank, 64 - slice_bits))

    def sum_preceding(
        value: Column, partition_by: list[str], *order_by: Column | str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value).over(window) - value

    totals = sliced.groupBy(group_col, "_slice").agg(F.sum(weight).alias("_carried"))
    slice_offsets = totals.withColumn(
        "_carried", sum_preceding(col("_carried"), [group_col], "_slice")
    )
    return (
        sliced.withColumn(
            output_col, sum_preceding(weight, [group_col, "_slice"], rank, *order_cols)
        )
        .join(slice_offsets, [group_col, "_slice"])
        .select(*df.columns, (col(output_col) + col("_carried")).alias(output_col))
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each region of `text` covered by `spans`. Null `spans` leave the text unchanged.

    Spans have `start` and `end` in code points and may overlap. The cost is linear in text length.
    """
    # With starts and ends sorted independently, the gaps run from each end to the next start.
    parts = struct(
        regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0).alias("chunks"),
        concat(array(lit(0)), sort_array(spans["end"])).alias("starts"),
        concat(sort_array(spans["start"]), array(F.length(text))).alias("ends"),
    )

    def rebuild_text(fields: Column) -> Column:
        def extract_gap(start: Column, index: Column) -> Column:
            length = fields["ends"][index] - start
            keep_gap = (
                (length > 0) | (index == 0) | (index == F.size(fields["ends"]) - 1)
            )
            first = (start / _CHUNK_CHARS).cast("int")
            count = (length / _CHUNK_CHARS).cast("int")
            chunk_text = array_join(F.slice(fields["chunks"], first + 1, count + 2), "")
            return when(
                keep_gap, substring(chunk_text, start % _CHUNK_CHARS + 1, length)
            )

        return array_join(transform(fields["starts"], extract_gap), replacement)

    # Pass `parts` as a lambda argument so it is evaluated once rather than once per span.
    return when(F.size(spans) > 0, transform(array(parts), rebuild_text)[0]).otherwise(
        text
    )
