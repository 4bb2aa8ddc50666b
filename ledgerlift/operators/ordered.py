"""Skew-tolerant running sums, lag/lead lookups, medians and as-of joins.

A plain window sends all rows of a key to one task. Here each hot key is range-partitioned into
slices of similar size. The window is evaluated per slice, and the contribution of the other slices
is merged in from a small table of partial aggregates. Other keys are not split. Results are exact
and the rows are shuffled once.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from enum import Flag
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    greatest,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from ledgerlift.functions.salts import file_row_index, salt
from ledgerlift.operators.sizing import work_shares

_SAMPLE_ROWS_PER_SLICE = 32
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


class WindowFrame(Flag):
    """The rows within a key that an aggregate covers, relative to the current row.

    With `BEFORE` and `AFTER`, rows tied in the sort order may or may not be in each other's
    frames, but at least one of them has a frame that excludes all the others.
    """

    BEFORE = 1
    TIES = 2
    AFTER = 4
    UP_TO = BEFORE | TIES
    WHOLE = BEFORE | TIES | AFTER


@dataclass(frozen=True)
class Running:
    """A window aggregate with mergeable partial results. It is null if its frame has no values."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    value: Column
    reach: WindowFrame

    @classmethod
    def sum(cls, value: Column, frame: WindowFrame = WindowFrame.UP_TO) -> "Running":
        return cls(F.sum, lambda a, b: coalesce(a + b, a, b), value, frame)

    @classmethod
    def max(cls, value: Column, frame: WindowFrame = WindowFrame.UP_TO) -> "Running":
        return cls(F.max, greatest, value, frame)

    @classmethod
    def min(cls, value: Column, frame: WindowFrame = WindowFrame.UP_TO) -> "Running":
        return cls(F.min, least, value, frame)


class OrderedSlices:
    """Evaluates window aggregates by splitting hot keys at sampled range boundaries.

    The constructor samples `like`, and also counts it unless `row_count` is given. Results do not
    depend on the boundaries, so `like` only has to resemble the rows later passed to `running`.
    """

    def __init__(
        self,
        like: DataFrame,
        keys: list[str],
        order_by: list[str],
        row_count: int | None = None,
    ):
        self.keys, self.order = keys, order_by
        self._position = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
        # Collect the boundaries so that they stay the same across plan branches and retries.
        boundaries_df = self._choose_cuts(
            like, like.count() if row_count is None else row_count
        )
        boundaries_arrow = boundaries_df.toArrow()
        self._cuts = like.sparkSession.createDataFrame(
            boundaries_arrow, boundaries_df.schema
        )
        self._any_hot = boundaries_arrow.num_rows > 0
        self._most_cuts = max(map(len, boundaries_arrow["_cuts"]), default=0)

    def running(self, rows: DataFrame, **aggregates: Running) -> DataFrame:
        """Add running aggregates. Hot key rows are read a second time for per-slice aggregates."""
        if not self._any_hot:
            return rows.withColumns(
                {
                    name: self._windowed(agg, agg.value)
                    for name, agg in aggregates.items()
                }
            )
        sliced_df = self._sliced(rows)

        # Rows on a boundary are all tied, so the per-slice aggregates determine their results.
        # Exclude them from the local window and salt them across all tasks, however many there are.
        salt_bucket = when(
            _is_boundary_slice(), salt(rows, work_shares(rows.sparkSession))
        )
        windowed_df = sliced_df.withColumn("_lot", salt_bucket).withColumns(
            {
                name: self._windowed(
                    agg, when(~_is_boundary_slice(), agg.value), "_slice", "_lot"
                )
                for name, agg in aggregates.items()
            }
        )
        carryover_df = self._carried(sliced_df.filter("_hot"), aggregates)
        return _broadcast_join(
            windowed_df, carryover_df, [*self.keys, "_slice"]
        ).select(
            *rows.columns,
            *[
                agg.merge(col(f"_carried_{name}"), col(name)).alias(name)
                for name, agg in aggregates.items()
            ],
        )

    def _choose_cuts(self, like: DataFrame, row_count: int) -> DataFrame:
        """Compute each hot key's sorted boundaries, `_cuts`, up to about `work_shares` in total."""
        num_shares = work_shares(like.sparkSession)
        total_rows = max(row_count, 1)
        sample_size = min(total_rows, num_shares * _SAMPLE_ROWS_PER_SLICE)
        sample_df = like.select(*self.keys, self._position.alias("_position"))
        sample_df = sample_df.sample(sample_size / total_rows, seed=0)
        rank = (
            row_number().over(Window.partitionBy(*self.keys).orderBy("_position")) - 1
        )
        step = max(math.ceil(sample_size / num_shares), 2)
        return (
            sample_df.withColumn("_rank", rank)
            .filter(f"_rank > 0 AND pmod(_rank, {step}) = 0")
            .groupBy(*self.keys)
            .agg(array_distinct(sort_array(collect_list("_position"))).alias("_cuts"))
        )

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Add the `_hot` flag and the `_slice` id.

        The id is 2n between boundaries n-1 and n, 2n+1 on boundary n, and 0 for non-hot keys.
        Nulls sort first and form their own boundary slice, with id -1.
        """
        search_df = _broadcast_join(rows, self._cuts, self.keys)
        search_df = search_df.withColumns(
            {"_position": self._position, "_below": lit(0)}
        )
        # Binary search, unrolled into one projection per step to stay eligible for codegen.
        # The optimizer expands the whole chain, so a step must not reference `_below` a third time.
        for power in reversed(range(self._most_cuts.bit_length())):
            step = 2**power
            is_past_boundary = f"get(_cuts, _below + {step - 1}) < _position"
            search_df = search_df.withColumn(
                "_below", expr(f"_below + IF({is_past_boundary}, {step}, 0)")
            )
        slice_id = expr("""CASE WHEN _cuts IS NULL THEN 0
                    WHEN _position IS NULL THEN -1
                    ELSE 2 * _below + INT(get(_cuts, _below) <=> _position) END""")
        is_hot = col("_cuts").isNotNull()
        return search_df.select(
            *rows.columns, is_hot.alias("_hot"), slice_id.alias("_slice")
        )

    def _carried(self, hot_df: DataFrame, aggregates: dict[str, Running]) -> DataFrame:
        """Compute the contribution of rows outside the local window for each hot key slice."""
        partials_df = hot_df.groupBy(*self.keys, "_slice").agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        carryover_cols = []
        for name, agg in aggregates.items():
            value = when(
                _is_boundary_slice() & lit(WindowFrame.TIES in agg.reach), col(name)
            )
            for frame, direction in (
                (WindowFrame.BEFORE, asc),
                (WindowFrame.AFTER, desc),
            ):
                if frame in agg.reach:
                    key_window = Window.partitionBy(*self.keys)
                    preceding_window = key_window.orderBy(
                        direction("_slice")
                    ).rangeBetween(*_PRECEDING_FRAME)
                    value = agg.merge(
                        value, agg.aggregate(col(name)).over(preceding_window)
                    )
            carryover_cols.append(value.alias(f"_carried_{name}"))
        return partials_df.select(*self.keys, "_slice", *carryover_cols)

    def _windowed(self, agg: Running, value: Column, *extra_keys: str) -> Column:
        # Spark evaluates unbounded following frames in quadratic time, so reverse the sort instead.
        direction = asc if WindowFrame.BEFORE in agg.reach else desc
        window = Window.partitionBy(*self.keys, *extra_keys).orderBy(
            *map(direction, self.order)
        )
        if agg.reach == WindowFrame.WHOLE:
            window = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        elif WindowFrame.TIES not in agg.reach:
            window = window.rowsBetween(*_PRECEDING_FRAME)
        return agg.aggregate(value).over(window)


def asof_join(
    facts: DataFrame,
    versions: DataFrame,
    join_key: str,
    fact_time_col: str,
    version_order: list[str],
) -> DataFrame:
    """Add a `version` struct with the key's latest version at or before each fact's timestamp.

    `version_order` starts with the versions' time column; later columns break ties. Both inputs
    are unioned into one timeline per key, so each fact matches at most one version.
    """
    version_time_col = version_order[0]
    payload_cols = [
        name for name in versions.columns if name not in (join_key, *version_order)
    ]
    # Capture the row index first: a union drops the metadata that distinguishes duplicate facts.
    marker_cols = {"_is_fact": lit(True), "_place": file_row_index(facts)}
    timeline_df = facts.withColumns(marker_cols).unionByName(
        versions.dropna(subset=[join_key, version_time_col]).select(
            join_key,
            col(version_time_col).alias(fact_time_col),
            struct(*version_order, *payload_cols).alias("_version"),
        ),
        allowMissingColumns=True,
    )
    slices = OrderedSlices(timeline_df, [join_key], [fact_time_col])
    matched_df = slices.running(timeline_df, version=Running.max(col("_version")))
    return matched_df.filter("_is_fact").select(*facts.columns, "version")


def compute_lower_medians(rows: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute `row_count`, `maximum` and the exact lower `median` per key, ignoring null values."""
    non_null_df = rows.select(key, value_col).filter(col(value_col).isNotNull())
    ranked_df = OrderedSlices(non_null_df, [key], [value_col]).running(
        non_null_df,
        at_or_below=Running.sum(lit(1)),
        row_count=Running.sum(lit(1), WindowFrame.WHOLE),
    )
    upper_half_df = ranked_df.filter(2 * col("at_or_below") >= col("row_count"))
    return upper_half_df.groupBy(key).agg(
        F.max("row_count").alias("row_count"),
        F.min(value_col).alias("median"),
        F.max(value_col).alias("maximum"),
    )


def _is_boundary_slice() -> Column:
    return col("_slice").bitwiseAND(1) == 1


def _broadcast_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Null-safe left join that avoids a shuffle by broadcasting a table bounded by `work_shares`."""
    aliases = {key: f"_key_{key}" for key in join_keys}
    join_condition = reduce(
        and_, [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    )
    broadcast_df = broadcast(lookup_df.withColumnsRenamed(aliases))
    return rows.join(broadcast_df, join_condition, "left").drop(*aliases.values())
