"""Validate run requests and count the rows each would have loaded.

A request selects rows dated on or after its batch date that had arrived by its request time. A
range join between requests and transactions would not scale. Instead, dates are bucketed at three
levels, into spans of 1, 160 and 25,600 days. Each transaction belongs to one span per level, and an
open-ended date range decomposes into a short list of whole spans. Each span has a running count
ordered by arrival time, which is looked up as of the request time.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    datediff,
    explode,
    floor,
    least,
    lit,
    sequence,
)

from ledgerlift.functions.dates import (
    DEFAULT_BATCH_DATE,
    truncate_to_day,
    parse_strict_date,
)
from ledgerlift.operators.extract import (
    count_active_rows_per_customer,
    extract_transactions,
)
from ledgerlift.operators.ordered import OrderedSlices, Running
from ledgerlift.operators.skew import join_dimension
from ledgerlift.sources.files import (
    ACCOUNTS,
    PAYMENTS_WITH_LOAD_TIME,
    BATCH_REQUESTS,
    read_tables,
)
from ledgerlift.sources.scratch import materialize

_FIRST_DAY = "0001-01-01"
_FAN_OUT = 160
_SPAN_DAYS = (1, _FAN_OUT, _FAN_OUT**2)
_CALENDAR_DAYS = _FAN_OUT**3


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add `effective_date` (null if `batch_date` is malformed) and an `accepted` flag."""
    parsed_date = parse_strict_date(coalesce("batch_date", lit(DEFAULT_BATCH_DATE)))
    return requests.withColumns(
        {"effective_date": parsed_date, "accepted": parsed_date.isNotNull()}
    )


def dry_run(
    requests: DataFrame, transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per request with its `expected_rows`, which is null for rejected requests."""
    validated_df = validate_requests(requests)
    arrival_events = materialize(
        _count_matches_by_day_and_arrival(transactions, customers)
    ).select(explode(_spans_containing(col("day"))).alias("span"), "at", "pairs")
    request_events = validated_df.filter("accepted").select(
        explode(_spans_after(_day_number(col("effective_date")) - 1)).alias("span"),
        col("requested_at").alias("at"),
        "request_id",
    )
    events = arrival_events.unionByName(request_events, allowMissingColumns=True)
    expected_counts = (
        OrderedSlices(events, ["span"], ["at"])
        .running(events, arrived=Running.sum(col("pairs")))
        .filter(col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(coalesce(F.sum("arrived"), lit(0)).alias("expected_rows"))
    )
    return validated_df.join(expected_counts, "request_id", "left").select(
        "request_id", "accepted", "effective_date", "expected_rows"
    )


def batch_request_dry_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate every logged run request and count the rows it would have loaded."""
    return dry_run(
        *read_tables(
            spark, source_dir, BATCH_REQUESTS, PAYMENTS_WITH_LOAD_TIME, ACCOUNTS
        )
    )


def _count_matches_by_day_and_arrival(
    transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    eligible_df = extract_transactions(transactions, _FIRST_DAY).select(
        "customer_id",
        _day_number(truncate_to_day("transaction_date")).alias("day"),
        col("loaded_at").alias("at"),
    )
    joined_df = join_dimension(
        eligible_df, count_active_rows_per_customer(customers), "customer_id", "left"
    )
    return joined_df.groupBy("day", "at").agg(F.sum("active_rows").alias("pairs"))


def _day_number(day: Column) -> Column:
    """Return the 1-based day number, capped at the end of the last span (well past year 9999)."""
    return least(datediff(day, lit(_FIRST_DAY)) + 1, lit(_CALENDAR_DAYS - 1))


def _span(day: Column, level: int) -> Column:
    """Return the ID of the span containing `day` at `level`. Each level has its own ID range."""
    return floor(day / _SPAN_DAYS[level]) + level * _CALENDAR_DAYS


def _spans_containing(day: Column) -> Column:
    return array([_span(day, level) for level in range(len(_SPAN_DAYS))])


def _spans_after(day: Column) -> Column:
    """Return disjoint spans covering all days after `day`: the later sibling spans at each level."""
    spans_by_level = []
    for level in range(len(_SPAN_DAYS)):
        current_span = _span(day, level)
        last_sibling = (floor(current_span / _FAN_OUT) + 1) * _FAN_OUT - 1
        spans_by_level.append(
            F.slice(sequence(current_span, last_sibling), 2, _FAN_OUT)
        )
    return concat(*spans_by_level)
