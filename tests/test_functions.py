"""Tests for date, amount and ID helpers and schema validation."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerlift.errors import InvalidArgument, SchemaMismatch
from ledgerlift.functions import amounts, dates
from ledgerlift.functions.fixed_point import FixedPoint
from ledgerlift.functions.ids import normalise_id
from ledgerlift.plans import incremental_extract
from ledgerlift.schemas import PAYMENT_SCHEMA, conform_to_schema
from tests import odd_tables
from tests.odd_tables import NAN, at


def test_batch_date_defaults_and_accepts_dates():
    assert dates.parse_batch_date(None) == date(2025, 1, 1)
    assert dates.parse_batch_date("2024-02-29") == dates.parse_batch_date(
        date(2024, 2, 29)
    )


def test_python_and_spark_date_parsers_agree(spark):
    rows = [(text,) for text in odd_tables.BATCH_DATES if text is not None]
    df = spark.createDataFrame(rows, "t string")
    parsed_rows = df.select("t", dates.parse_strict_date(col("t"))).collect()
    assert sum(parsed_date is not None for _, parsed_date in parsed_rows) == 8
    for text, parsed_date in parsed_rows:
        if parsed_date is None:
            with pytest.raises(InvalidArgument):
                dates.parse_batch_date(text)
        else:
            assert dates.parse_batch_date(text) == parsed_date


@pytest.mark.parametrize("text", ["soon", "2025-01-01T00:00:00+02:00"])
def test_cutoffs_must_be_naive_iso_datetimes(text):
    with pytest.raises(InvalidArgument):
        dates.parse_iso_datetime(text)


@pytest.mark.parametrize(
    "time",
    [at("2025-03-09 02:30:00.000001"), at("1969-12-31 23:59:59.5"), datetime.max],
)
def test_timestamp_arithmetic_ignores_session_time_zone(spark, time):
    df = spark.range(1).select(dates.timestamp_literal(time).alias("t"))
    hour, day, round_trip = df.select(
        dates.truncate_to_hour("t"),
        dates.truncate_to_day("t"),
        dates.from_event_time(dates.to_event_time("t")),
    ).first()
    assert (hour, day, round_trip) == (
        time.replace(minute=0, second=0, microsecond=0),
        time.date(),
        time,
    )


def test_to_cents_rounds_exact_double_value_half_up(spark):
    df = spark.createDataFrame(
        [(0.005,), (0.125,), (1.005,), (0.004999,)], "amount double"
    )
    assert [row[0] for row in df.select(amounts.to_cents()).collect()] == [
        1,
        13,
        100,
        0,
    ]


@pytest.mark.parametrize("count", [4, 10**12])
@pytest.mark.parametrize(
    "values", [[0.01, 0.1, 1024.0, 1e18], [5e-324, 0.1, 1.7e308], [1.0]]
)
def test_fixed_point_sum_preserves_precision_when_large_values_cancel(
    spark, values, count
):
    fixed_point = FixedPoint(values, count)
    rows = [
        (retained, value, sign)
        for retained in values
        for value in values
        for sign in (1, -1)
    ]
    df = spark.createDataFrame(rows, "kept double, value double, sign int")
    digit_sums = [
        F.sum(col("sign") * digit) for digit in fixed_point.digits(col("value"))
    ]
    result = (
        df.filter("value != kept OR sign = 1")
        .groupBy("kept")
        .agg(fixed_point.value(digit_sums))
    )
    assert sorted(map(tuple, result.collect())) == [(value, value) for value in values]


def test_extreme_outlier_adds_few_fixed_point_digits():
    typical_amounts = [0.01 * 2**exponent for exponent in range(25)]
    baseline, with_outlier = (
        FixedPoint(values, 10**12)
        for values in (typical_amounts, [*typical_amounts, 1e300])
    )
    assert len(with_outlier.units) <= len(baseline.units) + 4


def test_extract_keeps_nan_when_file_statistics_show_no_positive_amount(
    spark, tmp_path
):
    now = at("2025-02-01")
    rows = [(1, "C001", now, -1.0, now), (2, "C002", now, NAN, now)]
    source_dir = odd_tables.write(tmp_path, source_transactions=rows)
    assert [
        row.customer_id for row in incremental_extract(spark, source_dir).collect()
    ] == ["C002"]


def test_only_ascii_letters_spaces_and_tabs_are_normalised(spark):
    df = spark.createDataFrame([(" \tc1 ",), ("ç1\n",)], "customer_id string")
    assert [row[0] for row in df.select(normalise_id()).collect()] == ["C1", "ç1\n"]


def test_conform_reports_all_schema_mismatches(spark):
    df = spark.createDataFrame([], "customer_id string, amount string")
    with pytest.raises(
        SchemaMismatch, match="transaction_date is missing; amount is string"
    ):
        conform_to_schema(df, PAYMENT_SCHEMA, "input")


def test_conform_accepts_mixed_case_names_timestamp_ltz_and_extra_columns(spark):
    schema = "AMOUNT double, extra int, Customer_Id string, transaction_date timestamp"
    assert (
        conform_to_schema(
            spark.createDataFrame([], schema), PAYMENT_SCHEMA, "input"
        ).schema
        == PAYMENT_SCHEMA
    )
