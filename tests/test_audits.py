"""Test that audits detect injected data quality issues. All rows are synthetic."""

from ledgerlift import audits
from tests import odd_tables
from tests.comparison import assert_same_rows
from tests.odd_tables import NAN, at


def test_amount_drift_flags_month_in_cents_as_major_shift(spark, tmp_path):
    scale_factors = {
        "2025-01-05": 1,
        "2025-02-05": 1,
        "2025-03-05": 100,
        "2025-05-05": 1,
    }
    rows = [
        (n, "A", at(day), float(n * factor), at(day))
        for day, factor in scale_factors.items()
        for n in range(1, 80)
    ]
    drift_df = audits.amount_drift(
        spark, odd_tables.write(tmp_path, source_transactions=rows)
    )
    verdicts = [row.verdict for row in sorted(drift_df.collect())]
    assert verdicts == ["no_baseline", "stable", "major_shift", "no_baseline"]


def test_distinguishes_duplicates_from_restatements(spark, tmp_path):
    first_day = at("2025-01-01")
    second_day = at("2025-01-02")
    rows = [
        (1, "A", first_day, 5.0, first_day),
        (2, None, None, NAN, first_day),
        (2, None, None, NAN, second_day),
        (3, "A", first_day, 0.0, first_day),
        (3, "a", first_day, -0.0, first_day),
        (4, "A", first_day, 5.0, first_day),
        (4, "A", second_day, None, second_day),
    ]
    source_dir = odd_tables.write(tmp_path, source_transactions=rows)
    expected = [
        (2, 2, first_day, second_day, False, False, False),
        (3, 2, first_day, first_day, True, False, False),
        (4, 2, first_day, second_day, False, True, True),
    ]
    assert_same_rows(audits.redelivered_transactions(spark, source_dir), expected)
