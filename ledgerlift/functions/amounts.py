"""Column expressions for validating, converting and aggregating monetary amounts."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, isnan, least, lit, when

# Amounts at or above this limit are data entry errors, and summing them as cents could overflow.
CENTS_LIMIT = 1e9

_DECIMAL_PATTERN = r"\A-?[0-9]{1,15}(\.[0-9]{1,15})?\z"


def is_positive(col_name: str = "amount") -> Column:
    """Check whether the amount is positive under Spark's ordering, where NaN sorts highest.

    NaN is checked explicitly because Parquet statistics exclude it: with only `> 0`, predicate
    pushdown could skip a row group whose only matching values are NaN.
    """
    return col(col_name).isNotNull() & ((col(col_name) > 0) | isnan(col_name))


def is_finite(col_name: str = "amount") -> Column:
    """Check whether the amount is neither NaN nor infinite. Returns null for null input."""
    return F.abs(col_name) < float("inf")


def is_revenue(col_name: str = "amount", below: float = float("inf")) -> Column:
    """Check whether the amount is valid revenue: positive and less than `below`."""
    return (col(col_name) > 0) & (col(col_name) < below)


def finite_sum(col_name: str = "amount") -> Column:
    """Sum the finite values, returning 0 if there are none."""
    return coalesce(F.sum(when(is_finite(col_name), col(col_name))), lit(0.0))


def cap_to_finite(total: Column) -> Column:
    """Cap a sum of positive amounts at the largest finite double in case it overflowed."""
    return least(total, lit(sys.float_info.max))


def not_null_flag(col_name: str = "amount") -> Column:
    """Return 1 if the amount is not null, otherwise 0."""
    return col(col_name).isNotNull().cast("int")


def to_cents(col_name: str = "amount") -> Column:
    """Convert a positive amount to integer cents, rounding half up, so that sums are exact."""
    scaled = col(col_name) * 100
    return floor(scaled) + (scaled - floor(scaled) >= 0.5).cast("long")


def parse_strict_amount(text: Column) -> Column:
    """Parse a plain decimal string. Returns null for exponents, whitespace, `NaN`, etc."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
