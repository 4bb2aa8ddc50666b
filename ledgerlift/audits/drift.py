"""Detect drift in the amount distribution, such as after a unit or currency error."""

from itertools import pairwise
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count_if,
    lit,
    log,
    when,
    zip_with,
)

from ledgerlift.functions.dates import truncate_to_month
from ledgerlift.operators.extract import filter_valid_purchases
from ledgerlift.sources.files import PAYMENTS
from ledgerlift.sources.scratch import materialize

AMOUNT_BIN_EDGES = (0, 5, 10, 20, 50, 100, 200, 500, 1000, float("inf"))

# Conventional thresholds for the population stability index (PSI).
MODERATE_SHIFT, MAJOR_SHIFT = 0.1, 0.25


def compute_monthly_psi(transactions: DataFrame) -> DataFrame:
    """Compute the PSI of each month's amounts against the previous month."""
    monthly = materialize(
        _compute_bin_proportions(filter_valid_purchases(transactions))
    )
    previous_month = monthly.selectExpr(
        "add_months(transaction_month, 1) AS transaction_month",
        "shares AS shares_before",
    )
    psi_terms = zip_with(
        "shares", "shares_before", lambda curr, prev: (curr - prev) * log(curr / prev)
    )
    psi = aggregate(psi_terms, lit(0.0), add)
    verdict = (
        when(psi.isNull(), "no_baseline")
        .when(psi >= MAJOR_SHIFT, "major_shift")
        .when(psi >= MODERATE_SHIFT, "moderate_shift")
        .otherwise("stable")
    )
    return monthly.join(previous_month, "transaction_month", "left").select(
        "transaction_month",
        "purchase_count",
        psi.alias("stability_index"),
        verdict.alias("verdict"),
    )


def amount_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag months whose amount distribution has drifted from the previous month."""
    return compute_monthly_psi(PAYMENTS.read(spark, source_dir))


def _compute_bin_proportions(purchases: DataFrame) -> DataFrame:
    """Compute monthly amount bin proportions, with additive smoothing of 0.5 to avoid log(0)."""
    amount, total = col("amount"), F.count("*")
    bin_counts = [
        count_if((amount >= low) & (amount < high))
        for low, high in pairwise(AMOUNT_BIN_EDGES)
    ]
    proportions = array(
        [(count + 0.5) / (total + len(bin_counts) / 2) for count in bin_counts]
    )
    return purchases.groupBy(
        truncate_to_month("transaction_date").alias("transaction_month")
    ).agg(total.alias("purchase_count"), proportions.alias("shares"))
