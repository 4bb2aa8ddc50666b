"""Customer churn prediction."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    when,
)

from ledgerlift.functions.dates import DateLike, truncate_to_day, parse_batch_date
from ledgerlift.operators.extract import filter_valid_purchases
from ledgerlift.sources.files import PAYMENTS
from ledgerlift.sources.scratch import ScratchCopy

_ACTIVITY_DAYS = (30, 90, 180)


def compute_churn_scores(
    transactions: DataFrame, cutoff: DateLike, horizon_days: int
) -> DataFrame:
    """Estimate the probability of no purchase in `horizon_days` for customers known at `cutoff`.

    A logistic regression is trained on a snapshot from one horizon earlier, whose labels are fully
    observed by the cutoff. `lapsed` is the actual outcome and is not used to compute the score.
    """
    scoring_cutoff = parse_batch_date(cutoff)
    train_cutoff = scoring_cutoff - timedelta(days=horizon_days)
    customers = (
        filter_valid_purchases(transactions)
        .groupBy("customer_id")
        .agg(
            _recency(scoring_cutoff).alias("recency_days"),
            _is_churned(scoring_cutoff, horizon_days).alias("lapsed"),
            _activity_features(scoring_cutoff).alias("behaviour"),
            when(
                _recency(train_cutoff) > 0, _is_churned(train_cutoff, horizon_days)
            ).alias("lapsed_earlier"),
            _activity_features(train_cutoff).alias("earlier_behaviour"),
        )
        .filter(col("recency_days").isNotNull())
    )
    label = col("lapsed_earlier")
    scratch = ScratchCopy(customers, both_outcomes=bool_or(label) & ~bool_and(label))
    customers = scratch.discard_on_exit().rows

    if scratch.metrics["both_outcomes"]:
        train_df = customers.filter(label.isNotNull()).select(
            array_to_vector(col("earlier_behaviour")).alias("features"),
            label.cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df)
        terms = [
            col("behaviour")[i] * float(coef)
            for i, coef in enumerate(model.coefficients)
        ]
        score = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    else:
        # Training requires both classes, so fall back to a score that increases with inactivity.
        score = col("recency_days") / (col("recency_days") + horizon_days)
    return customers.select(
        "customer_id", "recency_days", "lapsed", score.alias("lapse_score")
    )


def customer_lapse_scores(
    spark: SparkSession,
    source_dir: str,
    cutoff: str = "2025-04-01",
    horizon_days: int = 91,
) -> DataFrame:
    """Score each customer's churn risk after the cutoff, over one quarter by default."""
    return compute_churn_scores(PAYMENTS.read(spark, source_dir), cutoff, horizon_days)


def _days_before(cutoff: date) -> Column:
    return datediff(lit(cutoff), truncate_to_day("transaction_date"))


def _recency(cutoff: date) -> Column:
    age_days = _days_before(cutoff)
    return F.min(when(age_days > 0, age_days))


def _is_churned(cutoff: date, horizon_days: int) -> Column:
    return ~bool_or(_days_before(cutoff).between(1 - horizon_days, 0))


def _activity_features(cutoff: date) -> Column:
    """Return log recency and purchase counts. Fixed lookbacks keep cutoffs comparable."""
    age_days = _days_before(cutoff)
    purchase_counts = [count_if(age_days.between(1, days)) for days in _ACTIVITY_DAYS]
    return array([log1p(feature) for feature in (_recency(cutoff), *purchase_counts)])
