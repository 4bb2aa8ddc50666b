"""Customer segmentation by purchase behaviour."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    lit,
    log1p,
    stddev_pop,
    struct,
    unix_date,
)

from ledgerlift.functions.amounts import cap_to_finite
from ledgerlift.functions.dates import truncate_to_day
from ledgerlift.operators.extract import filter_valid_purchases
from ledgerlift.sources.files import PAYMENTS
from ledgerlift.sources.scratch import ScratchCopy

_FEATURES = ("recency_days", "purchase_count", "mean_amount")
_MAX_KMEANS_RUNS = 5


def segments(transactions: DataFrame, count: int = 5, seed: int = 0) -> DataFrame:
    """Cluster customers with k-means on standardised logs of recency, frequency and mean amount."""
    rfm_df = (
        filter_valid_purchases(transactions)
        .groupBy("customer_id")
        .agg(
            F.max(unix_date(truncate_to_day("transaction_date"))).alias("last_day"),
            F.count("*").alias("purchase_count"),
            cap_to_finite(avg("amount")).alias("mean_amount"),
        )
    )
    scratch = ScratchCopy(rfm_df, customers=F.count("*"), today=F.max("last_day"))
    recency = lit(scratch.metrics["today"]).cast("int") - col("last_day")
    customers = scratch.discard_on_exit().rows.withColumn("recency_days", recency)
    if not scratch.metrics["customers"]:
        return customers.select("customer_id", *_FEATURES, lit(0).alias("segment"))

    features_df = _with_standardised_features(customers)
    model = _fit_kmeans(
        features_df,
        count,
        seed,
        good_cost=scratch.metrics["customers"] * len(_FEATURES) / 2,
    )
    return model.transform(features_df).select("customer_id", *_FEATURES, "segment")


def customer_segments(
    spark: SparkSession, source_dir: str, count: int = 5
) -> DataFrame:
    """Group customers into behavioural segments, a learned alternative to fixed categories."""
    return segments(PAYMENTS.read(spark, source_dir), count)


def _with_standardised_features(customers: DataFrame) -> DataFrame:
    log_features = [log1p(name) for name in _FEATURES]
    stats = customers.agg(
        *[struct(avg(x), stddev_pop(x)) for x in log_features]
    ).first()
    scaled = [
        (x - mean) / sd if sd else lit(0.0)
        for x, (mean, sd) in zip(log_features, stats)
    ]
    return customers.withColumn("features", array_to_vector(array(scaled)))


def _fit_kmeans(
    features_df: DataFrame, count: int, seed: int, good_cost: float
) -> KMeansModel:
    """Fit k-means with random restarts and return the model with the lowest training cost.

    Stops early at `good_cost`, which the caller sets to half the total variance.
    """
    kmeans = KMeans(
        k=count, maxIter=100, tol=0.01, solver="row", predictionCol="segment"
    )
    models = []
    for attempt in range(_MAX_KMEANS_RUNS):
        models.append(kmeans.setSeed(seed + attempt).fit(features_df))
        if models[-1].summary.trainingCost <= good_cost:
            break
    return min(models, key=lambda model: model.summary.trainingCost)
