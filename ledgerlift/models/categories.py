"""Predict categories for customers missing from the category mapping.

The classifier is Gaussian naive Bayes with variance pooled across categories. It stores a count,
mean and sum of squared deviations per category, from which one customer's contribution can be
subtracted exactly. A single aggregation therefore yields a leave-one-out model for every labelled
customer.
"""

import json
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    count,
    from_json,
    greatest,
    lit,
    map_entries,
    struct,
    transform,
    try_divide,
    try_element_at,
    var_pop,
    when,
)
from pyspark.sql.types import MapType

from ledgerlift.errors import InvalidArgument
from ledgerlift.functions.amounts import cap_to_finite
from ledgerlift.operators.extract import filter_valid_purchases
from ledgerlift.schemas import DOUBLE, LONG, STRING, build_schema
from ledgerlift.sources.files import CATEGORIES, PAYMENTS, read_tables
from ledgerlift.sources.scratch import materialize, resolve_work_dir
from ledgerlift.sources.sinks import OVERWRITE
from ledgerlift.sources.storage import join
from ledgerlift.sources.tables import ParquetTable

log = logging.getLogger(__name__)

CATEGORY_PREDICTION_SCHEMA = build_schema(
    customer_id=STRING,
    total_amount=DOUBLE,
    known_category=STRING,
    predicted_category=STRING,
)

_FEATURES = ("log_total", "log_count", "mean_log_amount")
_CLASS_STATS_SCHEMA = build_schema(
    size=LONG,
    **{
        f"{feature}_{stat}": DOUBLE
        for stat in ("mean", "spread")
        for feature in _FEATURES
    },
)
_MAX_CATEGORIES = 10_000
_MIN_VARIANCE = 1e-6


def predict_categories(
    transactions: DataFrame,
    categories: DataFrame,
    max_categories: int = _MAX_CATEGORIES,
) -> DataFrame:
    """Return the predicted category and any known category for each customer with purchases.

    The model is sent to every task, so more than `max_categories` labels raises `InvalidArgument`.
    """
    features_df = (
        filter_valid_purchases(transactions)
        .groupBy("customer_id")
        .agg(
            F.sum("amount").alias("total_amount"),
            F.log(cap_to_finite(F.sum("amount"))).alias("log_total"),
            F.log(count("*")).alias("log_count"),
            avg(F.log("amount")).alias("mean_log_amount"),
        )
    )
    labels = categories.selectExpr("customer_id", "customer_category AS known_category")
    customers = materialize(features_df.join(labels, "customer_id", "left"))
    class_stats = _compute_class_stats(
        customers.filter("known_category IS NOT NULL"), max_categories
    )
    stats_by_label = from_json(
        lit(json.dumps(class_stats)), MapType(STRING, _CLASS_STATS_SCHEMA)
    )
    best_class = array_max(transform(map_entries(stats_by_label), _log_posterior))
    return (
        customers.withColumn(
            "own", try_element_at(stats_by_label, col("known_category"))
        )
        .withColumns(
            {
                f"{feature}_pull": _leave_one_out_mean_shift(feature)
                for feature in _FEATURES
            }
        )
        .withColumns(
            {
                f"{feature}_variance": _pooled_variance(class_stats, feature)
                for feature in _FEATURES
            }
        )
        .withColumn("predicted_category", best_class["label"])
        .select(CATEGORY_PREDICTION_SCHEMA.names)
    )


def infer_customer_category(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    max_categories: int = _MAX_CATEGORIES,
) -> DataFrame:
    """Store predicted categories for customers with purchases and log leave-one-out accuracy."""
    table = ParquetTable(
        spark,
        join(resolve_work_dir(spark, work_dir), "proposed_categories"),
        CATEGORY_PREDICTION_SCHEMA,
    )
    sources = read_tables(spark, source_dir, PAYMENTS, CATEGORIES)
    predictions = predict_categories(*sources, max_categories)
    is_correct = (col("predicted_category") == col("known_category")).cast("int")
    metrics = table.write(
        predictions, OVERWRITE, accuracy=avg(is_correct), tested=count(is_correct)
    )
    log.info("accuracy %(accuracy)s on %(tested)d labelled customers", metrics)
    return table.read()


def _compute_class_stats(
    labelled_df: DataFrame, max_categories: int
) -> dict[str, dict]:
    """Compute each category's size, feature means and sums of squared deviations."""
    size = count("*")
    stats = struct(
        size.alias("size"),
        *[avg(feature).alias(f"{feature}_mean") for feature in _FEATURES],
        *[
            (var_pop(feature) * size).alias(f"{feature}_spread")
            for feature in _FEATURES
        ],
    )
    class_stats = (
        labelled_df.groupBy("known_category").agg(stats).take(max_categories + 1)
    )
    if len(class_stats) > max_categories:
        raise InvalidArgument(
            f"the map has more than max_categories = {max_categories} labels"
        )
    return {label: row.asDict() for label, row in class_stats}


def _leave_one_out_mean_shift(feature: str) -> Column:
    """Return how much including the current customer shifts its category's feature mean."""
    return try_divide(col(feature) - col(f"own.{feature}_mean"), col("own.size") - 1)


def _pooled_variance(class_stats: dict[str, dict], feature: str) -> Column:
    """Return the pooled within-category variance, excluding the current customer."""
    total_count = sum(stats["size"] for stats in class_stats.values())
    sum_of_squares = sum(stats[f"{feature}_spread"] for stats in class_stats.values())
    deviation = col(feature) - col(f"own.{feature}_mean")
    contribution = col(f"{feature}_pull") * deviation * col("own.size")
    remaining_count = total_count - col("own").isNotNull().cast("long")
    variance = try_divide(
        sum_of_squares - coalesce(contribution, lit(0.0)), remaining_count
    )
    return greatest(variance, lit(_MIN_VARIANCE))


def _log_posterior(entry: Column) -> Column:
    """Return a category's unnormalised log posterior as a `(score, label)` struct.

    The result is null if no other customer belongs to the category.
    """
    label, stats = entry["key"], entry["value"]
    is_own_category = label.eqNullSafe(col("known_category"))
    remaining_count = stats["size"] - is_own_category.cast("int")
    score = F.log(remaining_count)
    for feature in _FEATURES:
        mean = stats[f"{feature}_mean"] - when(
            is_own_category, col(f"{feature}_pull")
        ).otherwise(0.0)
        score -= (col(feature) - mean) ** 2 / (2 * col(f"{feature}_variance"))
    return when(remaining_count > 0, struct(score.alias("score"), label.alias("label")))
