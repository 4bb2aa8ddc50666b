"""Impute missing transaction amounts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    percentile_approx,
    var_pop,
    var_samp,
    when,
)

from ledgerlift.functions.amounts import is_revenue
from ledgerlift.functions.dates import timestamp_literal
from ledgerlift.operators.extract import filter_loaded_before
from ledgerlift.operators.skew import join_dimension
from ledgerlift.schemas import DOUBLE, TRANSACTION_SCHEMA, build_schema
from ledgerlift.sources.files import TRANSACTIONS
from ledgerlift.sources.scratch import ScratchCopy, resolve_work_dir
from ledgerlift.sources.sinks import OVERWRITE
from ledgerlift.sources.storage import join
from ledgerlift.sources.tables import ParquetTable

log = logging.getLogger(__name__)

# A single task merges all quantile sketches for the global median, so keep them small.
_GLOBAL_MEDIAN_ACCURACY = 500


class AmountBaselineModel:
    """Predicts amounts from each customer's median log amount, shrunk towards the global median.

    The shrinkage strength is estimated as the ratio of within-customer to between-customer
    variance and acts as a pseudo-count of purchases. It matters only for customers with little
    history.
    """

    def __init__(self, train_df: DataFrame):
        log_amounts = train_df.filter(is_revenue()).select(
            "customer_id", F.log("amount").alias("x")
        )
        self.overall = log_amounts.agg(
            percentile_approx("x", 0.5, _GLOBAL_MEDIAN_ACCURACY)
        ).first()[0]
        median_bounds = percentile_approx("x", [0.499, 0.501])
        customer_stats = (
            log_amounts.filter(col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(
                count("*").alias("seen"),
                ((median_bounds[0] + median_bounds[1]) / 2).alias("level"),
                var_samp("x").alias("variance"),
            )
        )
        scratch = ScratchCopy(
            customer_stats, within=avg("variance"), between=var_pop("level")
        )
        within_var = scratch.metrics["within"]
        between_var = scratch.metrics["between"]
        self.pull = within_var / between_var if within_var and between_var else 0.0
        self.levels = scratch.discard_on_exit().rows.drop("variance")

    def predict(self, transactions: DataFrame) -> DataFrame:
        """Add `predicted_amount`, which is null only if there was no usable training data."""
        global_median = lit(self.overall).cast("double")
        weight = col("seen") / (col("seen") + self.pull)
        log_prediction = coalesce(
            weight * col("level") + (1 - weight) * global_median, global_median
        )
        return join_dimension(transactions, self.levels, "customer_id", "left").select(
            *transactions.columns, exp(log_prediction).alias("predicted_amount")
        )


def impute_missing_amounts(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    train_before: str = "2025-05-01",
) -> DataFrame:
    """Predict amounts for rows with a null amount and for a holdout set.

    The holdout set contains rows loaded on or after `train_before`. Logs its mean absolute error
    on the log scale.
    """
    transactions = TRANSACTIONS.read(spark, source_dir)
    model = AmountBaselineModel(filter_loaded_before(transactions, train_before))
    needs_prediction = col("amount").isNull() | (
        col("loaded_at") >= timestamp_literal(train_before)
    )
    predictions = model.predict(
        transactions.filter(needs_prediction).select(TRANSACTION_SCHEMA.names)
    )

    uri = join(resolve_work_dir(spark, work_dir), "predicted_amounts")
    table = ParquetTable(
        spark, uri, build_schema(TRANSACTION_SCHEMA, predicted_amount=DOUBLE)
    )
    abs_log_error = when(
        is_revenue(), F.abs(F.log("predicted_amount") - F.log("amount"))
    )
    metrics = table.write(
        predictions, OVERWRITE, error=avg(abs_log_error), tested=count(abs_log_error)
    )
    log.info("mean absolute log error %(error)s on %(tested)d later arrivals", metrics)
    return table.read()
