"""Arrival delay and daily volume audits for source transactions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, explode, when

from ledgerlift.functions.dates import truncate_to_day, date_sequence, truncate_to_month
from ledgerlift.sources.files import PAYMENTS_WITH_LOAD_TIME
from ledgerlift.sources.scratch import materialize


def compute_arrival_delays(transactions: DataFrame) -> DataFrame:
    """Return the row count and cumulative arrival share per transaction month and delay in days."""
    delay = datediff(truncate_to_day("loaded_at"), truncate_to_day("transaction_date"))
    histogram = (
        transactions.filter(col("transaction_date").isNotNull())
        .groupBy(
            truncate_to_month("transaction_date").alias("transaction_month"),
            delay.alias("delay_days"),
        )
        .agg(count("*").alias("row_count"))
    )
    month_window = Window.partitionBy("transaction_month")
    cumulative_count = F.sum("row_count").over(month_window.orderBy("delay_days"))
    return histogram.withColumn(
        "arrived_share", cumulative_count / F.sum("row_count").over(month_window)
    )


def detect_volume_anomalies(
    transactions: DataFrame, baseline_days: int = 28, factor: float = 2.0
) -> DataFrame:
    """Compare each load day's row count, including empty days, with the trailing median."""
    daily_counts = materialize(
        transactions.groupBy(truncate_to_day("loaded_at").alias("load_day")).agg(
            count("*").alias("row_count"),
            count_if(col("amount").isNull()).alias("invalid_count"),
        )
    )
    date_spine = daily_counts.selectExpr(
        "explode(sequence(min(load_day), max(load_day))) AS load_day"
    )
    filled_counts = date_spine.join(daily_counts, "load_day", "left").fillna(0)

    # Explode each day's counts to that day and to every later day whose baseline includes it.
    window_rows = filled_counts.withColumnRenamed("load_day", "counted_day").withColumn(
        "load_day", explode(date_sequence(col("counted_day"), baseline_days + 1))
    )
    is_current_day = col("counted_day") == col("load_day")
    median = F.median(when(~is_current_day, col("row_count")))
    with_baseline = window_rows.groupBy("load_day").agg(
        F.max(when(is_current_day, col("row_count"))).alias("row_count"),
        F.max(when(is_current_day, col("invalid_count"))).alias("invalid_count"),
        when(count_if(~is_current_day) == baseline_days, median).alias("baseline"),
    )
    verdict = (
        when(col("baseline").isNull(), "no_baseline")
        .when(col("row_count") > col("baseline") * factor, "high")
        .when(col("row_count") < col("baseline") / factor, "low")
        .otherwise("normal")
    )
    return with_baseline.filter(col("row_count").isNotNull()).withColumn(
        "verdict", verdict
    )


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report arrival delays to help choose the lookback period for a batch date."""
    return compute_arrival_delays(PAYMENTS_WITH_LOAD_TIME.read(spark, source_dir))


def load_volume_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag load days whose row count is more than twice or less than half the baseline."""
    return detect_volume_anomalies(PAYMENTS_WITH_LOAD_TIME.read(spark, source_dir))
