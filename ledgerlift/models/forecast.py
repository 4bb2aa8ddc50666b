"""Transaction volume forecasting for upcoming loads."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    map_keys,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from ledgerlift.errors import InvalidArgument
from ledgerlift.functions.dates import DateLike, truncate_to_day, parse_batch_date
from ledgerlift.operators.categories import totals_with_category
from ledgerlift.sources.files import CATEGORIES, PAYMENTS, read_tables

_HISTORY_WEEKS = 8


def forecast_volume(
    transactions: DataFrame,
    categories: DataFrame,
    start: DateLike,
    horizon_days: int = 28,
    history_weeks: int = _HISTORY_WEEKS,
) -> DataFrame:
    """Return forecast and actual row counts per category for each day from `start`.

    Each category's weekly volume is distributed using day-of-week seasonality pooled across all
    categories. Both are estimated from interquartile means over the `history_weeks` before
    `start`, making them robust to spikes and outages. Forecasts are clamped to the interquartile
    range in case a category's seasonality differs from the pooled pattern.
    """
    if history_weeks < 1:
        raise InvalidArgument(f"history_weeks must be at least 1, got {history_weeks}")
    start_date = lit(parse_batch_date(start))
    daily_counts = _compute_daily_counts(
        transactions, categories, start_date, -7 * history_weeks, horizon_days
    )

    is_history = col("offset") < 0
    trim_count = history_weeks // 4
    sorted_history = sort_array(collect_list(when(is_history, col("actual_rows"))))
    weekday_counts = daily_counts.groupBy(
        "customer_category", pmod("offset", 7).alias("weekday")
    ).agg(
        F.slice(sorted_history, trim_count + 1, history_weeks - 2 * trim_count).alias(
            "usual"
        ),
        collect_list(when(~is_history, struct("offset", "actual_rows"))).alias(
            "coming"
        ),
    )

    trimmed_mean = aggregate("usual", lit(0.0), lambda acc, x: acc + x) / size("usual")
    category_window = Window.partitionBy("customer_category")
    pooled_df = weekday_counts.withColumn(
        "pooled", F.sum(trimmed_mean).over(Window.partitionBy("weekday"))
    )
    weekday_share = try_divide("pooled", F.sum("pooled").over(category_window))
    seasonal_estimate = F.sum(trimmed_mean).over(category_window) * weekday_share
    forecast = least(
        greatest(seasonal_estimate, array_min("usual")), array_max("usual")
    )
    forecast_df = pooled_df.select(
        "customer_category", forecast.alias("forecast_rows"), inline("coming")
    )
    return forecast_df.select(
        date_add(start_date, "offset").alias("transaction_day"),
        "customer_category",
        "actual_rows",
        "forecast_rows",
    )


def daily_volume_forecast(
    spark: SparkSession,
    source_dir: str,
    start: str = "2025-06-01",
    horizon_days: int = 28,
    history_weeks: int = _HISTORY_WEEKS,
) -> DataFrame:
    """Forecast daily transaction counts per category (four weeks by default) to size loads."""
    sources = read_tables(spark, source_dir, PAYMENTS, CATEGORIES)
    return forecast_volume(*sources, start, horizon_days, history_weeks)


def _compute_daily_counts(
    transactions: DataFrame,
    categories: DataFrame,
    start_date: Column,
    min_offset: int,
    horizon_days: int,
) -> DataFrame:
    """Return zero-filled row counts per day `offset` for categories seen before `start_date`."""
    end_time = date_add(start_date, horizon_days).cast("timestamp_ntz")
    # Bucket older rows into one offset: they are only needed to show that their category exists.
    offset = greatest(
        datediff(truncate_to_day("transaction_date"), start_date), lit(min_offset - 1)
    )
    filtered_df = transactions.filter(col("transaction_date") < end_time)
    customer_counts = filtered_df.groupBy("customer_id", offset.alias("offset")).count()
    series_df = (
        totals_with_category(customer_counts, categories)
        .groupBy("customer_category", "offset")
        .agg(F.sum("count").alias("count"))
        .groupBy("customer_category")
        .agg(map_from_entries(collect_list(struct("offset", "count"))).alias("counts"))
        .filter(array_min(map_keys("counts")) < 0)
    )
    all_offsets = explode(sequence(lit(min_offset), lit(horizon_days - 1)))
    return series_df.withColumn("offset", all_offsets).selectExpr(
        "customer_category",
        "offset",
        "coalesce(try_element_at(counts, offset), 0) AS actual_rows",
    )
