"""Revenue by category, customer and cohort.

Each report first aggregates purchases per customer, or per customer and month. Map-side partial
aggregation reduces the rows for hot keys before any shuffle or join.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    count_if,
    date_format,
    desc,
    grouping,
    months_between,
    when,
)

from ledgerlift.functions.amounts import CENTS_LIMIT, to_cents
from ledgerlift.functions.dates import DEFAULT_BATCH_DATE, DateLike, truncate_to_month
from ledgerlift.operators.categories import totals_with_category
from ledgerlift.operators.extract import (
    get_active_customer_ids,
    is_in_batch,
    filter_valid_purchases,
)
from ledgerlift.operators.ranking import top_n_per_group
from ledgerlift.sources.files import ACCOUNTS, CATEGORIES, PAYMENTS, read_tables

SUBTOTAL = "ALL"


def revenue_rollup(transactions: DataFrame, categories: DataFrame) -> DataFrame:
    """Aggregate purchases, exact customer counts and revenue by month and category, with subtotals."""
    monthly = _with_first_month(
        _group_by_customer_month(filter_valid_purchases(transactions)).agg(
            F.count("*").alias("purchases"), F.sum("amount").alias("amount")
        )
    )
    month_category_totals = (
        totals_with_category(monthly, categories)
        .groupBy("transaction_month", "customer_category")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum("amount").alias("amount"),
            F.count("*").alias("buyers"),
            count_if(col("transaction_month") == col("first_month")).alias("newcomers"),
        )
    )
    by_month = grouping("transaction_month") == 0
    by_category = grouping("customer_category") == 0
    grain = (
        when(by_month & by_category, "month_category")
        .when(by_month, "month")
        .when(by_category, "category")
        .otherwise("total")
    )
    # Each customer is new in exactly one month, so totals across months need no distinct count.
    cubed = month_category_totals.cube("transaction_month", "customer_category").agg(
        grain.alias("grain"),
        F.sum("purchases").alias("purchase_count"),
        when(by_month, F.sum("buyers"))
        .otherwise(F.sum("newcomers"))
        .alias("customer_count"),
        F.sum("amount").alias("total_amount"),
    )
    return cubed.select(
        "grain",
        date_format("transaction_month", "yyyy-MM").alias("report_month"),
        "customer_category",
        "purchase_count",
        "customer_count",
        "total_amount",
    ).fillna(SUBTOTAL)


def spend_per_customer(
    transactions: DataFrame,
    customers: DataFrame,
    categories: DataFrame,
    batch_date: DateLike | None = None,
) -> DataFrame:
    """Compute lifetime totals for each active customer.

    Customers with no purchase on or after `batch_date` are flagged as `dormant`.
    """
    totals = (
        filter_valid_purchases(transactions)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("purchase_count"),
            F.sum("amount").alias("total_amount"),
            F.min("transaction_date").alias("first_purchase"),
            F.max("transaction_date").alias("last_purchase"),
            (~bool_or(is_in_batch(batch_date))).alias("dormant"),
        )
    )
    return (
        totals_with_category(get_active_customer_ids(customers), categories)
        .join(totals, "customer_id", "left")
        .fillna({"purchase_count": 0, "total_amount": 0.0, "dormant": True})
    )


def top_spenders(
    transactions: DataFrame, categories: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top `count` customers by spend per month and category, breaking ties by lowest id."""
    spend = _group_by_customer_month(
        filter_valid_purchases(transactions, below=CENTS_LIMIT)
    ).agg(F.sum(to_cents()).alias("spend_cents"))
    group_cols = ["transaction_month", "customer_category"]
    order_by = [desc("spend_cents"), asc("customer_id")]
    top = top_n_per_group(
        totals_with_category(spend, categories), group_cols, order_by, count
    )
    return top.select(
        *group_cols, col("position").alias("spend_rank"), "customer_id", "spend_cents"
    )


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly buyer counts and retention for cohorts defined by first purchase month."""
    customer_months = _group_by_customer_month(
        filter_valid_purchases(transactions)
    ).count()
    months_since = months_between("transaction_month", "first_month").cast("int")
    buyers = (
        _with_first_month(customer_months)
        .groupBy(
            col("first_month").alias("cohort_month"), months_since.alias("months_since")
        )
        .agg(F.count("*").alias("buyers"))
    )
    cohort_size = F.max("buyers").over(Window.partitionBy("cohort_month"))
    return buyers.withColumns(
        {"cohort_size": cohort_size, "retention": col("buyers") / cohort_size}
    )


def category_revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report revenue, purchases and customers by month and category, with subtotals."""
    return revenue_rollup(*read_tables(spark, source_dir, PAYMENTS, CATEGORIES))


def customer_spend_summary(
    spark: SparkSession, source_dir: str, batch_date: str = DEFAULT_BATCH_DATE
) -> DataFrame:
    """Summarise each active customer's purchases and flag dormant customers."""
    sources = read_tables(spark, source_dir, PAYMENTS, ACCOUNTS, CATEGORIES)
    return spend_per_customer(*sources, batch_date)


def top_customers_per_category(
    spark: SparkSession, source_dir: str, count: int = 10
) -> DataFrame:
    """List the top customers by spend in each month and category."""
    return top_spenders(*read_tables(spark, source_dir, PAYMENTS, CATEGORIES), count)


def monthly_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly customer retention by first-purchase cohort."""
    return cohort_retention(PAYMENTS.read(spark, source_dir))


def _group_by_customer_month(purchases: DataFrame):
    return purchases.groupBy(
        "customer_id", truncate_to_month("transaction_date").alias("transaction_month")
    )


def _with_first_month(monthly: DataFrame) -> DataFrame:
    """Add each customer's first purchase month.

    Each window partition holds only one row per month, regardless of purchase volume.
    """
    first_month = F.min("transaction_month").over(Window.partitionBy("customer_id"))
    return monthly.withColumn("first_month", first_month)
