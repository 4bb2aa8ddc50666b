"""Customer tier assignment based on spend."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.functions.amounts import CENTS_LIMIT, to_cents
from ledgerlift.functions.dates import DEFAULT_BATCH_DATE, DateLike
from ledgerlift.operators.categories import totals_with_category
from ledgerlift.operators.extract import is_in_batch, filter_valid_purchases
from ledgerlift.operators.ranking import with_descending_rank
from ledgerlift.schemas import LONG, STRING, build_schema
from ledgerlift.sources.files import CATEGORIES, PAYMENTS, read_tables
from ledgerlift.sources.scratch import materialize, resolve_work_dir
from ledgerlift.sources.sinks import OVERWRITE
from ledgerlift.sources.storage import join
from ledgerlift.sources.tables import ParquetTable

SPEND_TIER_SCHEMA = build_schema(
    customer_id=STRING,
    spend_cents=LONG,
    spend_rank=LONG,
    new_category=STRING,
    previous_category=STRING,
)


def assign_spend_tiers(
    transactions: DataFrame, categories: DataFrame, batch_date: DateLike | None = None
) -> DataFrame:
    """Assign tiers by spend since `batch_date`: top 10% Gold, next 20% Silver, the rest Bronze."""
    spend_df = (
        filter_valid_purchases(transactions, below=CENTS_LIMIT)
        .filter(is_in_batch(batch_date))
        .groupBy("customer_id")
        .agg(F.sum(to_cents()).alias("spend_cents"))
    )
    spend_with_category_df = materialize(totals_with_category(spend_df, categories))
    return with_descending_rank(spend_with_category_df, "spend_cents").selectExpr(
        "customer_id",
        "spend_cents",
        "rank AS spend_rank",
        """CASE WHEN 10 * rank <= ranked_rows THEN 'Gold'
                WHEN 10 * rank <= 3 * ranked_rows THEN 'Silver'
                ELSE 'Bronze' END AS new_category""",
        "customer_category AS previous_category",
    )


def rebuild_category_map(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    batch_date: str = DEFAULT_BATCH_DATE,
) -> DataFrame:
    """Write each customer's spend-based tier alongside their manually maintained category."""
    uri = join(resolve_work_dir(spark, work_dir), "earned_categories")
    table = ParquetTable(spark, uri, SPEND_TIER_SCHEMA)
    sources = read_tables(spark, source_dir, PAYMENTS, CATEGORIES)
    table.write(assign_spend_tiers(*sources, batch_date), OVERWRITE)
    return table.read()
