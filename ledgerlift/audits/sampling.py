"""Stratified sampling for manual audits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    lit,
    log2,
    shiftrightunsigned,
    when,
    xxhash64,
)

from ledgerlift.functions.amounts import not_null_flag
from ledgerlift.operators.categories import with_category
from ledgerlift.operators.ranking import top_n_per_group
from ledgerlift.schemas import TRANSACTION_SCHEMA
from ledgerlift.sources.files import CATEGORIES, PAYMENTS_WITH_ID, read_tables
from ledgerlift.sources.scratch import ScratchCopy

_STRATUM_COLUMNS = ["customer_category", "is_valid"]


def stratified_sample(
    transactions: DataFrame,
    categories: DataFrame,
    per_stratum: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Sample `per_stratum` distinct transactions per category and validity flag, or all if fewer.

    Rows with the lowest seeded hash are selected, so every row in a stratum is equally likely,
    and the sample depends on the seed but not on the order or partitioning of the input.

    To avoid sorting the full population, a first pass counts hashes by bit length. This gives an
    exact bit-length cutoff, and only the candidates within it are ranked.
    """
    row_hash = shiftrightunsigned(xxhash64(lit(seed), *TRANSACTION_SCHEMA.names), 1)
    sampling_columns = {
        "is_valid": not_null_flag(),
        "ticket": row_hash,
        "digits": ceil(log2(row_hash + 1.0)),
    }
    categorised = with_category(
        transactions.select(TRANSACTION_SCHEMA.names), categories
    )
    population = categorised.distinct().withColumns(sampling_columns)

    stratum_stats = ScratchCopy(
        _compute_stratum_stats(population, per_stratum), digits=F.max("digits")
    ).discard_on_exit()
    candidates = population.filter(
        col("digits") <= lit(stratum_stats.metrics["digits"])
    )
    order_by = [asc(name) for name in ("ticket", *TRANSACTION_SCHEMA.names)]
    sample = top_n_per_group(candidates, _STRATUM_COLUMNS, order_by, per_stratum)
    return sample.join(stratum_stats.rows, _STRATUM_COLUMNS).select(
        *TRANSACTION_SCHEMA.names, *_STRATUM_COLUMNS, "stratum_rows"
    )


def stratified_audit_sample(
    spark: SparkSession, source_dir: str, per_stratum: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of valid and invalid transactions from every category."""
    sources = read_tables(spark, source_dir, PAYMENTS_WITH_ID, CATEGORIES)
    return stratified_sample(*sources, per_stratum, seed)


def _compute_stratum_stats(population: DataFrame, per_stratum: int) -> DataFrame:
    """Return each stratum's row count and the maximum bit length (`digits`) of a sampled hash."""
    bit_length_counts = population.groupBy(*_STRATUM_COLUMNS, "digits").count()
    preceding_count = F.sum("count").over(
        Window.partitionBy(_STRATUM_COLUMNS).orderBy("digits")
    ) - col("count")
    return (
        bit_length_counts.withColumn("drawn", preceding_count < per_stratum)
        .groupBy(_STRATUM_COLUMNS)
        .agg(
            F.sum("count").alias("stratum_rows"),
            F.max(when(col("drawn"), col("digits"))).alias("digits"),
        )
    )
