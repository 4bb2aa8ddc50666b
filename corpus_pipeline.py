"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve
their input columns, including extra ones, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ledgerlift.llm import (
    drop_contaminated,
    drop_near_duplicates,
    drop_toxic,
    redact_secrets,
)
from ledgerlift.llm.queries import read_table, fit_training_lexicon, training_pieces
from ledgerlift.sources.scratch import ScratchCopy


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring >= 0.5 on a lexicon fitted to `labels`. Keep null and empty texts."""
    return drop_toxic(
        docs, fit_training_lexicon(docs, read_table(spark, sf_dir, "labels"))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per SimHash group. Null and empty texts form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from `benchmark`. Keep null and empty texts."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def with_secrets_redacted(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact secrets and recompute `n_chars` (null for null text). No rows are dropped."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed sequence pieces with their ids. Null or empty text yields only the end id."""
    return training_pieces(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_leaks),
    ("secret_scans", with_secrets_redacted),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        stage_output = ScratchCopy(stage(spark, docs, sf_dir)).discard_on_exit()
        if previous_output:
            previous_output.discard()
        docs = stage_output.rows
        previous_output = stage_output
    return docs
