"""Streaming join of corrections to the transactions they correct."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlift.functions.dates import hours_interval
from ledgerlift.operators.skew import join_dimension
from ledgerlift.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from ledgerlift.sources.files import CORRECTIONS, TRANSACTIONS
from ledgerlift.sources.tables import ParquetTable
from ledgerlift.streaming.history import TransactionHistory
from ledgerlift.streaming.runner import TriggerConfig, StreamJob, batch_load_name

DELIVERY_SCHEMA = build_schema(
    transaction_id=LONG, customer_id=STRING, amount=DOUBLE, loaded_at=TIMESTAMP
)
CORRECTION_SCHEMA = build_schema(
    correction_id=LONG,
    transaction_id=LONG,
    change_type=STRING,
    amount=DOUBLE,
    corrected_at=TIMESTAMP,
)
MATCH_SCHEMA = build_schema(
    correction_id=LONG,
    transaction_id=LONG,
    change_type=STRING,
    customer_id=STRING,
    old_amount=DOUBLE,
    new_amount=DOUBLE,
    loaded_at=TIMESTAMP,
    corrected_at=TIMESTAMP,
)
MATCH_WINDOW_HOURS = 168


def match_corrections(deliveries: DataFrame, corrections: DataFrame) -> DataFrame:
    """Join each correction to its transaction's deliveries from the preceding seven days."""
    joined_df = join_dimension(
        deliveries.withColumnRenamed("amount", "old_amount"),
        corrections.withColumnRenamed("amount", "new_amount"),
        "transaction_id",
    )
    loaded_at = col("loaded_at")
    in_window = col("corrected_at").between(
        loaded_at, loaded_at + hours_interval(MATCH_WINDOW_HOURS)
    )
    return joined_df.filter(in_window).select(MATCH_SCHEMA.names)


def stream_correction_matches(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append each correction's old and new amounts to an audit table.

    Both streams feed one query, and a match is written by the batch in which its second row
    arrives. Either stream can therefore run ahead, and late-arriving rows are still matched.
    """
    job = StreamJob(spark, source_dir, work_dir, pace)
    deliveries = TransactionHistory(
        spark, job.uri("seen_deliveries"), DELIVERY_SCHEMA, "loaded_at"
    )
    corrections = TransactionHistory(
        spark, job.uri("seen_corrections"), CORRECTION_SCHEMA, "corrected_at"
    )
    target = ParquetTable(spark, job.uri("correction_matches"), MATCH_SCHEMA)

    def match_batch(batch: DataFrame, batch_id: int) -> None:
        loaded_at = col("loaded_at")
        corrected_at = col("corrected_at")
        window = hours_interval(MATCH_WINDOW_HOURS)
        is_delivery = col("correction_id").isNull()
        new_deliveries = deliveries.append(batch.filter(is_delivery), batch_id)
        new_corrections = corrections.append_unseen(
            batch.filter(~is_delivery), batch_id
        )
        prior_deliveries = deliveries.earlier(
            batch_id, new_corrections, corrected_at - window, corrected_at
        )
        prior_corrections = corrections.earlier(
            batch_id, new_deliveries, loaded_at, loaded_at + window
        )
        matches = match_corrections(
            new_deliveries.union(prior_deliveries), new_corrections
        )
        matches = matches.union(match_corrections(new_deliveries, prior_corrections))
        target.append_once(matches, batch_load_name(batch_id))

    delivery_stream = job.read(TRANSACTIONS.only(*DELIVERY_SCHEMA.names))
    correction_stream = job.read(CORRECTIONS.only(*CORRECTION_SCHEMA.names))
    combined_stream = delivery_stream.unionByName(
        correction_stream, allowMissingColumns=True
    )
    job.run("correction_matches", combined_stream, match_batch)
    return target.read()
