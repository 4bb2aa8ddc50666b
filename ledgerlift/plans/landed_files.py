"""Parse landed text files into typed transactions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    get,
    left,
    length,
    lit,
    nullif,
    size,
    split,
    when,
)

from ledgerlift.functions.amounts import parse_strict_amount
from ledgerlift.functions.dates import parse_strict_timestamp
from ledgerlift.operators.skew import join_dimension
from ledgerlift.schemas import LONG, PAYMENT_SCHEMA, STRING, build_schema
from ledgerlift.sources.files import LANDED_LINES
from ledgerlift.sources.scratch import ScratchCopy, resolve_work_dir
from ledgerlift.sources.storage import join
from ledgerlift.sources.tables import ParquetTable

log = logging.getLogger(__name__)

HEADER = ",".join(PAYMENT_SCHEMA.names)
OK = "ok"

_LINE_SCHEMA = build_schema(line_id=LONG, file_name=STRING)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate each data line. Malformed input never raises an error.

    Blank lines and headers are skipped. Quoting and padding are not supported, and empty fields
    become null. `outcome` is `bad_shape`, `bad_date`, `bad_amount` or `ok`. Valid lines populate
    the typed columns; invalid lines keep their raw `line_text`.
    """
    line = col("line_text")
    text = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    split_df = lines.filter(~text.isin("", HEADER)).withColumn(
        "fields", split(text, ",")
    )
    customer_id, raw_date, raw_amount = [
        nullif(get("fields", i), lit("")) for i in range(len(PAYMENT_SCHEMA))
    ]
    typed_df = split_df.withColumns(
        {
            "customer_id": customer_id,
            "transaction_date": parse_strict_timestamp(raw_date),
            "amount": parse_strict_amount(raw_amount),
        }
    )
    validated_df = typed_df.withColumn(
        "outcome",
        when(size("fields") != len(PAYMENT_SCHEMA), "bad_shape")
        .when(raw_date.isNotNull() & col("transaction_date").isNull(), "bad_date")
        .when(raw_amount.isNotNull() & col("amount").isNull(), "bad_amount")
        .otherwise(OK),
    )
    is_valid = col("outcome") == OK
    return validated_df.select(
        *_LINE_SCHEMA.names,
        "outcome",
        *[when(is_valid, col(name)).alias(name) for name in PAYMENT_SCHEMA.names],
        when(~is_valid, col("line_text")).alias("line_text"),
    )


class FileIngest:
    """Loads valid lines into a typed table, quarantines invalid ones and tracks ingested files."""

    def __init__(self, spark: SparkSession, work_dir: str):
        quarantine_schema = build_schema(_LINE_SCHEMA, outcome=STRING, line_text=STRING)
        self.typed = ParquetTable(
            spark,
            join(work_dir, "landed_rows"),
            build_schema(_LINE_SCHEMA, PAYMENT_SCHEMA),
        )
        self.quarantine = ParquetTable(
            spark, join(work_dir, "quarantined_lines"), quarantine_schema
        )
        self.files = ParquetTable(
            spark, join(work_dir, "ingested_files"), build_schema(file_name=STRING)
        )

    def run(self, lines: DataFrame) -> None:
        """Ingest the files that no earlier run has processed.

        The file manifest is written last and determines the run number, so a retry reuses the
        interrupted run's number and overwrites its partial output.
        """
        load_name = f"run-{len(self.files.partitions()) + 1}"
        is_valid = col("outcome") == OK
        new_lines = join_dimension(lines, self.files.read(), "file_name", "left_anti")
        with ScratchCopy(
            parse_lines(new_lines), ok=count_if(is_valid), bad=count_if(~is_valid)
        ) as parsed:
            self.typed.append_once(parsed.rows.filter(is_valid), load_name)
            self.quarantine.append_once(parsed.rows.filter(~is_valid), load_name)
        self.files.append_once(new_lines.select("file_name").distinct(), load_name)
        log.info("ingested %(ok)d lines and quarantined %(bad)d", parsed.metrics)


def landed_file_ingest(
    spark: SparkSession, source_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest newly landed files and return every stored line with its outcome."""
    job = FileIngest(spark, resolve_work_dir(spark, work_dir))
    job.run(LANDED_LINES.read(spark, source_dir))
    valid_df = job.typed.read().withColumn("outcome", lit(OK))
    combined_df = valid_df.unionByName(job.quarantine.read(), allowMissingColumns=True)
    return combined_df.select(*_LINE_SCHEMA.names, "outcome", *PAYMENT_SCHEMA.names)
