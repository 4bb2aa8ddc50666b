"""Raw source tables, each stored as a Parquet file or directory named `NAME.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlift.schemas import (
    BOOLEAN,
    CUSTOMER_SCHEMA,
    LONG,
    PAYMENT_SCHEMA,
    STRING,
    TIMESTAMP,
    TRANSACTION_SCHEMA,
    conform_to_schema,
    build_schema,
)
from ledgerlift.sources.footers import list_input_files, validate_file_schemas
from ledgerlift.sources.storage import Location, join


def read_parquet(spark: SparkSession, uri: str, schema: StructType) -> DataFrame:
    """Read the columns in `schema` from a Parquet location, validating each file's schema."""
    raw_df = spark.read.parquet(str(uri))
    df = conform_to_schema(raw_df, schema, str(uri))
    files = list_input_files(raw_df)
    if len(files) > 1:
        validate_file_schemas(spark, files, schema)
    return df


@dataclass(frozen=True, eq=False)
class SourceTable:
    """A raw table's name and the columns that jobs rely on."""

    name: str
    schema: StructType

    def only(self, *columns: str) -> "SourceTable":
        """Return a projection of this table with only the given columns."""
        return SourceTable(
            self.name, StructType([self.schema[name] for name in columns])
        )

    def uri(self, source_dir: str) -> str:
        return join(source_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, source_dir: str) -> DataFrame:
        return read_parquet(spark, self.uri(source_dir), self.schema)

    def stream(self, spark: SparkSession, source_dir: str, **options) -> DataFrame:
        """Read the table as a file stream; files added to its directory become new micro-batches."""
        uri = self.uri(source_dir)
        if Location(spark, uri).is_file():
            # File streams require a directory or a glob, so match a single file with a glob.
            uri = join(source_dir, f"{{{self.name}.parquet}}")
        return spark.readStream.schema(self.schema).options(**options).parquet(uri)

    def files(self, spark: SparkSession, source_dir: str) -> list[str]:
        """List the files currently available to `stream`."""
        return list_input_files(
            spark.read.schema(self.schema).parquet(self.uri(source_dir))
        )


def read_tables(
    spark: SparkSession, source_dir: str, *tables: SourceTable
) -> list[DataFrame]:
    """Read several tables from the same source directory."""
    return [table.read(spark, source_dir) for table in tables]


TRANSACTIONS = SourceTable(
    "source_transactions", build_schema(TRANSACTION_SCHEMA, loaded_at=TIMESTAMP)
)
CUSTOMERS = SourceTable(
    "source_customers", build_schema(CUSTOMER_SCHEMA, updated_at=TIMESTAMP)
)

# Projections of the two tables above, for jobs that don't need every id or timestamp column.
PAYMENTS = TRANSACTIONS.only(*PAYMENT_SCHEMA.names)
PAYMENTS_WITH_ID = TRANSACTIONS.only(*TRANSACTION_SCHEMA.names)
PAYMENTS_WITH_LOAD_TIME = TRANSACTIONS.only(*PAYMENT_SCHEMA.names, "loaded_at")
ACCOUNTS = CUSTOMERS.only(*CUSTOMER_SCHEMA.names)

CATEGORIES = SourceTable(
    "customer_categories", build_schema(customer_id=STRING, customer_category=STRING)
)
CUSTOMER_CHANGES = SourceTable(
    "customer_changes",
    build_schema(
        change_id=LONG,
        customer_id=STRING,
        change_type=STRING,
        customer_name=STRING,
        active=BOOLEAN,
        changed_at=TIMESTAMP,
    ),
)
CORRECTIONS = SourceTable(
    "transaction_corrections",
    build_schema(
        TRANSACTION_SCHEMA,
        correction_id=LONG,
        change_type=STRING,
        corrected_at=TIMESTAMP,
    ),
)
CUSTOMER_MERGES = SourceTable(
    "customer_merges",
    build_schema(
        merge_id=LONG,
        old_customer_id=STRING,
        new_customer_id=STRING,
        merged_at=TIMESTAMP,
    ),
)
LANDED_LINES = SourceTable(
    "landed_lines", build_schema(line_id=LONG, file_name=STRING, line_text=STRING)
)
BATCH_REQUESTS = SourceTable(
    "batch_requests",
    build_schema(request_id=LONG, batch_date=STRING, requested_at=TIMESTAMP),
)
