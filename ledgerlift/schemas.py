"""Schema definitions and up-front schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ledgerlift.errors import SchemaMismatch

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by nullable `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


PAYMENT_SCHEMA = build_schema(
    customer_id=STRING, transaction_date=TIMESTAMP, amount=DOUBLE
)
TRANSACTION_SCHEMA = build_schema(build_schema(transaction_id=LONG), PAYMENT_SCHEMA)
CUSTOMER_NAME_SCHEMA = build_schema(customer_id=STRING, customer_name=STRING)
CUSTOMER_SCHEMA = build_schema(CUSTOMER_NAME_SCHEMA, active=BOOLEAN)

ENRICHED_SCHEMA = build_schema(
    CUSTOMER_NAME_SCHEMA,
    transaction_date=TIMESTAMP,
    amount=DOUBLE,
    customer_category=STRING,
)
ENRICHED_WITH_ID_SCHEMA = build_schema(
    build_schema(transaction_id=LONG), ENRICHED_SCHEMA
)
PROCESSED = build_schema(ENRICHED_SCHEMA, processing_timestamp=TIMESTAMP, status=STRING)


def conform_to_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Select the columns in `schema`, or raise `SchemaMismatch` listing every mismatch.

    Names are matched case-insensitively and extra columns are dropped. Time zone-aware
    timestamps are accepted and cast to wall-clock time in the session time zone.
    """
    validate_schema(df.schema, schema, source_name)
    fields_by_name = {field.name.lower(): field for field in df.schema}
    return df.select(
        [
            _cast_to_field(fields_by_name[expected.name.lower()], expected)
            for expected in schema
        ]
    )


def validate_schema(
    actual_schema: StructType, expected_schema: StructType, source_name: str
) -> None:
    """Raise `SchemaMismatch` if any expected column is missing or has an incompatible type."""
    fields_by_name = {field.name.lower(): field for field in actual_schema}
    errors = []
    for expected in expected_schema:
        actual = fields_by_name.get(expected.name.lower())
        if actual is None:
            errors.append(f"{expected.name} is missing")
        elif not _is_compatible_type(actual.dataType, expected.dataType):
            errors.append(
                f"{expected.name} is {actual.dataType.simpleString()}, "
                f"not {expected.dataType.simpleString()}"
            )
    if errors:
        raise SchemaMismatch(f"{source_name}: {'; '.join(errors)}")


def require_columns(df: DataFrame, columns: list[str], source_name: str) -> None:
    """Raise `SchemaMismatch` if `df` is missing any of `columns`. Types are not checked."""
    actual_columns = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in actual_columns]
    if missing:
        raise SchemaMismatch(f"{source_name}: missing {', '.join(missing)}")


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    return actual == expected or (expected == TIMESTAMP and actual == TimestampType())


def _cast_to_field(actual: StructField, expected: StructField):
    if (actual.name, actual.dataType) == (expected.name, expected.dataType):
        return expected.name
    return col(actual.name).cast(expected.dataType).alias(expected.name)
