"""Column expressions for customer ids."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, translate


def normalise_id(col_name: str = "customer_id") -> Column:
    """Trim surrounding spaces and tabs from an id and uppercase its ASCII letters."""
    return translate(btrim(col_name, lit(" \t")), ascii_lowercase, ascii_uppercase)
