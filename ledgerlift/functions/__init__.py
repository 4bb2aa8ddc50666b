"""Column expressions for amounts, dates and ids, using only built-in Spark functions."""
