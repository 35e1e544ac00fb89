"""Column expressions: scalar transformations and aggregates composed from Spark's built-in functions."""
