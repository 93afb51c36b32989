"""Column expressions. All use built-in Spark functions, except for Unicode normalisation."""
