"""Column-level helpers built from Spark built-in functions."""
