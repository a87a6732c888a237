"""Whole jobs and reports composed from the operators.

Every public function here takes ``(spark, tables_dir)`` plus optional parameters
and returns a DataFrame; ``tables_dir`` holds the input tables as
``<name>.parquet``.
"""
