"""Batch jobs. Each takes a SparkSession and the directory of the input tables, and returns its main result.

Jobs that write tables also take `out_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. The `*_sql` modules define equivalent DuckDB queries for the tests.
"""
