"""Ready-to-run reports and jobs over a directory of Parquet tables.

Each plan is a function of `(spark, data_dir)` that wires sources, operators and tables together
and returns a DataFrame. Any output is written to a new directory under `spark.checkpoint.dir`.

The `*_SQL` constant after each plan is an equivalent DuckDB reference query, written for clarity
rather than scale. The tests compare the two results.
"""
