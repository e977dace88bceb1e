"""Predefined queries and jobs that run on an extract, each taking `(spark, data_dir)`.

Jobs that write data use a new lake under `spark.checkpoint.dir`. Where a result can be expressed
in SQL, an adjacent `*_SQL` constant holds the equivalent DuckDB query, and tests compare the two.
"""
