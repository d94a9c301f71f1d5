"""Batch jobs. Each takes a SparkSession and the input table directory and returns a DataFrame.

Jobs that write data accept an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Each module's ``*_sql`` counterpart holds equivalent DuckDB reference
queries, which the tests use to verify the jobs' results.
"""
