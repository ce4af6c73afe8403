"""Spark jobs. Each takes a SparkSession and the input table directory, and returns its result as a DataFrame.

Jobs that write output also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. A ``.sql`` file next to a job contains the equivalent DuckDB query.
"""
