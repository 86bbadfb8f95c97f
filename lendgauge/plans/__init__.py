"""Batch jobs. Each takes a SparkSession and a data folder and returns its main result table.

Jobs that write files take the output folder as ``out``, which defaults to a new folder under
``spark.checkpoint.dir``. The ``sql`` folder holds independent reference implementations in DuckDB
SQL, which the tests compare against the Spark results.
"""
