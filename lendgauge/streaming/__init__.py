"""Structured Streaming jobs that read Parquet input tables and incrementally update output tables.

Each job stores its tables and checkpoint in ``out``. When rerun with the same ``out``, it resumes
from the checkpoint and processes only new files. No job sets a watermark, so late data is never
dropped. The ``sql`` folder holds DuckDB reference queries used to test the final results.
"""
