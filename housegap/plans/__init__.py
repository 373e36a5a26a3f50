"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``<root>/<table>.parquet``) and returns its result DataFrame."""
