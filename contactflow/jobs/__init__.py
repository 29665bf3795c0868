"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``<name>.parquet``) and returns its result as a DataFrame.

Jobs that must leave tables or files behind write them below the shared
folder named by ``spark.checkpoint.dir`` (or ``contactflow.output.dir``).
"""
