"""Predefined queries over a directory of Parquet tables.

Each query takes a SparkSession and the directory and returns a DataFrame, with hashes as lowercase hex. Queries
that run a job write under `spark.checkpoint.dir` and never modify the input directory.
"""
