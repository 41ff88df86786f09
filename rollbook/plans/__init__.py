"""Batch jobs over the registry.

Every job takes a SparkSession and an input directory and returns a DataFrame. Jobs that write
tables also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
