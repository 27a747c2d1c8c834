"""Batch jobs and reports.

Each takes a SparkSession and the input table directory and returns a DataFrame. Jobs that write
tables also take ``output_dir``, which defaults to a new directory in the shared working directory.
"""
