"""Brute-force reference implementations that compute each job's expected output without Spark.

`city` reads the tables and replays the monitors sample by sample; `reports` has a function per job.
Nothing here imports the library, so its bugs cannot leak into the expected results.
"""
