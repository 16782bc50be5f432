"""Batch jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that publish tables also take a `target` directory. If it is omitted, the job does a trial run
that writes to a new directory under `spark.checkpoint.dir`.
"""
