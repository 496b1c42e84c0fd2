"""Batch jobs.

Every job takes a SparkSession and the raw data directory, and returns a DataFrame. Jobs that write
tables also take `out_dir`, which defaults to a new directory under the cluster's
`spark.checkpoint.dir`. All other jobs return a lazily evaluated DataFrame.
"""
