"""Batch jobs. Each takes a SparkSession and the input table directories, and returns a DataFrame.

Jobs that publish tables also take ``output_dir`` and write a new version to it. If it is omitted, they
write to a new directory under ``spark.checkpoint.dir``.
"""
