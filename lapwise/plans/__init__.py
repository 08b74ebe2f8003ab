"""Batch jobs. Each takes a SparkSession and the input table directory and returns a DataFrame.

Jobs that write output also take ``out_dir``. Passing the same directory again resumes from its
existing contents; if it is omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""
