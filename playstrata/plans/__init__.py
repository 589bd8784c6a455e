"""Batch jobs. Each takes a SparkSession and its input locations, and returns a DataFrame.

``data`` is a directory containing the tables under their standard names, or an ``Inputs`` with
per-table paths. Jobs that write accept ``output``, which defaults to a new directory under
``spark.checkpoint.dir``. Jobs never overwrite or delete existing data.
"""
