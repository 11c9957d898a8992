"""Batch jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables. Jobs that write data also take ``output``, which defaults
to a new directory under ``spark.checkpoint.dir``. The files in ``sql/`` are plain SQL reference
implementations of many jobs, which the tests compare job output against.
"""
