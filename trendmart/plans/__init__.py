"""Batch jobs. Each has an entry point that takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write tables also take ``output_root``, which defaults to a scratch directory.
"""
