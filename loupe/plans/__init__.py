"""Prebuilt jobs, one package per domain. Each applies the operators to the tables in a data directory.

A job is a function ``(spark, data_dir, ...)`` that returns its main result as a DataFrame. Jobs that write output
take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Jobs that can be expressed
in SQL have a DuckDB reference query of the same name alongside them, and the tests compare the two results.
"""
