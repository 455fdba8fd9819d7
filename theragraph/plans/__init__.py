"""Batch jobs, grouped by subject.

Each module defines functions over DataFrames, files or stores, followed by the queries that run them on a
directory of input tables. A query takes `(spark, data_dir)` and returns a DataFrame. The `sql` directory
contains reference SQL implementations of the queries, used by the tests.
"""
