"""Spark jobs, organized by domain.

Each module defines its processing functions over DataFrames or paths, followed by its named
queries: functions of `(spark, data_dir)` that apply them to the feeds landed under `data_dir`.
A `.sql` file next to a module is an independent reference implementation of a query, used by the tests.
"""
