"""Ready-to-run batch jobs. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that also write files take an ``out_dir``. Each ``*_sql`` module implements the corresponding job module in
DuckDB SQL, as an independent reference for the tests.
"""
