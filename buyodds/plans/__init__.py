"""Predefined Spark jobs.

Each is a function ``job(spark, data_dir, ...)`` that reads named tables from ``data_dir`` and returns a DataFrame.
Jobs that also write files take an ``output_dir``. The ``*_sql`` modules compute the same results in DuckDB SQL
and serve as independent reference implementations for the tests.
"""
