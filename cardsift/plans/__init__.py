"""Predefined plans that run the jobs and reports against a directory of exported tables.

Each plan is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Plans that write or
stream use a new directory under ``spark.checkpoint.dir`` and return the output read back from it.
``dataset`` describes the tables. Each module has a companion ``_sql`` module with equivalent DuckDB
queries, where the logic can be expressed in SQL; the tests compare the two.
"""
