"""Predefined queries and jobs over a landing directory of source tables.

A plan is a function of ``(spark, data_dir)`` that returns a DataFrame; any other parameters have defaults.
Plans that write data use a scratch warehouse under ``spark.checkpoint.dir`` and return the result
read back from it. Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL queries,
which the tests use as the reference for the plans.
"""
