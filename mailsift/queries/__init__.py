"""Predefined jobs and reports on a data folder, each a function of ``(spark, data_dir)``.

A data folder contains the tables in ``mailsift.sources.tables.SCHEMAS``. Queries write any
output to a new folder in the shared scratch space. Each module has a companion ``_sql`` module
with equivalent DuckDB SQL, which the tests use to verify the results.
"""
