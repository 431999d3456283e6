"""Predefined queries over a data directory containing one ``<table>.parquet`` per table.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its
outputs to a scratch folder and read them back. Each module has a companion ``_sql`` module with
equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
