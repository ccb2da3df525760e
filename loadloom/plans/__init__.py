"""Jobs and predefined queries.

A job takes paths, writes its results and is safe to rerun. A query takes ``(spark, data_dir)``, reads the
standard tables in that directory and returns a DataFrame. Each ``x_sql`` module provides DuckDB SQL reference
implementations of the queries in ``x``, which the tests compare against.
"""
