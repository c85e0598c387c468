"""Named queries: each takes a SparkSession and the input directories and returns a DataFrame.

Each ``x_sql`` module provides DuckDB SQL reference implementations of the queries in module ``x``
that have exact results. The tests compare the two.
"""
