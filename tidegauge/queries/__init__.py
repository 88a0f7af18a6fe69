"""Predefined analyses and jobs for the lending tables.

Each function takes a Spark session and the data directory, and returns a DataFrame. Jobs write to a new subdirectory
of the shared checkpoint directory. The ``*_sql`` modules provide equivalent DuckDB SQL queries, written
independently of the Spark code; the tests compare their results.
"""
