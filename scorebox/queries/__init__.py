"""Predefined queries over a data directory: each takes `(spark, data_dir)` and returns a DataFrame.

Queries that run a job write its output to new scratch directories and read the result back from there.
To persist these outputs, call the job in `scorebox.plans` or `scorebox.streaming` with your own paths.

A `_SQL` constant next to a query is its DuckDB reference implementation, with the input tables as views. It
is written independently of the Spark code, and the tests compare the two results.
"""
