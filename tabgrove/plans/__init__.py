"""Census jobs. Each takes a SparkSession and a data directory, and returns its result.

Jobs that write tables or models also take `folder`, which defaults to a new subdirectory of the
shared directory. The `*_sql` modules contain equivalent DuckDB queries that the tests use as a reference.
"""
