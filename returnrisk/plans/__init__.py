"""Ready-to-run batch jobs.

Each job takes a session and a source (a directory of Parquet tables, or a ``Source``) and returns a
DataFrame. Jobs that write tables also take a ``destination`` directory; without one they write to a
scratch directory that exists for the lifetime of the application.

The ``*_sql`` modules contain equivalent DuckDB queries that the tests use as a reference.
"""
