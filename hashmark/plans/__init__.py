"""Predefined queries over a whole landing directory, each a function of ``(spark, landing_dir)``.

They compose the jobs and operators with the default settings. Queries that write tables create a
new store in the shared working directory; call ``hashmark.jobs`` to use your own store.
Most queries have an accompanying ``.sql`` file with the equivalent DuckDB query.
"""
