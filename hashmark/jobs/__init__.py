"""Batch jobs that read from a landing directory and maintain tables in a store.

Passing None for ``seasons``, ``weeks`` or ``league_ids`` selects all values; for box scores and
matchups, it selects all regular-season weeks. Jobs that write a table read it back and return it.
Every job can be rerun without creating duplicate rows.
"""
