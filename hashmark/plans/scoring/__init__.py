"""Queries that ingest box scores, score them and aggregate them by season."""
