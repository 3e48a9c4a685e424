"""Queries that ingest leagues and report their rules, results and lineage."""
