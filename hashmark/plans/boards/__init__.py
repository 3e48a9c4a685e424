"""Queries that produce draft, season and weekly boards."""
