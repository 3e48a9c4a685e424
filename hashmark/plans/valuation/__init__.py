"""Queries about value over replacement, by season and by week."""
