"""Queries that parse and validate the landed feeds and files."""
