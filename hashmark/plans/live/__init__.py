"""Queries that replay the landing tables through a streaming job and return its output table."""
