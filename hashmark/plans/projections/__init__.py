"""Queries about projected stats and points."""
