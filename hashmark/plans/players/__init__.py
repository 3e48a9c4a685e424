"""Queries for player identity resolution across the three ID systems."""
