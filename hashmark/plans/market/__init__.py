"""Queries about the draft market."""
