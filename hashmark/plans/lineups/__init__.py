"""Queries about weekly lineups and rosters across all leagues."""
