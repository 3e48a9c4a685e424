"""Ingestion of landed feeds and files into typed DataFrames, and table storage."""
