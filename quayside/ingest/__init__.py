"""Ingestion of raw records from search responses and landing files."""
