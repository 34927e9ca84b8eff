"""Ingest source records into the raw store, export them to destinations, and profile source data."""
