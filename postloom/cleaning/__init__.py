"""Flatten raw documents into star schema tables and validate them against the warehouse types."""
