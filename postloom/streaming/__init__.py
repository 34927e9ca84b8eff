"""Structured Streaming jobs for data loading and real-time aggregation.

Posts can arrive days late and duplicates arbitrarily far apart, so no job uses a watermark by default. Each job
stores its checkpoints and tables in one directory and resumes from there.
"""
