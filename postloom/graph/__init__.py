"""Mention and reply graphs derived from posts.

The algorithms take edges as ``src`` and ``dst`` string columns and run as iterative joins and aggregations.
"""
