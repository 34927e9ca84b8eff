"""Queries and filters for the dashboard's five views, plus SQL access for analysts.

A "record" is one row of the posts table. Loads are append-only, so a post may have several records.
"""
