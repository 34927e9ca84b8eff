"""Analytics beyond the fixed dashboard: sentiment by topic, trends over time and approximate aggregates."""
