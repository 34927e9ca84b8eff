"""Schema definitions and the sources and sinks used by jobs."""
