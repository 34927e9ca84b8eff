"""Multi-stage pipelines that load raw documents into the warehouse and maintain its tables."""
