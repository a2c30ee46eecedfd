"""The three ingestion stages, and live views updated incrementally from their streams."""
