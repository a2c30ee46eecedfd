"""Loading, merging, deduplicating and compacting the curated table."""
