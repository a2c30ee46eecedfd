"""Models trained on the curated table using Spark ML and robust statistics."""
