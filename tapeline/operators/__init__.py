"""Skew-resistant DataFrame operators that Spark lacks. No key is limited to a single task."""
