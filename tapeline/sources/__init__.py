"""Data sources and sinks: the feed landing directory, the topic, the lake and the stored tables."""
