"""Data sources and sinks: files, topics, catalog tables and the stores built on them."""
