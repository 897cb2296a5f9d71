"""Data sources and sinks: landed files, topics and keyed tables."""
