"""Batch jobs that write to folders, topics and tables."""
