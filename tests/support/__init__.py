"""Test helpers: row comparison, pure-Python reference implementations and synthetic data."""
