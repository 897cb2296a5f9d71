"""Charts, indicators and price lookups over the trade table."""
