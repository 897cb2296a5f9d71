"""Reports on the health of the feed, the topic and the trade table."""
