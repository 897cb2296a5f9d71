"""Detect and redact PII by generating candidate spans and classifying them with boosted trees."""
