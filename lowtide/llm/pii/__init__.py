"""Detect and redact PII with built-in Spark functions, in a single pass without a shuffle."""
