"""Structured Streaming jobs over the activity logs."""
