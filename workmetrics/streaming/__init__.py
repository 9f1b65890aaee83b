"""Structured Streaming versions of the activity and queue-load summaries."""
