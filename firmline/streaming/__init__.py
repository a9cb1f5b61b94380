"""Structured Streaming jobs over the feed of declared periods."""
