"""Batch jobs that build, refresh, repair and serve the warehouse."""
