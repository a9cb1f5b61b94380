"""Data quality checks for the warehouse and profiling of its sources."""
