"""Track the history of establishments in a business register with Spark."""

__version__ = "0.1.0"
