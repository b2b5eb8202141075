"""API usage monitoring on Spark: load users, enrich calls, raise rate alerts and run reports."""

__version__ = "0.1.0"
