"""Data sources and sinks: logs, user files, stored tables and scratch storage."""
