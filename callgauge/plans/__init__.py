"""Batch reports over the logs, the user store and the call archive."""
