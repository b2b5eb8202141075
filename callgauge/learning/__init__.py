"""Models of caller behaviour, trained with Spark ML on features aggregated from the archive."""
