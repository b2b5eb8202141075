"""Console sink for monitoring a job. Bulk output should be written to files instead."""

from pyspark.sql import Column, DataFrame


def print_lines(df: DataFrame, line_col: Column | str) -> None:
    """Print ``line_col`` for every row without truncation, fetching one partition at a time."""
    for (line,) in df.select(line_col).toLocalIterator():
        print(line)
