"""Compare Spark results against reference SQL run on DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from callgauge.definitions import prepend_views


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement against the tables in ``data_dir`` and the library's shared views."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return pa.table(conn.sql(prepend_views(statement)))


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows (including duplicates) match, ignoring row order."""
    actual = _strip_timezones(
        actual.toArrow() if isinstance(actual, DataFrame) else actual
    )
    expected = _strip_timezones(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_counts = _row_counts(actual)
    expected_counts = _row_counts(expected)
    extra = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not extra and not missing, (
        f"{extra.total()} rows too many, such as {list(extra)[:3]}; "
        f"{missing.total()} rows missing, such as {list(missing)[:3]}"
    )


def _strip_timezones(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _row_counts(table: pa.Table) -> Counter:
    columns = (
        [
            round(value, 9) if isinstance(value, float) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    )
    return Counter(zip(*columns))
