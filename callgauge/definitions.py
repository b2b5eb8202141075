"""What each query returns, stated independently in DuckDB SQL. The tests compare the two.

A query's definition is ``sql/<name>.sql`` in its package. Definitions may use the views in
``operators/sql``, and expect the tables of a data folder under their own names.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql_definitions() -> dict[str, str]:
    """A self-contained statement for each query that has an exact result."""
    statements = (
        _read_sql_files("plans")
        | _read_sql_files("jobs")
        | _read_sql_files("streaming")
    )
    return {name: prepend_views(statement) for name, statement in statements.items()}


def prepend_views(statement: str) -> str:
    """The statement, preceded by the shared views that it needs."""
    views, needed = _read_sql_files("operators"), {}

    def collect(text: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", text):
            if name in views and name not in needed:
                collect(views[name])
                needed[name] = f"{name} AS (\n{views[name]})"

    collect(statement)
    prefix = "WITH " + ",\n".join(needed.values()) if needed else ""
    return f"{prefix}\nSELECT * FROM (\n{statement})"


def _read_sql_files(package: str) -> dict[str, str]:
    files = sorted((_PACKAGE_DIR / package / "sql").glob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
