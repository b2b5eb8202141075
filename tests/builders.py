"""Builders for small test inputs. All IDs, names and addresses are synthetic."""

import json
import os
import time
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from callgauge.sources.datasets import TABLE_SCHEMAS
from callgauge.sources.logs import FileLog

START = datetime(2025, 3, 3, tzinfo=UTC)
HEADER = "id,name,email,role"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def uid(number: int) -> str:
    return str(uuid.uuid5(uuid.NAMESPACE_OID, str(number)))


def user(number: int, **changes) -> dict:
    defaults = {
        "name": f"Tester {number}",
        "email": f"t{number}@example.org",
        "role": "User",
    }
    return {"userId": uid(number), **defaults, **changes}


def entry(number: int, **changes) -> tuple:
    return f"user:{{{uid(number)}}}", json.dumps(user(number, **changes))


def csv_row(number: int, **changes) -> str:
    return ",".join(user(number, **changes).values())


def file_lines(file_id: int, *rows: str) -> list[tuple]:
    return [
        (file_id, line_no, text)
        for line_no, text in enumerate([HEADER, *rows], start=1)
    ]


def payload(number: int, method: int = 1, path: bytes = b"status") -> bytes:
    return uuid.UUID(uid(number)).bytes + bytes([method]) + path


def frame(
    offset: int, seconds: float, value: bytes | None, topic="api-v1", partition=0
) -> tuple:
    return offset, topic, partition, at(seconds), None, value


def document(number: int, seconds: float, path: str = "status", **user_changes) -> dict:
    event = {
        "apiVersion": "api-v1",
        "userId": uid(number),
        "method": "Get",
        "path": path,
    }
    millis = round(at(seconds).timestamp() * 1000)
    return {
        "apiUsageEvent": event,
        "user": user(number, **user_changes),
        "timestamp": millis,
    }


def record(
    offset: int, value: dict | bytes | None, seconds=0.0, partition=0, key=None
) -> tuple:
    data = json.dumps(value).encode() if isinstance(value, dict) else value
    return offset, partition, at(seconds), key, data


def messages(*calls: tuple[int, float], first_offset: int = 0) -> list[tuple]:
    """Build records with consecutive offsets from (user number, seconds) pairs."""
    return [
        record(offset, document(number, seconds), seconds)
        for offset, (number, seconds) in enumerate(calls, start=first_offset)
    ]


def call(
    call_id,
    number,
    seconds,
    path="status",
    method="Get",
    version="api-v1",
    details=None,
):
    details = details or tuple(user(number).values())[1:]
    return call_id, at(seconds), version, uid(number), method, path, *details


def arrow_table(table: str, rows: list[tuple]) -> pa.Table:
    columns = [column.split() for column in TABLE_SCHEMAS[table].split(",")]
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def dataframe(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows))


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all tables to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for table in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC and nulls first."""
    table = df.select(*columns or df.columns).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


class StreamingJobHarness:
    """Feed a streaming job from a log directory, and recreate the job to simulate restarts."""

    def __init__(self, spark: SparkSession, folder: Path, job_class: type, **settings):
        self._log = folder / "log"
        self._log.mkdir()
        self._job_class = job_class
        self._deliveries = 0
        self._settings = {
            "spark": spark,
            "source": FileLog(str(self._log), batch_limit=1),
            "output": str(folder / "output"),
            "checkpoint": str(folder / "checkpoint"),
            **settings,
        }

    def deliver(self, rows: list[tuple] | pa.Table) -> None:
        table = (
            rows
            if isinstance(rows, pa.Table)
            else arrow_table(self._job_class.reads, rows)
        )
        staging_path = self._log / "_draft"
        pq.write_table(table, staging_path)
        self._deliveries += 1
        # Files are read in mtime order, so writes within one millisecond need distinct mtimes.
        mtime = time.time() + self._deliveries
        os.utime(staging_path, (mtime, mtime))
        staging_path.rename(self._log / f"{self._deliveries}.parquet")

    def job(self):
        return self._job_class(**self._settings)

    def crash(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash just after writing a batch."""
        for commits_dir in Path(self._settings["checkpoint"]).rglob("commits"):
            batch_ids = [
                int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
            ]
            if batch_ids:
                (commits_dir / str(max(batch_ids))).unlink()
                (commits_dir / f".{max(batch_ids)}.crc").unlink(missing_ok=True)
