"""A versioned Parquet table with atomic commits.

Spark's built-in append and overwrite can leave partial writes behind, and repeat a write when a
micro-batch is replayed. Here each write goes to a hidden staging directory and is committed by a
single rename to ``version=<n>``. Its commit metadata records the micro-batch ID and each
partition's active version range, so only the latest metadata file is ever read. Nothing is deleted,
so commits never break concurrent readers. The file system must support atomic directory renames,
as HDFS and hierarchical cloud stores do.
"""

import json
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from callgauge.sources.files import STAGING_PREFIX, Location

_COMMIT_METADATA_FILE = "_change.json"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. This write was not committed; rerun the job."""


class VersionLog:
    """A commit log of version directories at ``path``. ``note`` holds the latest JSON metadata."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Location(spark, path)
        self.version = 0
        self.note: dict = {}
        self.refresh()

    def refresh(self) -> bool:
        """Find the latest version by exponential search and return whether it has changed."""
        previous_version, step = self.version, 1
        while step:
            if self._note_of(self.version + step).exists():
                self.version, step = self.version + step, step * 2
            else:
                step //= 2
        if self.version > previous_version:
            self.note = json.loads(self._note_of(self.version).read_text())
        return self.version > previous_version

    def publish(self, metadata: dict, staging_dir: Location | None = None) -> None:
        """Commit ``metadata`` and the contents of ``staging_dir`` as the next version."""
        staging_dir = staging_dir or self.root.draft()
        (staging_dir / _COMMIT_METADATA_FILE).write_text(
            json.dumps(metadata), overwrite=True
        )
        if not staging_dir.publish_as(self.root / f"version={self.version + 1}"):
            raise ConcurrentWriteError(f"{self.root.uri} was changed by another writer")
        self.version, self.note = self.version + 1, metadata

    def _note_of(self, version: int) -> Location:
        return self.root / f"version={version}/{_COMMIT_METADATA_FILE}"


class Table(VersionLog):
    """A snapshot of the table at ``path``, updated only by its own commits and by ``refresh``.

    Partition filters are keyword arguments, as in ``read(day=[monday, tuesday])``. A commit fails
    if another writer committed first, unless the table is ``shared`` and the writers replace
    different partitions.

    Each task writes a file to every partition it has rows for. For writes spanning many partitions,
    ``gather`` first rebalances rows by the partition columns; large partitions are still split.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        shared: bool = False,
        gather: bool = False,
    ):
        super().__init__(spark, path)
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.partition_by = list(partition_by)
        self.shared = shared
        self.gather = gather

    @property
    def last_batch(self) -> int:
        return self.note.get("batch_id", -1)

    def read(self, versions: range | None = None, **filters: Collection) -> DataFrame:
        """Read the matching partitions, optionally limited to rows added in ``versions``."""
        paths = [
            f"{self.root.uri}/{directory}"
            for directory in self._folders(versions, filters)
        ]
        if not paths:
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(*null_cols).filter(lit(False))
        reader = self.spark.read.schema(self.schema).option("basePath", self.root.uri)
        return reader.parquet(*paths).select(*self.schema.names)

    def last_written(self) -> DataFrame:
        """Return the rows added by the latest version."""
        return self.read(range(self.version, self.version + 1))

    def partitions(self, column: str, newest_only: bool = False) -> set[str]:
        """Return a partition column's values as strings, optionally for the latest commit only."""
        min_version = self.version if newest_only else 0
        paths = (path for path, (_, last) in self._live.items() if last >= min_version)
        specs = (spec for path in paths for spec in path.split("/"))
        return {
            spec.partition("=")[2] for spec in specs if spec.startswith(f"{column}=")
        }

    @property
    def superseded(self) -> list[str]:
        """Directories whose Parquet files are no longer part of the table."""
        all_dirs = self.root.glob(
            "/".join(f"{name}=*" for name in ["version", *self.partition_by])
        )
        return sorted(
            set(all_dirs) - {path.rstrip("/") for path in self._folders(None, {})}
        )

    @property
    def stale_files(self) -> list[str]:
        """Glob patterns for the Parquet files remaining in superseded directories."""
        stale_dirs = (self.root / path for path in self.superseded)
        return [
            f"{path.uri}/*.parquet" for path in stale_dirs if path.glob("*.parquet")
        ]

    @property
    def drafts(self) -> list[str]:
        """Staging directories of aborted or in-progress writes."""
        return [(self.root / name).uri for name in self.root.glob(f"{STAGING_PREFIX}*")]

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        self._change(rows, [], batch_id)

    def replace(
        self, rows: DataFrame, batch_id: int | None = None, **filters: Collection
    ) -> None:
        """Write ``rows``, superseding the data in the matching partitions (all by default)."""
        self._change(rows, self._matching(filters), batch_id)

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
        **filters: Collection,
    ) -> None:
        """Upsert into the matching partitions by applying ``merge_fn`` to existing and new rows."""
        union_df = self.read(**filters).unionByName(rows, allowMissingColumns=True)
        self.replace(merge_fn(union_df), batch_id, **filters)

    @property
    def _live(self) -> dict[str, list[int]]:
        """The active ``[first, last]`` version range per partition, ending at its latest write."""
        return self.note["live"] if self.version else {}

    def _matching(self, filters: dict[str, Collection]) -> list[str]:
        allowed_specs = [
            {f"{column}={_format_partition_value(value)}" for value in values}
            for column, values in filters.items()
        ]
        return [
            partition
            for partition in self._live
            if all(specs.intersection(partition.split("/")) for specs in allowed_specs)
        ]

    def _folders(
        self, versions: range | None, filters: dict[str, Collection]
    ) -> list[str]:
        versions = range(self.version + 1) if versions is None else versions
        directories = []
        for partition in self._matching(filters):
            first, last = self._live[partition]
            for version in range(
                max(first, versions.start), min(last + 1, versions.stop)
            ):
                directory = f"version={version}/{partition}"
                if version == last or not partition or (self.root / directory).exists():
                    directories.append(directory)
        return directories

    def _change(
        self, rows: DataFrame, replaced: list[str], batch_id: int | None
    ) -> None:
        if batch_id == self.last_batch:
            return
        if batch_id is not None and batch_id < self.last_batch:
            raise ValueError(f"{self.root.uri} was written under another checkpoint")
        staging_dir = self.root.draft()
        rows = rows.to(self.schema)
        if self.gather:
            rows = rows.hint("rebalance", *self.partition_by)
        rows.write.partitionBy(self.partition_by).parquet(staging_dir.uri)
        pattern = "/".join(f"{column}=*" for column in self.partition_by)
        written = staging_dir.glob(pattern) if pattern else [""]

        def get_start_versions() -> list[int | None]:
            return [self._live.get(partition, [None])[0] for partition in replaced]

        read_version = self.version
        start_versions = get_start_versions()
        while True:
            try:
                return self.publish(
                    self._next_note(written, replaced, read_version, batch_id),
                    staging_dir,
                )
            except ConcurrentWriteError:
                if not (
                    self.shared
                    and self.refresh()
                    and get_start_versions() == start_versions
                ):
                    raise

    def _next_note(
        self,
        written: list[str],
        replaced: list[str],
        read_version: int,
        batch_id: int | None,
    ) -> dict:
        """Build the next commit's metadata, keeping concurrent appends after ``read_version``."""
        active_ranges = dict(self._live)
        version = self.version + 1
        for partition in replaced:
            _, last = active_ranges.pop(partition)
            if last > read_version:
                active_ranges[partition] = [read_version + 1, last]
        for partition in written:
            active_ranges[partition] = [
                active_ranges.get(partition, [version])[0],
                version,
            ]
        return {
            "batch_id": self.last_batch if batch_id is None else batch_id,
            "live": active_ranges,
        }


def collect_partition_values(rows: DataFrame, column: str) -> list:
    """Collect the sorted distinct values of ``column`` for use as a partition filter."""
    return sorted(value for (value,) in rows.select(column).distinct().collect())


def _format_partition_value(value: object) -> str:
    """Format a number, date, boolean or simple string as Spark does in partition paths."""
    return str(value).lower() if isinstance(value, bool) else str(value)
