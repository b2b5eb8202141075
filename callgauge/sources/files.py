"""Hadoop FileSystem operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession

STAGING_PREFIX = "_draft-"


class Location:
    """A file or directory on the Hadoop-compatible file system identified by its URI."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = uri.rstrip("/")
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus((self / pattern)._path) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str, overwrite: bool = False) -> None:
        self.write_bytes(text.encode(), overwrite)

    def write_bytes(self, content: bytes, overwrite: bool = False) -> None:
        stream = self._fs.create(self._path, overwrite)
        try:
            stream.write(content)
        finally:
            stream.close()

    def draft(self) -> "Location":
        """Return a unique staging path in this directory that Spark's readers ignore."""
        return self / f"{STAGING_PREFIX}{uuid.uuid4().hex}"

    def publish_as(self, target: "Location") -> bool:
        """Rename this staging path to ``target``. Return False if ``target`` already exists."""
        if target.exists():
            return False
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.uri} to {target.uri}")
        # If the target directory was created after the check, Hadoop moved the source inside it.
        nested = target / self._path.getName()
        if not target.is_file() and nested.exists():
            self._fs.rename(nested._path, self._path)
            return False
        return True
