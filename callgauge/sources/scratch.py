"""Scratch space for intermediate results, on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from callgauge.session import default_settings, is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Once a table is written, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path that nobody has used yet, inside the folder named by ``spark.checkpoint.dir``."""
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/callgauge/{label}-{uuid.uuid4().hex}"
    )


def save(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` as Parquet to ``path``, which must not exist, and read them back."""
    rows.write.partitionBy(list(partition_by)).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage to truncate lineage. The result survives executor loss."""
    return save(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` for temporary tables.

    The tables are written to a uniquely named directory that is deleted on exit.
    """
    scratch_dir = new_scratch_path(spark, label)

    def materialize_temp(rows: DataFrame) -> DataFrame:
        table_path = f"{scratch_dir}/{uuid.uuid4().hex}"
        with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            rows.write.parquet(table_path)
        return spark.read.schema(rows.schema).parquet(table_path)

    try:
        yield materialize_temp
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist them on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="callgauge-"))
    return sc.getCheckpointDir()
