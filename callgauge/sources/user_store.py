"""The key-value user store: one JSON value per key, with its source file ID and line number."""

from pyspark.sql import DataFrame, SparkSession

from callgauge.schemas import STORE_DUMP_SCHEMA
from callgauge.sources.datasets import read_table
from callgauge.sources.scratch import new_scratch_path
from callgauge.sources.table import Table


def open_store(spark: SparkSession, path: str) -> Table:
    """Open the store at ``path``. It is empty if nothing has been loaded yet."""
    return Table(spark, path, f"{STORE_DUMP_SCHEMA}, file_id bigint, line_no bigint")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the store. Raise if it is missing, since a wrong path would make every user unknown."""
    store = open_store(spark, path)
    if not store.version:
        raise FileNotFoundError(f"there is no user store at {path}")
    return store.read()


def import_store(dump_df: DataFrame, path: str) -> Table:
    """Create a store from a ``store_key, store_value`` dump of a key-value database."""
    store = open_store(dump_df.sparkSession, path)
    if store.version:
        raise FileExistsError(f"there is a user store at {path} already")
    store.append(dump_df)
    return store


def create_scratch_store(spark: SparkSession, data_dir: str) -> Table:
    """Create a scratch copy of the user store in ``data_dir`` that a job can safely modify."""
    return import_store(
        read_table(spark, data_dir, "user_store"), new_scratch_path(spark, "store")
    )
