"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded chunks of text."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.types import StructType

from callgauge.sources.files import Location
from callgauge.sources.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]

# Input columns that an operator passes through alongside its output columns.
PassthroughColumns = Sequence[str | Column]

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_CHUNK_BYTES = 1 << 20
_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_package = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on executors that do not have it installed."""
    if spark.sparkContext in _contexts_with_package:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
            )
    location = Location(spark, new_scratch_path(spark, "package") + ".zip")
    location.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(location.uri)
    _contexts_with_package.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply ``mapInArrow``, setting the session's Arrow batch limit to 4 MiB if it is unset.

    Spark's default is 16 times larger, and a task holds several off-heap copies of each batch.
    The setting persists for the rest of the session.
    """
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, 4 * _CHUNK_BYTES)
    return df.mapInArrow(func, schema)


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches by row into chunks whose last column holds about 1 MiB, plus at most one text."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch.columns[-1]).fill_null(0).to_numpy()
        split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // _CHUNK_BYTES)) + 1
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, end - start)
            # Workers are reused, so Arrow's pool would otherwise keep its peak memory across jobs.
            pa.default_memory_pool().release_unused()


def map_texts(
    docs_df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    carry: PassthroughColumns,
) -> DataFrame:
    """Apply ``func`` to chunks of texts and return the ``carry`` columns plus its output columns."""
    output_schema = StructType(
        [*docs_df.select(*carry).schema, *StructType.fromDDL(schema)]
    )

    def process_chunks(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            *passthrough, texts = chunk.columns
            yield pa.record_batch(
                [*passthrough, *func(texts)], names=output_schema.names
            )

    return map_batches(
        docs_df.select(*carry, valid_text()), process_chunks, output_schema
    )


def valid_text() -> Column:
    """Return ``text`` with invalid UTF-8 replaced by U+FFFD so that Python can decode it."""
    return make_valid_utf8(col("text").cast("string")).alias("valid_text")


def sum_by_key(tables: Iterable[pa.Table], max_rows: int = 500_000) -> Batches:
    """Yield partial sums of the last column grouped by the others, buffering about ``max_rows``."""

    def aggregate_tables(buffered_tables: list[pa.Table]) -> list[pa.RecordBatch]:
        *keys, value = buffered_tables[0].column_names
        groups = pa.concat_tables(buffered_tables).group_by(keys, use_threads=False)
        sums = groups.aggregate([(value, "sum")])
        return (
            sums.select([*keys, f"{value}_sum"])
            .rename_columns([*keys, value])
            .to_batches()
        )

    buffer = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) >= max_rows:
            yield from aggregate_tables(buffer)
            buffer = []
    if buffer:
        yield from aggregate_tables(buffer)
