"""Exact deduplication as a stateful streaming query.

The RocksDB state store has no TTL and maps each digest to its *anchor*: the id and locator (file
path and row index) of the first document with that digest. Texts are never stored in the state.
When a later document matches a digest, both texts are fetched by locator and compared in full, so
even a hash collision cannot merge different texts.

The state is a streaming aggregation, so duplicates are combined map-side before the shuffle.
Downstream joins read materialized tables, which lets adaptive execution split skewed partitions
caused by large duplicate groups.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    explode,
    length,
    lit,
    replace,
    sha2,
    struct,
    when,
    xxhash64,
)

from callgauge.llm.corpus import ASCII_WHITESPACE, id_sort_key, text_or_empty
from callgauge.operators.lookup import broadcast_if_small
from callgauge.session import default_settings
from callgauge.sources.files import Location
from callgauge.sources.logs import FileLog
from callgauge.sources.scratch import (
    Materializer,
    materialize,
    save,
    new_scratch_path,
    workspace,
)

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # The query stops once it has caught up, so executors need not keep the state store loaded.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}

_OCCURRENCE_SCHEMA = """
    doc_id bigint, locator struct<file: string, row: bigint>, n_chars int, digest string,
    anchor_id bigint, variant string
"""


def sha256(content: Column) -> Column:
    return sha2(content, 256)


@dataclass(kw_only=True)
class DedupStream:
    """Finds duplicate texts in ``source``, a Parquet file or append-only directory.

    Texts are compared with ASCII whitespace removed; null is treated as empty. State and results
    are persisted under ``folder``, so later runs read only new files, except to fetch anchor
    texts. Source files must therefore stay in place after they have been processed.
    """

    spark: SparkSession
    source: str
    folder: str
    schema: str = "doc_id bigint, text string"
    files_per_batch: int | None = None
    digest: Callable[[Column], Column] = sha256

    def catch_up(self) -> Self:
        """Process all available files, then stop."""
        docs = FileLog(self.source, self.files_per_batch).stream(
            self.spark, self.schema
        )
        occurrence = struct(
            current_timestamp().alias("read_at"),
            id_sort_key().alias("rank"),
            col("doc_id").cast("bigint").alias("doc_id"),
            _row_locator(),
            length(text_or_empty()).alias("n_chars"),
        )
        occurrences = docs.select(
            self.digest(_normalized_text()).alias("digest"), occurrence.alias("arrival")
        )
        # Both branches below reuse this small shuffle, so the texts are hashed only once.
        occurrences = occurrences.repartition("arrival")
        anchors = occurrences.groupBy("digest").agg(F.min("arrival").alias("anchor"))
        writer = (
            occurrences.unionByName(anchors, allowMissingColumns=True)
            .writeStream.outputMode("update")
            .foreachBatch(self._record)
            .trigger(availableNow=True)
        )
        with default_settings(self.spark, _STATE_STORE_CONF):
            query = writer.start(checkpointLocation=f"{self.folder}/state")
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self

    def groups(self) -> DataFrame:
        """Return ``doc_id, keep_id, group_size, kept, digest, anchor_id, locator`` per processed row.

        Exactly one row is kept per duplicate group: the longest in code points, with ties broken
        by smallest id (nulls last), then by locator. Identical rows count as ordinary duplicates.
        ``keep_id`` can change when a longer duplicate arrives; ``anchor_id`` never does.
        """
        self._sightings.make_folder()
        occurrences = self.spark.read.schema(_OCCURRENCE_SCHEMA).parquet(
            self._sightings.uri
        )
        sort_key = struct(-col("n_chars"), id_sort_key(), "locator", "doc_id")
        duplicate_groups = (
            occurrences.groupBy("digest", "variant")
            .agg(F.min(sort_key).alias("keeper"), count("*").alias("size"))
            .filter(col("size") > 1)
        )
        is_unique = col("keeper").isNull()
        return occurrences.join(
            materialize(duplicate_groups, "copies"), ["digest", "variant"], "left"
        ).select(
            "doc_id",
            when(is_unique, col("doc_id"))
            .otherwise(col("keeper.doc_id"))
            .alias("keep_id"),
            coalesce("size", lit(1)).alias("group_size"),
            (is_unique | (col("keeper.locator") == col("locator"))).alias("kept"),
            "digest",
            "anchor_id",
            "locator",
        )

    @property
    def _sightings(self) -> Location:
        return Location(self.spark, f"{self.folder}/sightings")

    def _record(self, batch: DataFrame, batch_id: int) -> None:
        """Write each occurrence with its anchor id and variant. Idempotent on batch replay."""
        with workspace(self.spark, "arrivals") as materializer:
            batch = materializer(batch)
            anchors = batch.filter(col("anchor").isNotNull()).select(
                "digest",
                col("anchor.doc_id").alias("anchor_id"),
                col("anchor.locator").alias("anchor"),
            )
            occurrences = batch.filter(col("arrival").isNotNull()).select(
                "digest", "arrival.*"
            )
            occurrences = materializer(
                occurrences.drop("read_at", "rank").join(anchors, "digest")
            )
            is_candidate = col("locator") != col("anchor")
            first_occurrences = occurrences.filter(~is_candidate).withColumn(
                "variant", lit("")
            )
            candidates = self._compare(occurrences.filter(is_candidate), materializer)
            staging_dir = self._sightings.draft()
            first_occurrences.unionByName(candidates).write.parquet(staging_dir.uri)
            staging_dir.publish_as(self._sightings / f"batch={batch_id}")

    def _compare(self, candidates: DataFrame, materializer: Materializer) -> DataFrame:
        """Add ``variant``: empty if the normalized text matches the anchor's, else ``=<text>``."""
        locators = candidates.select(
            explode(array("locator", "anchor")).alias("locator")
        )
        files = [
            unquote(file)
            for (file,) in locators.select("locator.file").distinct().collect()
        ]
        if not files:
            return candidates.withColumn("variant", lit(""))
        locator_hash = xxhash64("locator").alias("mark")
        contents = materializer(
            self.spark.read.schema(self.schema)
            .parquet(*files)
            .select(_row_locator(), "text")
            .select("*", locator_hash)
            .join(
                broadcast_if_small(
                    materializer(locators.select(locator_hash).distinct())
                ),
                "mark",
                "left_semi",
            )
            .select("locator", _normalized_text().alias("content"))
        )
        is_collision = col("content") != col("anchor_content")
        variant = when(is_collision, concat(lit("="), "content")).otherwise("")
        return (
            candidates.join(contents, "locator")
            .join(contents.toDF("anchor", "anchor_content"), "anchor")
            .select(*candidates.columns, variant.alias("variant"))
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by text using :class:`DedupStream`, preserving all columns.

    Null, empty and whitespace-only texts form one group. Locators require a file path, so the
    input is first written to the shared scratch directory.
    """
    spark = docs.sparkSession
    scratch_dir = new_scratch_path(docs.sparkSession, "exact-dedup")
    columns = [
        name if name in ("doc_id", "text") else f"c{i}"
        for i, name in enumerate(docs.columns)
    ]
    staged_docs = save(docs.toDF(*columns), f"{scratch_dir}/rows")
    schema = staged_docs.select("doc_id", "text").schema.toDDL()
    stream = DedupStream(
        spark=spark, source=f"{scratch_dir}/rows", folder=scratch_dir, schema=schema
    )
    duplicates = materialize(
        stream.catch_up().groups().filter("not kept").select("locator"), "dropped"
    )
    deduplicated = staged_docs.select(*columns, _row_locator()).join(
        broadcast_if_small(duplicates), "locator", "left_anti"
    )
    return deduplicated.select(columns).toDF(*docs.columns)


def _normalized_text() -> Column:
    # Literal replacements operate on bytes and are faster than a regex or ``translate``.
    content = text_or_empty()
    for char in ASCII_WHITESPACE:
        content = replace(content, lit(char))
    return content


def _row_locator() -> Column:
    file_path = col("_metadata.file_path")
    row_index = col("_metadata.row_index")
    return struct(file_path.alias("file"), row_index.alias("row")).alias("locator")
