"""Cluster near-duplicate documents: MinHash LSH finds candidates, full shingle sets verify them.

Documents with identical shingle sets are first collapsed into one node. Buckets with the same
smallest member, their *host*, are processed together to avoid comparing the same near duplicates
once per band. Candidate pairs are never materialized, and bucket sizes are not capped:

1. Each host's members are hash-partitioned into tiles of bounded size, with the host replicated to
   every tile. A tile emits only the edges needed to connect its components. This fully resolves
   small groups and connects large groups of near duplicates.
2. A host with multiple tiles that still has multiple components may be missing edges between them.
   Its members are compared in a second set of tiles, skipping pairs within its largest component.

In both steps, texts are joined only to members that pass the signature filter. Joins on bucket or
host read materialized tables, so adaptive query execution can split skewed partitions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from callgauge.llm.components import find_connected_components
from callgauge.llm.corpus import document_key, row_struct
from callgauge.llm.minhash import SKETCH_SCHEMA, MinHash
from callgauge.llm.tasks import Batches, iter_chunks, map_batches, map_texts, valid_text
from callgauge.llm.tiles import Tile
from callgauge.operators.lookup import broadcast_if_small
from callgauge.sources.scratch import Materializer, materialize, workspace

# When sizing tiles, a document counts as one extra row per this many shingles.
_SHINGLES_PER_ROW = 2000

# With more blocks than this, counting a host's shingles is cheaper than comparing its tiles.
_HOT_BUCKET_BLOCKS = 8

_TILE_KEYS = ["host", "row", "column"]


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_rows: int = 512
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, n_shingles, component_id, kept, doc`` per row.

    ``component_id`` is the smallest id in a connected component of similar documents, and ``kept``
    flags the document with that id. Null texts and texts without words are never linked. Duplicate
    rows count as one document, but each gets an output row. Null ids sort last, so
    ``component_id`` is null only if every id in the component is null.
    """
    with workspace(docs.sparkSession, "near-dedup") as store:
        sketches = store(
            map_texts(docs, minhash.sketch, SKETCH_SCHEMA, ["doc_id", document_key()])
        )
        first_doc = F.min(struct("doc", "n_shingles", "signature", "buckets")).alias(
            "first"
        )
        unique_sets = (
            sketches.filter(col("n_shingles") > 0).groupBy("set_digest").agg(first_doc)
        )
        unique_sets = store(unique_sets.select("set_digest", "first.*"))

        members = _members_by_host(unique_sets, store)
        candidate_keys = broadcast_if_small(store(members.select("doc").distinct()))
        texts = docs.select(document_key(), "text").join(
            candidate_keys, "doc", "left_semi"
        )
        texts = store(texts.dropDuplicates(["doc"]).withColumn("text", valid_text()))
        roots = (
            _SimilarityLinker(minhash, texts, tile_rows, store)
            .components(members)
            .toDF("doc", "root")
        )

        root = coalesce("root", "doc")
        set_roots = unique_sets.join(roots, "doc", "left").select(
            "set_digest", root.alias("root")
        )
        root_id = when(root["id"] == col("doc.id"), col("doc_id")).otherwise(root["id"])
        result = sketches.join(set_roots, "set_digest", "left").select(
            "doc_id",
            "n_shingles",
            root_id.alias("component_id"),
            (root == col("doc")).alias("kept"),
            "doc",
        )
        return materialize(result, "components")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row per component from :func:`find_near_duplicates`, preserving all columns.

    Among rows with the same id and text, an arbitrary one is kept.
    """
    doc_counts = find_near_duplicates(docs, minhash).groupBy("doc", "kept").count()
    duplicates = materialize(
        doc_counts.filter("not kept or count > 1").drop("count"), "duplicates"
    )
    rows = docs.select(document_key(), row_struct())
    unique_rows = rows.join(broadcast_if_small(duplicates), "doc", "left_anti")
    repeated_rows = rows.join(
        broadcast_if_small(duplicates.filter("kept")), "doc", "left_semi"
    )
    return unique_rows.union(repeated_rows.dropDuplicates(["doc"])).select("row.*")


def _members_by_host(unique_sets: DataFrame, store: Materializer) -> DataFrame:
    """Return ``host, doc, n_shingles, signature, weight`` for buckets with multiple members."""
    members = unique_sets.select(explode("buckets").alias("bucket"), "doc")
    buckets = members.groupBy("bucket").agg(
        F.min("doc").alias("host"), count("*").alias("size")
    )
    host_members = members.join(store(buckets.filter("size > 1")), "bucket").select(
        "host", "doc"
    )
    weight = (1 + floor(col("n_shingles") / _SHINGLES_PER_ROW)).alias("weight")
    doc_metadata = unique_sets.select("doc", "n_shingles", "signature", weight)
    return store(host_members.distinct().join(doc_metadata, "doc"))


@dataclass
class _SimilarityLinker:
    """Links similar members of each host. ``texts`` must hold ``doc, text`` for every member."""

    minhash: MinHash
    texts: DataFrame
    tile_rows: int
    store: Materializer

    def components(self, members: DataFrame) -> DataFrame:
        host_sizes = members.groupBy("host").agg(
            self._blocks_for(F.sum("weight")).alias("blocks")
        )
        members = self.store(members.join(self.store(host_sizes), "host"))
        roots = find_connected_components(
            self._links(_build_host_tiles(members)), self.store
        )

        multi_tile_members = members.filter("blocks > 1").drop("blocks")
        if multi_tile_members.isEmpty():
            return roots
        with_roots = multi_tile_members.join(roots.toDF("doc", "root"), "doc", "left")
        with_roots = self.store(with_roots.withColumn("root", coalesce("root", "doc")))
        unresolved = self._without_loners(self._unsettled(with_roots))
        edges = self._links(_build_cross_component_tiles(unresolved))
        return find_connected_components(edges.union(roots), self.store)

    def _links(self, tiles: DataFrame) -> DataFrame:
        minhash = self.minhash

        def find_candidates(rows: pa.Table) -> pa.Table:
            return Tile(rows, minhash).suspects()

        def verify_edges(rows: pa.Table) -> pa.Table:
            return Tile(rows, minhash).links()

        tiles = tiles.select(*_TILE_KEYS, "doc", "root", "n_shingles", "signature")
        candidates = tiles.groupBy(_TILE_KEYS).applyInArrow(
            find_candidates, tiles.schema
        )
        with_texts = candidates.join(self.texts, "doc").groupBy(_TILE_KEYS)
        schema = tiles.select("root", "root").toDF("a", "b").schema
        return with_texts.applyInArrow(verify_edges, schema).distinct()

    def _blocks_for(self, weight: Column) -> Column:
        return ceil(weight / self.tile_rows)

    def _unsettled(self, members: DataFrame) -> DataFrame:
        """Return the members of hosts with multiple components, with each host's block layout.

        ``major`` is the host's largest component. The first ``minor_blocks`` of its ``blocks`` are
        reserved for members of the other components.
        """
        minor_blocks = self._blocks_for(F.sum("weight") - F.max("weight"))
        layouts = (
            members.groupBy("host", "root")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("host")
            .agg(
                max_by("root", "weight").alias("major"),
                minor_blocks.alias("minor_blocks"),
                (minor_blocks + self._blocks_for(F.max("weight"))).alias("blocks"),
            )
        )
        return self.store(
            members.join(self.store(layouts.filter("minor_blocks > 0")), "host")
        )

    def _without_loners(self, members: DataFrame) -> DataFrame:
        """Prune members of hot hosts that have too many unique shingles to match any other member.

        A host can become a hot key when many otherwise different documents share a passage.
        """
        is_hot = col("minor_blocks") > _HOT_BUCKET_BLOCKS
        hot_members = members.filter(is_hot)
        minhash = self.minhash
        if hot_members.isEmpty():
            return members

        def explode_shingles(batches: Batches) -> Batches:
            for chunk in iter_chunks(batches):
                hashes, offsets = minhash.shingle_hashes(chunk["text"])
                doc_keys = chunk["doc"].take(
                    np.repeat(np.arange(len(chunk)), np.diff(offsets))
                )
                yield pa.record_batch({"doc": doc_keys, "hash": hashes.view(np.int64)})

        texts = self.texts.join(hot_members.select("doc"), "doc", "left_semi")
        unique_counts = (
            map_batches(
                texts, explode_shingles, texts.select("doc").schema.add("hash", "long")
            )
            .groupBy("hash")
            .agg(F.min("doc").alias("doc"), count("*").alias("owners"))
            .filter("owners = 1")
            .groupBy("doc")
            .count()
        )
        can_match = minhash.reaches(
            col("n_shingles") - zeroifnull("count"), col("n_shingles")
        )
        candidates = (
            hot_members.join(unique_counts, "doc", "left")
            .filter(can_match)
            .drop("count")
        )
        remaining = members.filter(~is_hot).unionByName(candidates)
        return self._unsettled(
            self.store(remaining.drop("major", "minor_blocks", "blocks"))
        )


def _build_host_tiles(members: DataFrame) -> DataFrame:
    block = pmod(xxhash64("doc"), "blocks")
    all_blocks = sequence(lit(0), col("blocks") - 1)
    rows = when(col("doc") == col("host"), all_blocks).otherwise(array(block))
    return members.withColumns(
        {"root": col("doc"), "row": explode(rows), "column": lit(0)}
    )


def _build_cross_component_tiles(members: DataFrame) -> DataFrame:
    """Build one tile for each pair of distinct blocks that includes at least one minor block."""
    minor_blocks = col("minor_blocks")
    blocks = col("blocks")
    doc_hash = xxhash64("doc")
    is_minor = col("root") != col("major")
    major_block = minor_blocks + pmod(doc_hash, blocks - minor_blocks)
    block = when(is_minor, pmod(doc_hash, minor_blocks)).otherwise(major_block)
    partners = sequence(lit(0), when(is_minor, blocks).otherwise(minor_blocks) - 1)
    tile = {"row": least(block, "partner"), "column": greatest(block, "partner")}
    return members.withColumn(
        "partner", explode(array_remove(partners, block))
    ).withColumns(tile)
