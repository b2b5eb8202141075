"""Exact top-k maximum inner product search, using one ball tree per shard.

The search runs in two passes. In the first, each query searches one shard, and its kth best score
becomes a lower bound (``floor``). In the second, all other shards use that bound to prune tree
nodes and return only the candidates that meet it. Queries are processed in blocks, so neither side
is ever broadcast or fully loaded into a single task.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from callgauge.llm.ball_tree import NO_SCORE, BallTree
from callgauge.llm.tasks import ship_package
from callgauge.sources.scratch import materialize, workspace

_HITS_SCHEMA = "query bigint, query_id bigint, vec_id bigint, score bigint"


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite values become null."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    return transform(scaled, lambda x: when(F.abs(x) < math.inf, floor(x)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = 8192,
    block_rows: int = 8192,
    leaf_size: int = 128,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for up to ``k`` top candidates per query.

    Both inputs have ``vec_id`` and an integer array ``vector``. Ties go to the smaller id, and a
    query never matches its own id. Vectors of different lengths are treated as zero-padded. A row
    is skipped if its id, its vector or a component is null, or if its squared norm overflows 64
    bits. Duplicate candidates are ranked separately, and duplicate queries each get their own
    results.
    """
    if min(k, shard_rows, block_rows, leaf_size) < 1:
        raise ValueError("k and all sizes must be positive")
    ship_package(queries.sparkSession)

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_block, shard, k, leaf_size)

    def run_search_pass(
        queries_df: DataFrame, shards_df: DataFrame, queries_per_shard: float
    ) -> DataFrame:
        n_blocks = max(math.ceil(queries_per_shard / block_rows), 1)
        query_blocks = queries_df.withColumn(
            "block", _hash_bucket("block", n_blocks)
        ).groupBy("shard", "block")
        shard_replicas = shards_df.withColumn(
            "block", _explode_buckets(n_blocks)
        ).groupBy("shard", "block")
        return query_blocks.cogroup(shard_replicas).applyInArrow(
            search_shard, _HITS_SCHEMA
        )

    with workspace(queries.sparkSession, "search") as checkpoint:
        queries, candidates = checkpoint(_index_valid_vectors(queries)), checkpoint(
            _index_valid_vectors(candidates)
        )
        n_queries = queries.count()
        n_shards = max(math.ceil(candidates.count() / shard_rows), 1)
        assigned_shard = _hash_bucket("shard", n_shards)
        shards_df = candidates.withColumn("shard", assigned_shard)

        initial_queries_df = queries.withColumns(
            {"shard": assigned_shard, "floor": lit(NO_SCORE)}
        )
        initial_hits_df = checkpoint(
            run_search_pass(initial_queries_df, shards_df, n_queries / n_shards)
        )
        kth_score = when(count("*") == k, F.min("score")).alias("floor")
        fanout_queries_df = (
            queries.join(
                initial_hits_df.groupBy(col("query").alias("row")).agg(kth_score),
                "row",
                "left",
            )
            .withColumn("shard", _explode_buckets(n_shards))
            .filter(col("shard") != assigned_shard)
        )
        rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("score"), "vec_id")
        )
        hits_df = initial_hits_df.union(
            run_search_pass(fanout_queries_df, shards_df, n_queries)
        )
        ranked_df = hits_df.select("query_id", rank.alias("rank"), "vec_id", "score")
        return materialize(ranked_df.filter(col("rank") <= k), "neighbours")


def _index_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    """Drop invalid rows and add a unique ``row`` id so that duplicates also partition evenly."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return vectors_df.filter(
        col("vec_id").isNotNull() & (squared_norm < 2.0**63)
    ).select(
        monotonically_increasing_id().alias("row"),
        col("vec_id").cast("bigint"),
        col("vector").cast("array<bigint>"),
    )


def _hash_bucket(salt: str, n_buckets: int) -> Column:
    return pmod(xxhash64(lit(salt), "row"), lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(n_buckets - 1)))


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, leaf_size: int
) -> pa.Table:
    column_names = ["query", "query_id", "vec_id", "score"]
    if not len(queries) or not len(shard):
        return pa.table([pa.array([], pa.int64())] * len(column_names), column_names)
    query_vectors, shard_vectors = (
        table["vector"].combine_chunks() for table in (queries, shard)
    )
    n_dims = max(
        vectors.value_lengths().to_numpy().max()
        for vectors in (query_vectors, shard_vectors)
    )
    tree = BallTree(
        shard["vec_id"].to_numpy(), _to_matrix(shard_vectors, n_dims), leaf_size
    )
    lower_bounds = queries["floor"].fill_null(NO_SCORE).to_numpy()
    top_k = tree.search(
        queries["vec_id"].to_numpy(), _to_matrix(query_vectors, n_dims), lower_bounds, k
    )
    is_hit = (top_k.scores > NO_SCORE) & (top_k.scores >= lower_bounds[:, None])
    query_keys = queries.select(["row", "vec_id"]).take(np.nonzero(is_hit)[0])
    return pa.table(
        [*query_keys.columns, top_k.ids[is_hit], top_k.scores[is_hit]], column_names
    )


def _to_matrix(vectors: pa.ListArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[np.arange(n_dims) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix
