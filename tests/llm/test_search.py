import math
from collections import Counter

import numpy as np
import pytest

from callgauge.llm.ball_tree import NO_SCORE, BallTree, TopKResults
from callgauge.llm.queries import nearest_embeddings
from callgauge.llm.search import top_inner_products
from tests.llm.corpora import assert_matches_sql, row_counts, with_clashing_columns

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    hits = Counter()
    for query_id, query in queries:
        other_candidates = ((n, vector) for n, vector in candidates if n != query_id)
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), n)
            for n, vector in other_candidates
        )
        hits.update(
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(ranked[:k], 1)
        )
    return hits


def test_matches_reference_sql(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(400, 6)).tolist()
    vectors[50], vectors[7] = None, None
    for row_index, invalid_value in {
        100: None,
        8: math.nan,
        150: math.inf,
        9: -math.inf,
    }.items():
        vectors[row_index][1] = invalid_value
    embeddings_df = spark.createDataFrame(
        enumerate(vectors), "vec_id bigint, embedding array<float>"
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_matches_sql(spark, nearest_embeddings, str(tmp_path), "embeddings")


@pytest.mark.parametrize("shard_rows", [3, 70])
def test_matches_brute_force_across_shards_and_blocks_with_ties(spark, shard_rows):
    rows = list(enumerate(np.random.default_rng(1).integers(-2, 3, (200, 3)).tolist()))
    rows += [
        *rows[:10],
        (300, []),
        (301, [1]),
        (302, [2**30 + 1] * 4),
        (303, [2**30 + 3] * 5),
    ]
    invalid_rows = [(None, [9, 9, 9]), (400, None), (401, [1, None]), (402, [2**62, 1])]
    queries = rows[-30:]
    input_dfs = [
        spark.createDataFrame(valid_rows + invalid_rows, VECTOR_SCHEMA)
        for valid_rows in (queries, rows)
    ]
    size_options = {"shard_rows": shard_rows, "block_rows": 12, "leaf_size": 4}
    result_df = top_inner_products(
        *map(with_clashing_columns, input_dfs), k=5, **size_options
    )
    assert row_counts(result_df) == brute_force_top_k(queries, rows, k=5)


@pytest.mark.parametrize("rows", [[], [(1, [1]), (2, [-1]), (3, [0])]])
def test_handles_fewer_than_k_candidates(spark, rows):
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    assert row_counts(
        top_inner_products(vectors_df, vectors_df, k=5)
    ) == brute_force_top_k(rows, rows, k=5)


def test_ball_tree_prunes_most_clustered_vectors_and_all_with_high_min_score(
    monkeypatch,
):
    rng = np.random.default_rng(2)
    centres = rng.integers(-999, 999, (32, 8))
    vectors = np.repeat(centres, 64, axis=0) + rng.integers(0, 9, (2048, 8))
    tree = BallTree(np.arange(2048), vectors, leaf_size=16)
    score_counts = []
    original_offer = TopKResults.offer

    def offer_spy(self, queries, scores, ids):
        score_counts.append(scores.size)
        original_offer(self, queries, scores, ids)

    monkeypatch.setattr(TopKResults, "offer", offer_spy)
    tree.search(np.full(32, -1), vectors[::64], np.full(32, 10**9), k=3)
    assert not score_counts
    top_k = tree.search(np.full(32, -1), vectors[::64], np.full(32, NO_SCORE), k=3)
    assert (top_k.scores == -np.sort(-vectors[::64] @ vectors.T)[:, :3]).all()
    assert sum(score_counts) < 32 * 2048 / 4
