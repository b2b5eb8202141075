import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from callgauge.llm.components import find_connected_components
from callgauge.llm.minhash import MinHash
from callgauge.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from callgauge.llm.queries import near_duplicate_components
from callgauge.sources.scratch import workspace
from tests.llm.corpora import (
    brute_force_components,
    make_documents_df,
    apply_random_edits,
    generate_words,
    shingle_set,
    row_counts,
    with_clashing_columns,
)


def test_components_match_brute_force(spark, corpus, corpus_dir):
    component_ids = brute_force_components(corpus, width=3, percent=85)
    assert row_counts(near_duplicate_components(spark, corpus_dir)) == Counter(
        (
            doc_id,
            len(shingle_set(text, 3)),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, text, *_ in corpus
    )


def test_large_lsh_buckets_keep_edges_not_involving_first_member(spark, no_broadcast):
    rng = random.Random(2)
    passage = generate_words(rng, 150)
    texts = [passage + generate_words(rng, 45, "de") for _ in range(120)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[60:80]]
    texts += [apply_random_edits(rng, passage, rng.randint(2, 4)) for _ in range(60)]
    rows = list(enumerate(map(" ".join, texts)))
    expected = brute_force_components(rows, width=5, percent=80)
    assert 100 < len(set(expected.values())) < 180
    result_df = find_near_duplicates(make_documents_df(spark, rows), tile_rows=4)
    assert row_counts(result_df, "doc_id", "component_id") == Counter(expected.items())


def test_applies_exact_threshold_and_handles_null_and_duplicate_ids(spark):
    def make_text(prefix, n_words):
        return " ".join(f"{prefix}{n}" for n in range(n_words))

    rows = [
        (7, make_text("a", 100)),
        (7, make_text("a", 100)),
        (None, make_text("a", 85)),
    ]
    rows += [
        (3, make_text("b", 100)),
        (7, make_text("b", 84)),
        (None, "alone"),
        (8, None),
        (9, None),
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), MinHash(1, threshold=0.85)
    )
    assert row_counts(result_df.drop("doc")) == Counter(
        [(7, 100, 7, True), (7, 100, 7, True), (None, 85, 7, False), (3, 100, 3, True)]
        + [(7, 84, 7, True), (None, 1, None, True), (8, 0, 8, True), (9, 0, 9, True)]
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(generate_words(random.Random(0), 80))
    expected_rows = [(1, text), (3, "other"), (4, None), (5, ""), (None, "third")]
    rows = [*expected_rows, (1, text), (2, text + " more"), (None, text), (3, "other")]
    deduped_df = drop_near_duplicates(
        with_clashing_columns(make_documents_df(spark, rows))
    )
    assert row_counts(deduped_df) == row_counts(
        with_clashing_columns(make_documents_df(spark, expected_rows))
    )


def test_lsh_collision_rate_matches_theoretical_probability():
    minhash = MinHash(1, threshold=0.8)
    texts = [
        " ".join(f"{p}-{n}" for n in range(s, s + 90))
        for p in range(400)
        for s in (0, 10)
    ]
    buckets = np.array(minhash.sketch(pa.array(texts))[2].to_pylist())
    assert (buckets[::2] == buckets[1::2]).mean() == pytest.approx(
        0.8**minhash.band_rows, abs=0.02
    )


def test_finds_connected_components_of_shuffled_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(500, 600)),
        (5, 5),
        (999, 500),
    ]
    with workspace(spark, "test") as store:
        roots = row_counts(
            find_connected_components(
                spark.createDataFrame(edges, "a int, b int"), store
            )
        )
    expected = [(n, 100) for n in range(101, 160)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]
    assert roots == Counter(expected)
