"""Compare the graph, overlap and sequence operators with brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import pandas as pd
import pytest

from callgauge.operators import sequences
from callgauge.operators.distances import find_nearest_sources
from callgauge.operators.graph import find_connected_components
from callgauge.operators.overlap import find_overlaps
from callgauge.operators.sequences import find_frequent_sequences
from callgauge.session import default_settings
from callgauge.sources.scratch import materialize
from tests.builders import collect_sorted_rows


def table(spark, rows, *columns):
    return spark.createDataFrame(pd.DataFrame(rows, columns=columns)).coalesce(2)


def reference_distances(edges, source):
    distances, frontier, distance = {}, {source}, 0
    while frontier:
        distances.update(dict.fromkeys(frontier, distance))
        frontier = {
            node for edge in edges if frontier & set(edge) for node in edge
        } - set(distances)
        distance += 1
    return distances


def groups(edges):
    unvisited = {node for a, b in edges if a != b for node in (a, b)}
    result = []
    while unvisited:
        component = set(reference_distances(edges, min(unvisited)))
        result += [(node, min(component), len(component)) for node in component]
        unvisited -= component
    return sorted(result)


def test_finds_connected_components_across_small_arrow_batches(spark):
    chain_edges = list(pairwise(f"c{n:03}" for n in range(300)))
    star_edges = [("hub", f"h{n}") for n in range(150)]
    edges = [
        *chain_edges,
        *star_edges,
        ("é", "z"),
        ("z", "é"),
        ("", "\U0001f600"),
        ("loop", "loop"),
    ]
    random.Random(1).shuffle(edges)
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert collect_sorted_rows(
            find_connected_components(table(spark, edges, "a", "b"))
        ) == groups(edges)


@pytest.mark.parametrize("small_group", [8, 60, 1000])
def test_finds_nearest_source_and_breaks_ties_by_smallest_id(spark, small_group):
    rng = random.Random(2)
    edges = [(f"n{rng.randrange(40)}", f"n{rng.randrange(40)}") for _ in range(70)]
    edges += [*pairwise("vwxyz"), ("far", "away")]
    edges += pairwise(["n1", *(f"tail{n}" for n in range(min(small_group, 50)))])
    sources = ["n1", "n2", "n30", "z", "v", "alone"]
    candidates_by_node = defaultdict(list)
    for source in sources:
        for node, distance in reference_distances(edges, source).items():
            candidates_by_node[node].append((distance, source))
    actual_df = find_nearest_sources(
        table(spark, edges, "a", "b"), table(spark, sources, "node"), small_group
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (node, *min(candidates)) for node, candidates in candidates_by_node.items()
    )


@pytest.mark.parametrize(
    ("crowd_size", "few_items"), [(1, 8), (3, 2), (6, 0), (1000, 8)]
)
def test_overlaps_are_exact_for_any_hot_item_threshold(spark, crowd_size, few_items):
    rng = random.Random(4)
    itemsets = {
        f"m{member}": {
            item for item in range(40) if rng.random() < (0.35 if item < 3 else 0.05)
        }
        for member in range(70)
    }
    expected_edges = [
        (a, b)
        for a, b in permutations(itemsets, 2)
        if len(itemsets[a] & itemsets[b]) >= 2
    ]
    member_items = [
        (member, item) for member, items in itemsets.items() for item in items
    ]
    overlaps = find_overlaps(
        table(spark, member_items, "member", "item"), 2, crowd_size, few_items
    )
    assert dict(collect_sorted_rows(overlaps.partners)) == Counter(
        a for a, _ in expected_edges
    )
    assert groups(collect_sorted_rows(overlaps.edges)) == groups(expected_edges)


@pytest.mark.parametrize("min_shared", [2, 3])
def test_star_edges_bound_edge_count_for_many_distinct_itemsets(spark, min_shared):
    rng = random.Random(5)
    itemsets = {f"m{member}": set(rng.sample(range(30), 4)) for member in range(1000)}
    expected_degrees = Counter(
        a
        for a, b in permutations(itemsets, 2)
        if len(itemsets[a] & itemsets[b]) >= min_shared
    )
    member_items = [
        (member, item) for member, items in itemsets.items() for item in items
    ]
    overlaps = find_overlaps(table(spark, member_items, "member", "item"), min_shared)
    assert dict(collect_sorted_rows(overlaps.partners)) == expected_degrees
    assert overlaps.edges.count() <= 8 * len(itemsets)


def test_counts_hot_item_overlaps_without_enumerating_pairs(spark):
    member_count = 20_000
    member_items_df = spark.range(member_count).selectExpr(
        "string(id) member", "explode(array(1, 2)) item"
    )
    overlaps = find_overlaps(member_items_df, 2)
    assert collect_sorted_rows(overlaps.partners.groupBy("link_count").count()) == [
        (member_count - 1, member_count)
    ]
    assert overlaps.edges.count() <= member_count + 1


def test_item_shared_by_all_members_generates_no_pairs(spark):
    member_count, group_size = 200_000, 4
    item_expr = f"explode(array(-1, id div {group_size})) item"
    member_items_df = spark.range(member_count).selectExpr(
        "string(id) member", item_expr
    )
    degrees_df = find_overlaps(member_items_df, 2, crowd_size=group_size - 1).partners
    assert collect_sorted_rows(degrees_df.groupBy("link_count").count()) == [
        (group_size - 1, member_count)
    ]


def test_finds_frequent_sequences_of_every_length(spark):
    rng = random.Random(6)
    input_sequences = [
        "".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(60)
    ]
    input_sequences += [f"{prefix}dadbdcdadbx" for prefix in "abcab"] + ["ef" * 200]
    support = Counter(
        pattern
        for seq in input_sequences
        for pattern in {seq[i:j] for j in range(len(seq) + 1) for i in range(j - 1)}
    )
    steps = [
        (n, *step) for n, seq in enumerate(input_sequences) for step in enumerate(seq)
    ]
    actual_df = find_frequent_sequences(
        table(spark, steps, "trail", "position", "item"), 5
    )
    assert [
        ("".join(items), count) for items, count in collect_sorted_rows(actual_df)
    ] == sorted((pattern, count) for pattern, count in support.items() if count >= 5)


def test_patterns_spanning_chunks_count_once_per_sequence(spark, monkeypatch):
    monkeypatch.setattr(sequences, "_STARTS_PER_STRETCH", 8)
    monkeypatch.setattr(sequences, "_FIRST_REACH", 4)
    rng = random.Random(7)
    input_sequences = [
        "".join(rng.choices("abc", k=rng.randint(1, 20))) for _ in range(80)
    ]
    shared_pattern = "".join(rng.choices("abcd", k=21))
    input_sequences += [
        f"{shared_pattern}{rare_item}{shared_pattern}" for rare_item in "xyz"
    ] + ["ab" * n for n in (9, 12, 40)]
    support = Counter(
        pattern
        for seq in input_sequences
        for pattern in {seq[i:j] for j in range(len(seq) + 1) for i in range(j - 1)}
    )
    steps = [
        (n, *step)
        for n, seq in enumerate(input_sequences)
        for step in enumerate(seq, n - 9)
    ]
    actual_df = find_frequent_sequences(
        table(spark, steps, "trail", "position", "item"), 3
    )
    assert [
        ("".join(items), count) for items, count in collect_sorted_rows(actual_df)
    ] == sorted((pattern, count) for pattern, count in support.items() if count >= 3)


def test_finds_frequent_sequences_without_broadcast(spark, no_broadcast):
    input_sequences = ["abcabc", "xabc", "ab"]
    steps = [
        (n, *step)
        for n, seq in enumerate(input_sequences)
        for step in enumerate(seq, n)
    ]
    actual_df = find_frequent_sequences(
        table(spark, steps, "trail", "position", "item"), 2
    )
    assert collect_sorted_rows(actual_df) == [
        (list("ab"), 3),
        (list("abc"), 2),
        (list("bc"), 2),
    ]


def test_mining_materializes_each_sequence_only_once(spark, monkeypatch):
    materialized_dfs = []

    def spy_materialize(df, label):
        materialized_dfs.append(materialize(df, label))
        return materialized_dfs[-1]

    monkeypatch.setattr(sequences, "materialize", spy_materialize)
    steps_df = spark.range(7000).selectExpr(
        "id div 7 trail", "id position", "id % 7 item"
    )
    assert (
        collect_sorted_rows(find_frequent_sequences(steps_df, 5), "trails")
        == [(1000,)] * 21
    )
    assert sum(df.count() for df in materialized_dfs) < 1100
