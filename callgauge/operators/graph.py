"""Connected components for graphs with high-degree nodes and arbitrarily long chains."""

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, struct

from callgauge.operators.lookup import Lookup
from callgauge.sources.scratch import materialize

# Number of Arrow batches (10,000 edges each by default) that a task contracts at a time.
_BATCHES_PER_CHUNK = 50

_CANDIDATE_LEADER_SCHEMA = "node string, rank bigint, leader string"

_PandasBatches = Iterator[pd.DataFrame]


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, group_id, group_size`` for the string nodes of undirected edges ``a, b``.

    The graph is contracted until no edges remain: each task runs union-find on its local edges,
    each node picks the candidate leader with the lowest rank, and edge endpoints are replaced by
    their leaders. Ranks come from a hash that is reseeded in each iteration, so even a long chain
    shrinks by a constant factor every time. A component's ``group_id`` is its smallest node.
    """
    edges = materialize(edges.select("a", "b").where("a <> b"), "edges")
    mappings: list[Lookup] = []
    while not mappings or not edges.isEmpty():
        candidates = edges.mapInPandas(
            _make_local_leader_finder(seed=len(mappings)), _CANDIDATE_LEADER_SCHEMA
        )
        best_leader = F.min(struct("rank", "leader"))["leader"].alias("leader")
        leaders = Lookup(
            materialize(candidates.groupBy("node").agg(best_leader), "leaders"), "node"
        )
        mappings.append(leaders)
        contracted = _replace_with_leader(
            _replace_with_leader(edges, "a", leaders), "b", leaders
        ).where("a <> b")
        endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
        edges = materialize(contracted.select(*endpoints).distinct(), "edges")

    roots = mappings.pop()
    while mappings:
        roots = Lookup(
            materialize(
                _replace_with_leader(mappings.pop().table, "leader", roots), "roots"
            ),
            "node",
        )
    components = roots.table.groupBy("leader").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return (
        Lookup(components, "leader")
        .attach(roots.table)
        .select("node", "group_id", "group_size")
    )


def _replace_with_leader(df: DataFrame, node_col: str, leaders: Lookup) -> DataFrame:
    """Replace the node in ``node_col`` with its leader, if it has one."""
    keyed = df.select(col(node_col).alias("node"), struct("*").alias("row"))
    updated_row = col("row").withField(node_col, coalesce("leader", "node"))
    return leaders.attach(keyed).select(updated_row.alias("row")).select("row.*")


def _make_local_leader_finder(seed: int) -> Callable[[_PandasBatches], _PandasBatches]:
    def find_local_leaders(batches):
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            edges = pd.concat(chunk)
            nodes = pd.unique(edges.to_numpy().ravel())
            ranks = pd.util.hash_array(nodes, hash_key=f"{seed:016d}").view("int64")
            order = np.argsort(ranks)
            nodes = pd.Index(nodes[order])
            ranks = ranks[order]
            a = nodes.get_indexer(edges["a"])
            b = nodes.get_indexer(edges["b"])
            parent = np.arange(len(nodes))
            while (a != b).any():
                np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
                a, b = parent[a], parent[b]
            yield pd.DataFrame(
                {"node": nodes, "rank": ranks[parent], "leader": nodes[parent]}
            )

    return find_local_leaders
