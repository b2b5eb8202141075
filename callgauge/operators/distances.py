"""Multi-source shortest distances for graphs with high-degree nodes and long chains."""

from collections import defaultdict
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, stack, xxhash64

from callgauge.operators.graph import find_connected_components
from callgauge.operators.lookup import Lookup
from callgauge.sources.scratch import materialize

# Maximum number of edges plus sources for a component to be searched in a single task.
SMALL_COMPONENT_LIMIT = 200_000


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, max_local_size: int = SMALL_COMPONENT_LIMIT
) -> DataFrame:
    """Return ``node, distance, source`` for each ``node`` in or reachable from ``sources``.

    Ties go to the smallest source. Small connected components use a task-local breadth-first
    search (BFS), which takes one pass regardless of diameter. Large ones use a distributed BFS:
    each level joins its frontier to the materialized edges and writes only the next frontier.
    Removing visited hubs can split a component, so the components of the remaining graph are
    recomputed whenever the distance has doubled.
    """
    edges = materialize(edges.select("a", "b").where("a <> b"), "edges")
    frontier = sources.select("node", col("node").alias("source")).distinct()
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    results, distance = [], 0
    while True:
        components = _get_reachable_components(edges, frontier, max_local_size)
        row_counts = dict(components.groupBy("is_small").count().collect())
        num_buckets = row_counts.get(True, 0) // max_local_size + parallelism
        results.append(
            _run_local_bfs(components.where("is_small"), num_buckets, distance)
        )
        if False not in row_counts:
            return reduce(DataFrame.unionByName, results)

        large_components = components.where("not is_small")
        edges = large_components.where("b is not null").select("a", "b")
        frontier = large_components.where("b is null").select(
            col("a").alias("node"), "source"
        )
        levels, recompute_at = [], 2 * distance + 4
        while distance < recompute_at and not frontier.isEmpty():
            levels.append(frontier.withColumn("distance", lit(distance)))
            frontier = _expand_frontier(edges, levels[-2:])
            distance += 1
        results += levels
        visited = reduce(DataFrame.union, levels).select("node")
        for endpoint in ("a", "b"):
            edges = Lookup(visited.toDF(endpoint), endpoint).attach(edges, "left_anti")


def _get_reachable_components(
    edges: DataFrame, frontier: DataFrame, max_local_size: int
) -> DataFrame:
    """Return edge rows ``a, b`` and frontier rows ``a, source`` for each reachable component."""
    components = materialize(
        find_connected_components(edges).select("node", "group_id"), "groups"
    )
    df = edges.unionByName(
        frontier.withColumnRenamed("node", "a"), allowMissingColumns=True
    )
    df = Lookup(components.withColumnRenamed("node", "a"), "a").attach(df)
    df = materialize(
        df.withColumn("group_id", coalesce("group_id", "a")), "grouped-edges"
    )
    reachable = (
        df.groupBy("group_id")
        .agg(
            (count("*") <= max_local_size).alias("is_small"),
            count("source").alias("sources"),
        )
        .where("sources > 0")
    )
    return Lookup(reachable, "group_id").attach(df, "inner")


def _expand_frontier(edges: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return the next BFS frontier. Visited neighbours can only be in the last two levels."""
    adjacency = edges.select(
        stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    candidates = (
        Lookup(levels[-1], "node")
        .attach(adjacency, "inner")
        .groupBy(col("neighbour").alias("node"))
        .agg(F.min("source").alias("source"))
    )
    visited = reduce(DataFrame.union, levels)
    return materialize(candidates.join(visited, "node", "left_anti"), "frontier")


def _run_local_bfs(
    components: DataFrame, num_buckets: int, start_distance: int
) -> DataFrame:
    def run_bfs(pdf: pd.DataFrame) -> pd.DataFrame:
        is_edge = pdf["b"].notna()
        neighbours = defaultdict(list)
        for a, b in pdf.loc[is_edge, ["a", "b"]].to_numpy():
            neighbours[a].append(b)
            neighbours[b].append(a)
        # Seed the queue in source order so that ties go to the smallest source.
        frontier = pdf.loc[~is_edge, ["a", "source"]].sort_values("source").to_numpy()
        queue = [(node, start_distance, source) for node, source in frontier]
        visited = {node for node, _ in frontier}
        for node, distance, source in queue:
            unvisited = set(neighbours[node]) - visited
            visited |= unvisited
            queue += [(neighbour, distance + 1, source) for neighbour in unvisited]
        return pd.DataFrame(queue, columns=["node", "distance", "source"])

    bucket = pmod(xxhash64("group_id"), lit(num_buckets)).alias("bundle")
    buckets = components.select("a", "b", "source", bucket).groupBy("bundle")
    return buckets.applyInPandas(run_bfs, "node string, distance int, source string")
