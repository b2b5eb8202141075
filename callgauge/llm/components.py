"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Edges point from the ``high`` node to the ``low`` node. Neither step collects adjacency lists: each
is an aggregation with a map-side combine, then a join that adaptive execution splits on skewed keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    struct,
    when,
)

from callgauge.sources.scratch import Materializer


def find_connected_components(
    pairs: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return ``node, root`` for each non-root node in the edge list ``a, b``.

    The root is the smallest node in its component. Every step is materialized, so losing an
    executor recomputes at most one step.
    """
    endpoints = greatest("a", "b").alias("high"), least("a", "b").alias("low")
    edges = materializer(pairs.filter(col("a") != col("b")).select(*endpoints))
    while not _is_star_forest(edges):
        edges = materializer(_small_star(materializer(_large_star(edges))))
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbour_edges(edges).toDF("lowest", "low")
    new_low = coalesce("lowest", "low").alias("low")
    return edges.join(min_neighbours, "low", "left").select("high", new_low)


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = _min_neighbour_edges(edges).toDF("lowest", "high")
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        edges.join(min_neighbours, "high")
        .select(new_high, "lowest")
        .toDF("high", "low")
        .distinct()
    )


def _min_neighbour_edges(edges: DataFrame) -> DataFrame:
    # Select the node from the aggregate rather than the grouping key to force a shuffle on this
    # side of the next join. Spark only splits a skewed join when both sides have their own shuffle.
    return (
        edges.groupBy("high")
        .agg(F.min(struct("low", "high")).alias("edge"))
        .select("edge.*")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter("is_high = 1 and n > 1").isEmpty()
