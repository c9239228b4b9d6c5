"""Graph algorithms: connected components for listings, and breadth-first search for page depth from the index.

Both use only aggregations and equi-joins. Adjacency lists are never built, so a high-degree node costs no more than
its edges. Each iteration is written to shared storage, so losing an executor recomputes at most one iteration.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotesieve.operators.joins import (
    broadcast_if_small,
    lookup_join,
    estimate_effective_rows,
)
from quotesieve.session import new_scratch_path, write_table


def find_connected_components(
    edges: DataFrame, materialize: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node of the undirected ``(a, b)`` edges.

    The root is the smallest node in its component. This is the alternating algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). The edge count never grows, and a path graph converges in a
    logarithmic number of iterations. Each iteration is written with ``materialize``, by default to a scratch table
    that is kept for the lifetime of the application.
    """
    scratch_dir = new_scratch_path(edges.sparkSession, "components")
    oriented_edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    for iteration in count():
        # Unlike a checkpoint, a table has accurate size statistics; each iteration's joins would square an estimate.
        oriented_edges = (
            materialize(oriented_edges.distinct())
            if materialize
            else write_table(oriented_edges.distinct(), f"{scratch_dir}/{iteration}")
        )
        if _has_converged(oriented_edges):
            return oriented_edges.toDF("node", "root")
        oriented_edges = _small_star(_large_star(oriented_edges))


def _get_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    """Return the minimum neighbour of each node that has a smaller one, with the node in the ``join_key`` column."""
    return (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", join_key)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min_neighbour = lookup_join(edges, _get_min_neighbours(edges, "low"), ["low"])
    return with_min_neighbour.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    with_min_neighbour = lookup_join(
        edges, _get_min_neighbours(edges, "high"), ["high"]
    )
    return with_min_neighbour.select(
        new_high.alias("high"), F.col("least").alias("low")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("n_links"),
        F.bool_or(F.col("end") == "high").alias("is_child"),
    )
    return nodes.filter(F.col("is_child") & (F.col("n_links") > 1)).isEmpty()


def compute_shortest_depths(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, depth)`` for every node reachable from ``start_nodes.node`` along ``(source, target)`` edges.

    The search is breadth-first with no depth limit. Each level writes only its newly visited nodes. ``edges`` is
    read once per level, so callers should checkpoint it.
    """
    spark = start_nodes.sparkSession
    scratch_dir = new_scratch_path(spark, "levels")
    new_nodes = start_nodes.select("node").distinct()
    schema = new_nodes.withColumn("depth", F.lit(0)).schema
    for depth in count():
        frontier = write_table(new_nodes, f"{scratch_dir}/depth={depth}").toDF("source")
        visited = spark.read.schema(schema).parquet(scratch_dir)
        frontier_size = estimate_effective_rows(frontier)
        if not frontier_size:
            return visited
        outgoing_edges = edges.join(
            broadcast_if_small(frontier, frontier_size), "source", "left_semi"
        )
        new_nodes = (
            outgoing_edges.select(F.col("target").alias("node"))
            .distinct()
            .join(visited, "node", "left_anti")
        )
