"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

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
    when,
)

from panelwright.llm.tables import materialize_lookup_table, store


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node of a two-column edge list. A component's root is its minimum id.

    Neighbours are aggregated to their minimum and never collected into a list, so node degree is unbounded.
    """
    endpoints = [edge_list[column] for column in edge_list.columns]
    edges = edge_list.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    edges = store(edges.where(col("node") != col("root")), "components")
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)), "components")
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_node", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("is_node").alias("is_node"), count("*").alias("degree")
    )
    return degrees.where((col("is_node") == 1) & (col("degree") > 1)).count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize_lookup_table(
        edges.groupBy("node").agg(F.min("root").alias("smallest")),
        "smallest-neighbours",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges)
    new_node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return (
        edges.join(min_neighbours, "node")
        .select(new_node.alias("node"), col("smallest").alias("root"))
        .distinct()
    )
