"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It needs
a logarithmic number of iterations even on a long chain, and a node's neighbours are only ever
aggregated with ``min``, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passata.operators.joins import join_lookup
from passata.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its ``component``, given a two-column edge list.

    The minimum node itself and isolated nodes are omitted from the result.
    """
    oriented_edges = materialize(_orient_edges(edges))
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
    return oriented_edges.toDF("node", "component")


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    return oriented_edges.filter(F.col("high") != F.col("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("high", "low")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.min("end").alias("first_end")
    )
    return degrees.filter((F.col("first_end") == 0) & (F.col("edges") > 1)).isEmpty()


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", node_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = join_lookup(edges, _min_neighbours(edges, "low"), ["low"])
    return edges_with_min.select(
        "high", F.coalesce("least", "low").alias("low")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = join_lookup(edges, _min_neighbours(edges, "high"), ["high"])
    return _orient_edges(
        edges_with_min.select(F.explode(F.array("high", "low")), "least")
    )
