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

from retailspark.operators.frames import aggregate_for_skew_join
from retailspark.session import store


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``id`` and its ``component``, the smallest reachable id, from a two-column edge list.

    The smallest id of a component has no row; see ``with_component``. Self-loops, duplicate edges and
    edges with a null endpoint are ignored. Adjacency lists are never collected: every step is a min
    aggregation, which is partially aggregated map-side, and a join, whose skewed partitions Spark splits.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    ).filter("high > low")
    # A checkpoint would keep Spark's size estimate, which every join squares; writing a table resets it.
    edges = store(edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)), "links")
    return edges.toDF("id", "component")


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component`` by joining on ``id``; an id connected to no smaller id is its own component."""
    return df.join(components, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, ["high"], F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    edges_with_min = edges.join(_min_neighbours(edges), "high")
    return edges_with_min.select(
        source_node.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter("is_high = 1 AND degree > 1").count() == 0
