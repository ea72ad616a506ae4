"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in path length, the edge count never increases, and a node's adjacency list is never collected in
one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caderneta.operators.joins import lookup_join
from caderneta.session import materialize


def connected_components(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Root nodes have no row of their own."""
    directed_edges = df.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = materialize(
        directed_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined_df = lookup_join(
        edges, _min_neighbours(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = lookup_join(edges, _min_neighbours(edges), ["node"])
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("links") > 1)).isEmpty()
