"""Connected components using alternating large-star and small-star operations (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import join_back
from tillbook.sources.scratch import IterationCheckpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots themselves are omitted. Each iteration roughly halves the longest path and never increases the edge count.
    Neighbours are only aggregated to their minimum, so a node with millions of them needs no extra memory.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    checkpoint = IterationCheckpoint()
    edges = checkpoint.advance(edges.where(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = checkpoint.advance(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_back(
        edges,
        _min_neighbours(edges).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    new_source = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_back(edges, _min_neighbours(edges), ["node"])
    return joined.select(
        new_source.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf attached to exactly one root."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "id")
    degrees = endpoints.groupBy("id").agg(
        F.count_if(F.col("role") == "node").alias("hangs"), F.count("*").alias("links")
    )
    return degrees.where((F.col("hangs") > 0) & (F.col("links") > 1)).isEmpty()
