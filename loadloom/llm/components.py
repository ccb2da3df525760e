"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.llm.documents import disable_broadcast
from loadloom.operators.groups import join_group_stats
from loadloom.sources.workspace import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for a two-column edge list, where ``root`` is the smallest node in the component.

    Roots have no row of their own. The number of iterations grows with the logarithm of the component size, and no
    step collects a node's adjacency list.
    """
    src_col, dst_col = edges.columns
    directed_edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    while True:
        directed_edges = materialize(
            directed_edges.where(F.col("node") != F.col("root")).distinct(), "links"
        )
        if _is_star_forest(directed_edges):
            return directed_edges
        directed_edges = _small_star(_large_star(directed_edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select("node", F.lit(True).alias("points")).union(
        edges.select("root", F.lit(False))
    )
    return (
        endpoints.groupBy("node")
        .agg((F.bool_or("points") & (F.count("*") > 1)).alias("odd"))
        .where("odd")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).toDF("root", "smallest")
    joined = join_group_stats(
        edges, disable_broadcast(min_neighbours), "node", ["root"], "left"
    )
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges)
    neighbour_edges = join_group_stats(
        edges, disable_broadcast(min_neighbours), "root", ["node"]
    ).select("root", "smallest")
    return neighbour_edges.union(min_neighbours).toDF("node", "root")
