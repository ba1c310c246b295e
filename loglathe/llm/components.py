"""Distributed connected components using the alternating large-star/small-star algorithm."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from loglathe.llm.steps import stored, with_group_aggregates


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest id in its component.

    Root nodes are omitted from the result. The number of iterations is logarithmic in the length of the
    longest path, and each iteration is materialized.
    """
    src_col, dst_col = edges_df.columns
    node = col("node")
    root = col("root")
    min_neighbour = col("lowest")
    edges = edges_df.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = stored(edges.filter(node != root).distinct())
    while True:
        symmetric_edges = edges.union(edges.select("root", "node"))
        node_stats = symmetric_edges.groupBy("node").agg(
            F.min("root").alias("lowest"), count("*").alias("degree")
        )
        if node_stats.filter((min_neighbour < node) & (col("degree") > 1)).count() == 0:
            return edges
        large_star = with_group_aggregates(
            symmetric_edges, ["node"], lowest=F.min("root")
        ).filter(root > node)
        edges = large_star.select(
            root.alias("node"), least(node, min_neighbour).alias("root")
        )
        small_star = with_group_aggregates(edges, ["node"], lowest=F.min("root"))
        relinked_node = when(root == min_neighbour, node).otherwise(root)
        edges = stored(
            small_star.select(
                relinked_node.alias("node"), min_neighbour.alias("root")
            ).distinct()
        )
