"""Connected components by alternating large-star and small-star passes.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each pass is a
per-node min and a salted join, so a high-degree node's neighbours are never collected or sorted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from dealtrail.llm.workspace import Workspace
from dealtrail.operators.skew import salted_join


def find_component_roots(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots are omitted."""
    node_cols = edges_df.columns
    oriented = edges_df.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = workspace.materialize(oriented.where("high != low").distinct())
    while True:
        min_neighbours = _find_min_neighbours(edges, workspace)
        # Large-star: connect each node's larger neighbours to its smallest neighbour.
        large_star = workspace.materialize(
            salted_join(
                edges,
                min_neighbours.selectExpr("high AS low", "lowest"),
                ["low"],
                "left",
            )
        )
        multi_hop_nodes = large_star.where("lowest IS NOT NULL").select("high")
        multi_parent_nodes = min_neighbours.where("degree > 1").select("high")
        if multi_hop_nodes.union(multi_parent_nodes).isEmpty():
            return edges.toDF("node", "root")
        edges = large_star.selectExpr("high", "coalesce(lowest, low) AS low")

        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        min_neighbours = _find_min_neighbours(edges, workspace).drop("degree")
        siblings = salted_join(edges, min_neighbours, ["high"], "inner").where(
            "low != lowest"
        )
        small_star = min_neighbours.union(siblings.select("low", "lowest")).toDF(
            "high", "low"
        )
        edges = workspace.materialize(small_star.distinct())


def _find_min_neighbours(edges: DataFrame, workspace: Workspace) -> DataFrame:
    by_node = edges.groupBy("high")
    return workspace.materialize(
        by_node.agg(F.min("low").alias("lowest"), count("*").alias("degree"))
    )
