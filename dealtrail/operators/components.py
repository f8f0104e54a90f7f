"""Connected components for graphs of any size and diameter.

The algorithm alternates large-star and small-star passes, following Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of passes is logarithmic in the component
size, and the edge count never increases.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    isnull,
    least,
    when,
)

from dealtrail.operators.timeline import Timeline, min_before
from dealtrail.sources.scratch import ScratchDir, materialize


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the smallest node in its component.

    Root nodes and nodes with only self-loops are omitted from the result.
    """
    endpoint_cols = edges_df.columns
    directed_df = edges_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("neighbour")
    )
    with ScratchDir(edges_df.sparkSession) as scratch:
        directed_df = scratch.materialize(
            directed_df.where("node != neighbour").distinct()
        )
        while True:
            rewired_df, unconverged_count = _large_star(directed_df, scratch)
            if not unconverged_count:
                return materialize(directed_df.withColumnRenamed("neighbour", "root"))
            directed_df = scratch.materialize(_small_star(rewired_df))


def _with_smallest_neighbour(edges_df: DataFrame) -> DataFrame:
    """Add each node's `smallest` neighbour, which is null on the edge to that neighbour."""
    timeline = Timeline.of(edges_df, ["node"], ["neighbour"])
    return timeline.measure(smallest=min_before("neighbour")).rows


def _large_star(directed_df: DataFrame, scratch: ScratchDir) -> tuple[DataFrame, int]:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood.

    Also returns the number of unconverged edges. At convergence every component is a star, in
    which a node with a smaller neighbour has no other neighbours.
    """
    bidirectional_df = directed_df.union(directed_df.select("neighbour", "node"))
    observation = Observation()
    rewired_df = scratch.materialize(
        _with_smallest_neighbour(bidirectional_df)
        .select(
            when(col("neighbour") > col("node"), col("neighbour")).alias("larger"),
            least("node", "smallest").alias("centre"),
            (col("smallest") < col("node")).alias("unsettled"),
        )
        .groupBy("larger", "centre")
        .agg(bool_or("unsettled").alias("unsettled"))
        .observe(observation, count_if("unsettled").alias("unsettled"))
    )
    edges_df = rewired_df.where("larger IS NOT NULL").selectExpr(
        "larger AS node", "centre AS neighbour"
    )
    return edges_df, observation.get["unsettled"]


def _small_star(directed_df: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    is_smallest = isnull("smallest")
    rewired_df = _with_smallest_neighbour(directed_df).select(
        when(is_smallest, col("node")).otherwise(col("neighbour")).alias("node"),
        coalesce("smallest", "neighbour").alias("neighbour"),
    )
    return rewired_df.distinct()
