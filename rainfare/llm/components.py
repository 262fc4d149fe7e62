"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, when

from rainfare.operators.joins import broadcast_if_small
from rainfare.session import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of a two-column edge list with its `root`, the smallest node in its component.

    The number of iterations is logarithmic in the longest path. Neighbours are only aggregated, never collected into
    a list, and every iteration is checkpointed. Self-loops and edges with a null endpoint are ignored.
    """
    edges = edges.toDF("one", "other").filter(col("one") != col("other"))
    edges = edges.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("lower")
    )
    while True:
        edges = materialize(edges.distinct())
        bidirectional_edges = edges.toDF("node", "other").union(
            edges.select("lower", "node")
        )
        nodes, metrics = materialize_with_metrics(
            bidirectional_edges.groupBy("node").agg(
                least(F.min("other"), "node").alias("root"),
                count("other").alias("degree"),
            ),
            # The graph has converged to stars once every node with a smaller neighbour has no other neighbour.
            unsettled=count_if((col("root") < col("node")) & (col("degree") > 1)),
        )
        roots = nodes.select("node", "root")
        if not metrics["unsettled"]:
            return roots
        edges = _small_star(_large_star(edges, roots))


def _large_star(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    return edges.join(broadcast_if_small(roots.toDF("lower", "root")), "lower").select(
        "node", col("root").alias("lower")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = broadcast_if_small(
        edges.groupBy("node").agg(F.min("lower").alias("least"))
    )
    source_node = when(col("lower") == col("least"), col("node")).otherwise(
        col("lower")
    )
    return edges.join(min_neighbours, "node").select(
        source_node.alias("node"), col("least").alias("lower")
    )
