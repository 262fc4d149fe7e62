"""Iterative algorithms on weighted graphs, given as edge lists with non-null `source`, `target` and `weight`.

Each iteration is a join and an aggregation. Results are checkpointed periodically to truncate lineage,
so losing an executor requires recomputing only the iterations since the last checkpoint.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from rainfare.functions.columns import sum_or_zero
from rainfare.operators.joins import broadcast_if_small
from rainfare.session import materialize, materialize_with_metrics

_ITERATIONS_PER_CHECKPOINT = 8
_HOPS_PER_CHECKPOINT = 4
_EDGES_PER_TASK = 250_000


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each `node` with its `weight_out`, `weight_in` and PageRank `score`. Scores sum to 1.

    Dangling nodes teleport uniformly to all nodes. Teleportation goes through a virtual hub (the null node), so an
    iteration needs no global sum from the previous one and several iterations run in a single plan. Iteration stops
    when the L1 error is below `tolerance`.
    """
    edges, edge_metrics = materialize_with_metrics(edges, edges=count(lit(1)))
    nodes, node_metrics = materialize_with_metrics(
        edges.unpivot("weight", ["source", "target"], "end", "node")
        .groupBy("node")
        .agg(
            sum_or_zero(when(col("end") == "source", col("weight"))).alias(
                "weight_out"
            ),
            sum_or_zero(when(col("end") == "target", col("weight"))).alias("weight_in"),
        ),
        nodes=count(lit(1)),
    )
    if not node_metrics["nodes"]:
        return nodes.withColumn("score", lit(0.0))
    transitions = broadcast_if_small(
        _moves(edges, nodes, node_metrics["nodes"], damping)
    )
    ranks = nodes.select("node", lit(1 / node_metrics["nodes"]).alias("share"))

    num_partitions = math.ceil(edge_metrics["edges"] / _EDGES_PER_TASK)
    contraction_factor = damping**_ITERATIONS_PER_CHECKPOINT
    for _ in range(math.ceil(math.log(tolerance / 2, contraction_factor))):
        ranks, metrics = materialize_with_metrics(
            _run_power_iterations(ranks.coalesce(num_partitions), transitions),
            change=F.sum(F.abs(col("share") - col("previous"))),
            in_hub=F.sum(when(col("node").isNull(), col("share"))),
        )
        if (
            metrics["change"] * contraction_factor / (1 - contraction_factor)
            < tolerance
        ):
            break
    return nodes.join(
        ranks.select("node", (col("share") / (1 - metrics["in_hub"])).alias("score")),
        "node",
    )


def shortest_paths(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the shortest-path `weight` and `direct` edge weight from each `source` to every other reachable `target`.

    Each `by` group is a separate graph. Weights must be positive, and edges must be distinct with no self-loops.
    Paths are partitioned by source, so a hop needs no shuffle as long as the edges can be broadcast.
    """
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism

    def extend_paths(
        current_paths: DataFrame, candidate_edges: DataFrame, num_hops: int
    ) -> tuple[DataFrame, int]:
        extended = current_paths.repartition(num_partitions, *by, "source")
        for _ in range(num_hops):
            extended = _relax_paths(extended, candidate_edges, by)
        materialized, metrics = materialize_with_metrics(
            extended, improved=count_if("is_new")
        )
        return materialized, metrics["improved"]

    paths = materialize(edges).withColumns(
        {"direct": col("weight"), "is_new": lit(True)}
    )
    paths, num_improved = extend_paths(paths, _candidate_edges(paths, by), 1)
    # In a dense graph, most edges now have a shorter indirect path. Prune them to reduce fan-out in later hops.
    remaining_edges = _candidate_edges(paths, by)
    while num_improved:
        paths, num_improved = extend_paths(paths, remaining_edges, _HOPS_PER_CHECKPOINT)
    return paths.drop("is_new")


def _moves(
    edges: DataFrame, nodes: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Build the transition probabilities (`chance`) from `source` to `target`. The hub has an edge to every node."""
    hub = lit(None)
    edge_probability = damping * col("weight") / col("weight_out")
    edge_transitions = edges.join(nodes, col("source") == col("node")).select(
        "source", "target", edge_probability
    )
    to_hub = nodes.select(
        "node", hub, when(col("weight_out") > 0, 1 - damping).otherwise(1.0)
    )
    from_hub = nodes.select(hub, "node", lit(damping / num_nodes))
    hub_self_loop = edges.sparkSession.range(1, numPartitions=1).select(
        hub, hub, lit(1 - damping)
    )
    return (
        edge_transitions.union(to_hub)
        .union(from_hub)
        .union(hub_self_loop)
        .toDF("source", "target", "chance")
    )


def _run_power_iterations(ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    """Iterate until the next checkpoint, returning each node's updated rank (`share`) and input rank (`previous`)."""

    def compute_contributions(current_ranks: DataFrame) -> DataFrame:
        joined = current_ranks.join(transitions, col("node").eqNullSafe(col("source")))
        return joined.select(
            col("target").alias("node"), (col("share") * col("chance")).alias("share")
        )

    contributions = compute_contributions(ranks)
    for _ in range(_ITERATIONS_PER_CHECKPOINT - 1):
        contributions = compute_contributions(
            contributions.groupBy("node").agg(F.sum("share").alias("share"))
        )
    return (
        contributions.unionByName(
            ranks.select("node", col("share").alias("previous")),
            allowMissingColumns=True,
        )
        .groupBy("node")
        .agg(*[sum_or_zero(name).alias(name) for name in ("share", "previous")])
    )


def _candidate_edges(paths: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return edges (`via` to `next`) with no known shorter path, plus a null `next` per `via` to keep current paths."""
    shortest_edges = paths.filter(col("weight") == col("direct")).select(
        *by, "source", "target", "weight"
    )
    noop_edges = shortest_edges.select(*by, "source").distinct()
    return broadcast_if_small(
        shortest_edges.unionByName(noop_edges, allowMissingColumns=True).toDF(
            *by, "via", "next", "step"
        )
    )


def _relax_paths(
    paths: DataFrame, candidate_edges: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Extend the paths improved in the last iteration by one edge, keeping the shortest per source and target."""
    is_existing_path = col("next").isNull()
    min_weight = F.min(
        when(is_existing_path, col("weight")).otherwise(col("weight") + col("step"))
    )
    previous_weight, direct_weight = (
        F.min(when(is_existing_path, col(name))) for name in ("weight", "direct")
    )
    return (
        paths.withColumn("via", when(col("is_new"), col("target")))
        .join(candidate_edges, [*by, "via"], "left")
        .filter(is_existing_path | (col("next") != col("source")))
        .groupBy(*by, "source", coalesce("next", "target").alias("target"))
        .agg(
            min_weight.alias("weight"),
            direct_weight.alias("direct"),
            (~min_weight.eqNullSafe(previous_weight)).alias("is_new"),
        )
    )
