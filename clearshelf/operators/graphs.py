"""Graph algorithms implemented as iterative joins.

Input columns are read by position. The algorithms have no depth limit, never collect a node's
adjacency list, and truncate their lineage with checkpoints in the shared directory.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit

from clearshelf.functions.planning import optimizer_barrier
from clearshelf.operators.joins import lookup_join
from clearshelf.sources.storage import (
    IterationCheckpointer,
    checkpoint,
    native_checkpoint,
)

# A node gets shortcut edges through its successors only if its out-degree stays within this limit.
_MAX_SHORTCUT_DEGREE = 16

_STEPS_PER_CHECKPOINT = 5


def find_roots(links: DataFrame) -> DataFrame:
    """Return each node's root and hop count, given one (node, nullable target) row per node.

    Nodes that never reach a root are dropped. Uses pointer jumping, which doubles a link's span in each iteration.
    """
    state = links.toDF("node", "target").selectExpr(
        "node",
        "coalesce(target, node) AS reached",
        "bigint(target IS NOT NULL) AS hops",
        "target IS NULL AS ended",
    )
    checkpointer = IterationCheckpointer()
    pending_count = None
    while True:
        successors = state.toDF("reached", "next", "next_hops", "next_ended")
        jumped = state.where("NOT ended").join(successors, "reached")
        state = checkpointer.checkpoint(
            state.where("ended").union(
                jumped.selectExpr("node", "next", "hops + next_hops", "next_ended")
            )
        )
        previous_count = pending_count
        pending_count = state.where("NOT ended").count()
        if pending_count in (0, previous_count):
            return state.where("ended").drop("ended")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of an undirected graph to the smallest node in its component, which itself gets no row.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and long chains contract quickly.
    """
    edges = (
        edges.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    checkpointer = IterationCheckpointer()
    while True:
        with_low_parent = lookup_join(
            edges, _min_neighbours(edges).toDF("low", "parent"), "low", "left"
        )
        edges = with_low_parent.selectExpr(
            "high", "coalesce(parent, low) AS low"
        ).distinct()
        with_high_parent = lookup_join(edges, _min_neighbours(edges), "high")
        small_star_edges = with_high_parent.selectExpr(
            "if(low = parent, high, low) AS high", "parent AS low"
        )
        edges = checkpointer.checkpoint(small_star_edges.distinct())
        node_roles = edges.selectExpr(
            "stack(2, high, true, low, false) AS (node, is_leaf)"
        ).groupBy("node")
        if (
            node_roles.agg(expr("bool_or(is_leaf) AND count(*) > 1 AS unsettled"))
            .where("unsettled")
            .isEmpty()
        ):
            return edges


def shortest_distances(edges: DataFrame, destinations: DataFrame) -> DataFrame:
    """Return the hop count along directed edges to the nearest destination, for each node that can reach one.

    Each iteration updates a node's distance from those of its successors. Where degrees are low it also adds
    shortcut edges, so the number of iterations for a chain is roughly logarithmic in its length.
    """
    destinations = destinations.toDF("node")
    # A row with a null target holds the best distance known so far.
    state = (
        edges.toDF("node", "target")
        .join(destinations, "node", "left_anti")
        .selectExpr("*", "1L AS steps")
    )
    state = checkpoint(state.union(destinations.selectExpr("node", "NULL", "0L")))
    checkpointer = IterationCheckpointer()
    stats = None
    while True:
        state = checkpointer.checkpoint(_relax_edges(state))
        previous_stats = stats
        stats = (
            state.where("target IS NULL").selectExpr("count(*)", "sum(steps)").first()
        )
        if stats == previous_stats:
            return state.where("target IS NULL").drop("target")


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each node's PageRank, in-degree and out-degree from distinct directed edges.

    A dangling node distributes its score over all nodes. Each iteration thus adds the same amount to
    every node, and the result is a weighted sum of the flows from propagating a unit score on every
    node for 0, 1, 2, ... steps. Those flows do not depend on the weights, and after the first step
    they involve only nodes with an incoming edge.
    """
    edges = checkpoint(edges.toDF("node", "target"))
    nodes = checkpoint(
        edges.selectExpr("stack(2, node, true, target, false) AS (node, outgoing)")
        .groupBy("node")
        .agg(
            expr("count_if(NOT outgoing) AS edges_in"),
            expr("count_if(outgoing) AS edges_out"),
        )
    )
    weighted_edges = edges.join(nodes, "node").withColumn(
        "share", damping / col("edges_out")
    )
    flows = reduce(
        DataFrame.union,
        _propagate_scores(weighted_edges, iterations),
        nodes.selectExpr("node", "1D AS flow", "0 AS step"),
    )
    step_totals = dict(flows.groupBy("step").sum("flow").collect())
    # The amount each iteration adds to every node so that scores sum to 1, latest iteration first.
    weights: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            weight * step_totals.get(step, 0.0)
            for step, weight in enumerate(weights, 1)
        )
        weights.insert(0, (1 - propagated_mass) / step_totals.get(0, 1.0))
    scores = flows.groupBy("node").agg(
        F.sum(col("flow") * lit(weights)[col("step")]).alias("score")
    )
    return scores.join(nodes, "node")


def _propagate_scores(weighted_edges: DataFrame, num_steps: int) -> Iterator[DataFrame]:
    """Yield each node's incoming flow per ``step``, starting from unit scores, in batches of a few steps."""
    # The first checkpoint gives the planner size statistics for these edges; the second is scanned at every step.
    active_edges = native_checkpoint(
        checkpoint(
            weighted_edges.where("edges_in > 0").select("node", "target", "share")
        )
    )
    edge_flows = weighted_edges.withColumn("flow", lit(1.0))
    for first_step in range(1, num_steps + 1, _STEPS_PER_CHECKPOINT):
        last_step = min(first_step + _STEPS_PER_CHECKPOINT - 1, num_steps)
        inflows = []
        for step in range(first_step, last_step + 1):
            inflow = edge_flows.groupBy(expr("target AS node")).agg(
                expr("sum(flow * share) AS flow")
            )
            inflows.append(inflow.withColumn("step", lit(step)))
            # As in ``lookup_join``, but a small edge table may be broadcast, since every step reuses the broadcast.
            edge_flows = active_edges.join(
                inflow.withColumn("node", optimizer_barrier("node")), "node"
            )
        checkpointed = native_checkpoint(reduce(DataFrame.union, inflows))
        edge_flows = active_edges.join(
            checkpointed.where(col("step") == last_step), "node"
        )
        yield checkpointed


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(expr("min(low) AS parent"))


def _relax_edges(state: DataFrame) -> DataFrame:
    """Run one relaxation pass over (``node``, ``target``, ``steps``) rows, preserving all shortest distances."""
    degrees = state.groupBy("node").agg(expr("count(target) AS degree"))
    with_degree = lookup_join(state, degrees, "node")
    # Each successor contributes its distance, its edges if its degree is low, and a zero-length self-loop.
    candidates = (
        with_degree.where(isnull("target") | (col("degree") <= _MAX_SHORTCUT_DEGREE))
        .union(degrees.selectExpr("node", "node", "0L", "degree"))
        .toDF("target", "next", "next_steps", "next_degree")
    )
    # Always keep the successor's distance. Keep its edges when shortcutting, and its self-loop otherwise.
    can_shortcut = (col("next_degree") <= 1) | (
        expr("degree * next_degree") <= _MAX_SHORTCUT_DEGREE
    )
    should_keep = isnull("next") | (
        expr("next != node") & (expr("next_steps > 0") == can_shortcut)
    )
    extended = (
        with_degree.join(candidates, "target")
        .where(should_keep)
        .selectExpr("node", "next", "steps + next_steps")
    )
    return (
        state.where("target IS NULL")
        .union(extended)
        .groupBy("node", "target")
        .agg(expr("min(steps) AS steps"))
    )
