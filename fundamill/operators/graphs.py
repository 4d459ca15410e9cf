"""Graph algorithms as iterative joins. Each pass is checkpointed to truncate the lineage."""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundamill.operators.keyed import bloom_semi_join
from fundamill.operators.skew import salted_join, with_group_aggregates
from fundamill.sources.folders import IterationCheckpointer, materialize

_STEPS_PER_PASS = 12
_HOPS_PER_PRUNING = 8


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge (src, dst) and its reverse."""
    reverse = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select(F.inline(F.array(F.struct("src", "dst"), reverse)))


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step on edges directed from higher to lower node."""
    src = F.col("src")
    dst = F.col("dst")
    min_node = F.col("least")
    min_agg = F.min(F.least(src, dst))
    large_star = with_group_aggregates(
        _symmetrize_edges(edges), ["src"], ["dst"], least=min_agg
    ).filter(dst > src)
    large_star = large_star.select(dst.alias("src"), min_node.alias("dst")).distinct()
    small_star = with_group_aggregates(large_star, ["src"], ["dst"], least=min_agg)
    new_src = F.when(dst == min_node, src).otherwise(dst)
    return small_star.select(new_src.alias("src"), min_node.alias("dst")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has no other neighbour."""
    has_lower = F.bool_or(F.col("dst") < F.col("src"))
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("src")
        .agg((has_lower & (F.count("*") > 1)).alias("inner"))
    )
    return nodes.filter(F.col("inner")).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the minimum node of its `component`, omitting that node's own row.

    Uses the alternating star contraction of Kiveris et al. (2014). It builds no adjacency lists,
    and a path converges in a number of passes logarithmic in its length.
    """
    oriented_edges = edges.filter(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    checkpointer = IterationCheckpointer()
    edges = checkpointer.materialize(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpointer.materialize(_contract_stars(edges))
    return edges.toDF("node", "component")


def nearest_seeds(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Propagate `seed` values from the seed nodes to every reachable `node`.

    Edges are treated as undirected. Each node gets its nearest `seed` and the distance in `hops`,
    with ties broken by the smallest seed. This is a multi-source breadth-first search with one pass
    per hop and no depth limit.
    """
    visited = None
    pending = [seeds.select("node", "seed", F.lit(0).alias("hops"))]
    hops = 0
    levels = pending.copy()
    edges = _symmetrize_edges(edges)
    edge_checkpointer = IterationCheckpointer()
    node_checkpointer = IterationCheckpointer()
    while not levels[-1].isEmpty():
        if hops % _HOPS_PER_PRUNING == 0:
            # Prune edges into visited nodes: they reach nothing new and soon make up most edges.
            new_nodes = reduce(DataFrame.union, pending)
            visited_dst = new_nodes.select(F.col("node").alias("dst"), "hops")
            joined = salted_join(edges, visited_dst, ["dst"], ["src"], "left")
            edges = edge_checkpointer.materialize(
                joined.filter(F.col("hops").isNull()).select("src", "dst")
            )
            visited = (
                node_checkpointer.materialize(visited.union(new_nodes))
                if visited
                else new_nodes
            )
            pending = []
        # Prefilter to the frontier's outgoing edges to avoid shuffling the rest.
        frontier = levels[-1].withColumnRenamed("node", "src")
        out_edges = salted_join(
            bloom_semi_join(edges, frontier.select("src")), frontier, ["src"], ["dst"]
        )
        neighbours = out_edges.groupBy(F.col("dst").alias("node")).agg(
            F.min("seed").alias("seed")
        )
        # A BFS level's neighbours can only be in the previous, current or next level.
        next_level = neighbours.join(
            reduce(DataFrame.union, levels), "node", "left_anti"
        )
        hops += 1
        levels = [levels[-1], materialize(next_level.withColumn("hops", F.lit(hops)))]
        pending.append(levels[-1])
    return reduce(DataFrame.union, filter(None, [visited, *pending]))


def _run_power_iterations(transitions: DataFrame, scores: DataFrame) -> DataFrame:
    """Run `_STEPS_PER_PASS` iterations. `x0` holds the latest scores, `x1` the previous, and so on.

    Score history is passed along each node's zero-weight self-loop, so an iteration is one shuffle.
    """
    history_cols = [f"x{lag}" for lag in range(1, _STEPS_PER_PASS + 1)]
    is_self_loop = F.col("src") == F.col("dst")
    aggs = [(1 + F.sum(F.col("x0") * F.col("share"))).alias("x0")] + [
        F.max(F.when(is_self_loop, F.col(f"x{lag}"))).alias(name)
        for lag, name in enumerate(history_cols)
    ]
    scores = scores.withColumns({name: F.lit(0.0) for name in history_cols})
    for _ in range(_STEPS_PER_PASS):
        scores = (
            transitions.join(scores, "src")
            .groupBy(F.col("dst").alias("src"))
            .agg(*aggs)
        )
    return scores


def _measure_steps(iterates: DataFrame) -> tuple[np.ndarray, float]:
    """Return the Gram matrix of the score deltas and the last iteration's max relative change."""
    deltas = [f"(x{lag} - x{lag + 1})" for lag in range(_STEPS_PER_PASS)]
    rows, columns = np.triu_indices(_STEPS_PER_PASS)
    sums = [
        f"sum({deltas[row]} * {deltas[column]})" for row, column in zip(rows, columns)
    ]
    *products, max_change = iterates.selectExpr(
        *sums, f"max(abs{deltas[0]} / greatest(x0, 1))"
    ).first()
    gram = np.zeros((_STEPS_PER_PASS, _STEPS_PER_PASS))
    gram[rows, columns] = gram[columns, rows] = products
    return gram, max_change or 0.0


def _extrapolation_weights(gram: np.ndarray) -> np.ndarray:
    """Return the score vector weights, summing to 1, that minimise the combined delta's norm."""
    weights = np.linalg.solve(
        gram / gram.trace() + 1e-14 * np.eye(len(gram)), np.ones(len(gram))
    )
    return weights / weights.sum()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each `node`'s PageRank `score` from distinct edges (src, dst) without self-loops.

    Redistributing the score of dangling nodes uniformly only rescales the result, so this solves
    x = 1 + damping * inflow(x) and normalises once at the end. Reduced rank extrapolation
    (Sidi, 2008) is applied between passes for as long as it speeds up convergence. Stops when no
    score's relative change in an iteration exceeds `tolerance`.
    """
    nodes = nodes.toDF("src")
    weighted_edges = with_group_aggregates(
        edges, ["src"], ["dst"], share=damping / F.count("*")
    )
    self_loops = nodes.select(
        "src", F.col("src").alias("dst"), F.lit(0.0).alias("share")
    )
    transitions = materialize(weighted_edges.unionByName(self_loops))
    scores = nodes.withColumn("x0", F.lit(1.0))
    extrapolate = True
    prev_squared_norm = np.inf
    checkpointer = IterationCheckpointer()
    while True:
        iterates = checkpointer.materialize(_run_power_iterations(transitions, scores))
        gram, max_change = _measure_steps(iterates)
        if max_change <= tolerance:
            break
        extrapolate = extrapolate and gram[0, 0] < prev_squared_norm / 2
        prev_squared_norm = gram[0, 0]
        weights = _extrapolation_weights(gram) if extrapolate else [1.0]
        weighted_sum = sum(
            F.col(f"x{lag}") * float(weight) for lag, weight in enumerate(weights)
        )
        scores = iterates.select("src", weighted_sum.alias("x0"))
    total = iterates.agg(F.sum("x0")).scalar()
    return iterates.select(
        F.col("src").alias("node"), (F.col("x0") / total).alias("score")
    )
