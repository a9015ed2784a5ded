"""Iterative graph algorithms on an edge list with the columns `source` and `target`.

Each step is a join and an aggregation, so a high-degree node's edges never all land in one task.
State is checkpointed every few steps to keep query plans short and to tolerate executor loss.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import skew_safe_join
from shoptrail.sources.scratch import IterationCheckpointer, staged, materialize_result

# Number of steps to run as one Spark query before checkpointing and testing for convergence.
STEPS_PER_PASS = 10


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as `node`."""
    return edges.select(F.explode(F.array("source", "target")).alias("node")).distinct()


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the PageRank `score` of each `node`, within a relative error of about `tolerance`.

    Edges are followed in proportion to their positive `weight`. The scores are proportional to the
    solution of `rank = 1 + damping * flow(rank)`, which needs no special case for dangling nodes.
    Each step adds a node's residual to its rank and propagates it. After each pass, reduced rank
    extrapolation combines the steps to cancel the slowly decaying part of the residual.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions = skew_safe_join(edges, out_weights, ["source"], "inner").select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("outflow")).alias("share"),
    )
    links = staged(_add_self_loops(transitions))
    state = links.filter("is_loop").select(
        F.col("source").alias("node"),
        F.lit(0.0).alias("rank"),
        F.lit(1.0).alias("residual_0"),
    )
    residual_cols = [f"residual_{step}" for step in range(STEPS_PER_PASS + 1)]
    l1_threshold = float("inf")
    checkpointer = IterationCheckpointer()
    while True:
        for name in residual_cols[1:]:
            state = _propagate_residual(state, links, name)
        state = checkpointer.staged(state)
        gram_matrix, l1_norm, max_norm = _residual_summary(state, residual_cols)
        if max_norm <= tolerance:
            break
        # Plain iteration always reduces the residual, so fall back to it if extrapolation did not.
        weights = (
            _min_norm_weights(gram_matrix)
            if l1_norm < l1_threshold
            else np.eye(len(residual_cols))[-1]
        )
        l1_threshold = min(l1_threshold, l1_norm * damping)
        rank_weights = 1 - np.cumsum(weights)
        state = state.select(
            "node",
            (F.col("rank") + _weighted_sum(residual_cols, rank_weights)).alias("rank"),
            _weighted_sum(residual_cols, weights).alias("residual_0"),
        )
    ranks = state.select(
        "node", F.expr(" + ".join(["rank", *residual_cols])).alias("rank")
    )
    return ranks.select(
        "node", (F.col("rank") / ranks.agg(F.sum("rank")).scalar()).alias("score")
    )


def shortest_paths(edges: DataFrame, start: str) -> DataFrame:
    """Return each `node` with its minimum hop count from `start` (`depth`) and predecessor (`via`).

    Ties between equally short paths are broken by highest edge weight, then smallest predecessor.
    `depth` and `via` are both null for unreachable nodes.
    """
    links = staged(_add_self_loops(edges))
    state = links.filter("is_loop").select(
        F.col("source").alias("node"),
        F.when(F.col("source") == start, 0).alias("depth"),
        F.lit(None).cast(links.schema["source"].dataType).alias("via"),
        (F.col("source") == start).alias("is_new"),
    )
    route = F.struct(
        (F.col("depth") + (~F.col("is_loop")).cast("int")).alias("depth"),
        (-F.col("weight")).alias("lightness"),
        F.when(F.col("is_loop"), F.col("via")).otherwise(F.col("source")).alias("via"),
        (~F.col("is_loop")).alias("is_new"),
    )
    best_route = F.min(F.when(F.col("depth").isNotNull(), route)).alias("route")
    checkpointer = IterationCheckpointer()
    while not state.filter("is_new").isEmpty():
        for _ in range(STEPS_PER_PASS):
            messages = _send_messages(links, state).filter("is_loop OR is_new")
            state = (
                messages.groupBy("node")
                .agg(best_route)
                .select("node", "route.depth", "route.via", "route.is_new")
            )
        state = checkpointer.staged(state)
    return state.drop("is_new")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the id of its connected `component`.

    Every node merges into the neighbour that comes first in a pseudo-random order. This shrinks the
    graph by a constant factor, so even a long chain needs only a logarithmic number of passes
    (randomised contraction, Bögeholz et al. 2020). The first pass only merges into targets, so a
    star whose edges point to its centre is contracted in a single pass.
    """
    return materialize_result(edges.sparkSession, lambda: _contract_graph(edges))


def _contract_graph(edges: DataFrame) -> DataFrame:
    checkpointer = IterationCheckpointer()
    remaining_edges = checkpointer.staged(edges.select("source", "target").distinct())
    mappings = []
    while not mappings or not remaining_edges.isEmpty():
        hashed_endpoints = [
            F.struct(
                F.xxhash64(F.lit(len(mappings)), endpoint).alias("lot"),
                F.col(endpoint).alias("node"),
            )
            for endpoint in ("source", "target")
        ]
        representative = (
            F.least(*hashed_endpoints) if mappings else hashed_endpoints[1]
        ).alias("first")
        endpoints = remaining_edges.select(
            F.explode(F.array("source", "target")).alias("node"), representative
        )
        mapping = staged(
            endpoints.groupBy("node").agg(F.min("first")["node"].alias("component"))
        )
        mappings.append(mapping)
        contracted_edges = _relabel_nodes(
            _relabel_nodes(remaining_edges, "source", mapping), "target", mapping
        )
        remaining_edges = checkpointer.staged(
            contracted_edges.filter("source != target").distinct()
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components)
    return components


def _add_self_loops(edges: DataFrame) -> DataFrame:
    """Add a self-loop to every node so that its state carries over to the next step."""
    loops = get_nodes(edges).selectExpr(
        "node AS source", "node AS target", "true AS is_loop"
    )
    return edges.withColumn("is_loop", F.lit(False)).unionByName(
        loops, allowMissingColumns=True
    )


def _send_messages(links: DataFrame, state: DataFrame) -> DataFrame:
    """Join each link to its source's state and rename `target` to `node`."""
    messages = skew_safe_join(
        links, state.withColumnRenamed("node", "source"), ["source"], "inner"
    )
    return messages.withColumnRenamed("target", "node")


def _propagate_residual(
    state: DataFrame, links: DataFrame, output_col: str
) -> DataFrame:
    """Propagate the latest residual by one step and add each node's inflow as `output_col`."""
    passthrough_cols = [
        F.expr(f"sum(if(is_loop, {column}, 0)) AS {column}")
        for column in state.columns[1:]
    ]
    inflow = F.expr(f"sum(if(is_loop, 0, share * {state.columns[-1]})) AS {output_col}")
    return _send_messages(links, state).groupBy("node").agg(*passthrough_cols, inflow)


def _residual_summary(
    state: DataFrame, residual_cols: list[str]
) -> tuple[np.ndarray, float, float]:
    """Return the Gram matrix of the residuals, and the L1 and max norms of the last residual."""
    inner_products = [f"sum({a} * {b})" for a in residual_cols for b in residual_cols]
    norms = [
        f"coalesce({agg_func}(abs({residual_cols[-1]})), 0)"
        for agg_func in ("sum", "max")
    ]
    *values, l1_norm, max_norm = state.selectExpr(*inner_products, *norms).first()
    return (
        np.array(values, dtype=float).reshape(len(residual_cols), -1),
        l1_norm,
        max_norm,
    )


def _min_norm_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Solve for the weights, summing to 1, that give the minimum-norm combination of vectors."""
    scale = 1 / np.sqrt(np.diag(gram_matrix))
    regularized = gram_matrix * np.outer(scale, scale) + 1e-13 * np.eye(len(scale))
    weights = scale * np.linalg.solve(regularized, scale)
    return weights / weights.sum()


def _weighted_sum(columns: list[str], weights: np.ndarray) -> Column:
    return sum(F.col(name) * float(weight) for name, weight in zip(columns, weights))


def _relabel_nodes(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its component, leaving unmatched nodes unchanged."""
    joined_df = skew_safe_join(df, components.toDF(node_col, "_component"), [node_col])
    return joined_df.withColumn(node_col, F.coalesce("_component", node_col)).select(
        *df.columns
    )
