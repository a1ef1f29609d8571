"""Weighted PageRank, iterated to convergence with joins and aggregations over the edge table."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    element_at,
    expr,
    first,
    lit,
    when,
)

from skytally.functions.rows import explode_projections
from skytally.operators.joins import broadcast_if_small
from skytally.operators.lineage import as_table, materialize, observe_metrics

_STEPS_PER_PASS = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Return each ``node`` with its total outgoing ``weight`` and its ``score``. Scores sum to 1.

    ``edges`` has one row per ordered pair of nodes, with a ``weight``. A dangling node
    distributes its score over all nodes. That only rescales the solution of
    ``rank = 1 + damping * inflow``, so this system is solved and then normalised.

    Plain power iteration would take about 170 steps. Each pass therefore runs a few steps and
    extrapolates from them, until a step's L1 change is within ``tolerance`` times the total rank.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    edges = materialize(edges)
    endpoints = explode_projections(
        {"node": col("source"), "weight": col("weight")},
        {"node": col("target"), "weight": 0},
    )
    nodes = materialize(
        edges.select(endpoints).groupBy("node").agg(F.sum("weight").alias("weight"))
    )
    transitions = edges.join(nodes.toDF("source", "total"), "source").select(
        col("source").alias("node"),
        "target",
        (damping * col("weight") / col("total")).alias("share"),
    )
    # A self-loop with a null share carries each node's rank history to the next step.
    transitions = broadcast_if_small(
        transitions.union(nodes.select("node", "node", lit(None)))
    )

    state = nodes.select("node", array(lit(1.0)).alias("ranks"))
    latest_rank = element_at("ranks", -1)
    deltas = _changes()
    while True:
        for _ in range(_STEPS_PER_PASS):
            state = _power_iteration_step(state, transitions)
        state, total_rank, residual = observe_metrics(
            as_table, state, F.sum(latest_rank), F.sum(F.abs(deltas[-1]))
        )
        if total_rank is None or residual <= tolerance * total_rank:
            scores = state.select(
                "node", (latest_rank / lit(total_rank)).alias("score")
            )
            return nodes.join(scores, "node")
        state = state.select(
            "node", array(_extrapolate_ranks(state, residual)).alias("ranks")
        )


def _power_iteration_step(state: DataFrame, transitions: DataFrame) -> DataFrame:
    """Append each node's next rank to its ``ranks``."""
    transition_weight = col("share")
    rank_history = first(
        when(transition_weight.isNull(), col("ranks")), ignorenulls=True
    )
    inflow = coalesce(F.sum(transition_weight * element_at("ranks", -1)), lit(0.0))
    return (
        state.join(transitions, "node")
        .groupBy(col("target").alias("node"))
        .agg(array_append(rank_history, 1 + inflow).alias("ranks"))
    )


def _changes() -> list[Column]:
    return [
        expr(f"ranks[{step + 1}] - ranks[{step}]") for step in range(_STEPS_PER_PASS)
    ]


def _extrapolate_ranks(state: DataFrame, residual: float) -> Column:
    """Combine a pass's ranks linearly to minimise the residual (reduced-rank extrapolation).

    Fall back to the latest rank unless this improves on ``residual``, which guarantees convergence.
    """
    deltas, num_steps = _changes(), _STEPS_PER_PASS
    pairs = list(combinations_with_replacement(range(num_steps), 2))
    gram_matrix = np.zeros((num_steps, num_steps))
    dot_products = state.agg(*(F.sum(deltas[i] * deltas[j]) for i, j in pairs)).first()
    for (i, j), value in zip(pairs, dot_products):
        gram_matrix[i, j] = gram_matrix[j, i] = value
    weights = np.linalg.solve(
        gram_matrix + 1e-13 * np.diag(np.diag(gram_matrix)), np.ones(num_steps)
    )
    weights = (weights / weights.sum()).tolist()

    (new_residual,) = state.agg(
        F.sum(F.abs(sum(w * d for w, d in zip(weights, deltas))))
    ).first()
    latest_rank = element_at("ranks", -1)
    if not new_residual < residual:
        return latest_rank
    # Express the result as a correction to the latest rank to avoid precision loss from large weights.
    return latest_rank - sum(
        sum(weights[:step]) * deltas[step] for step in range(1, num_steps)
    )
