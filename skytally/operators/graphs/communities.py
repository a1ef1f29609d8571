"""Louvain community detection, after Blondel et al., "Fast unfolding of communities" (2008)."""

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64

from skytally.functions.rows import sums, total_of
from skytally.operators.graphs.contraction import (
    add_reverse_edges,
    contract_edges,
    propagate_leaders,
    label_groups,
)
from skytally.operators.lineage import as_table, observe_metrics

# Stop sweeping a level once the total modularity gain of candidate moves falls below this.
_MIN_IMPROVEMENT = 1e-3


class _CommunityAssignment(NamedTuple):
    """Each ``node`` with its ``leader``, its best community and the ``gain`` from moving there."""

    nodes: DataFrame
    # Modularity values are scaled by the squared total weight, which makes them integers.
    quality: int
    all_gains: int
    best_mover: str


def detect_communities(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its community's smallest node (``group``) and ``size``.

    ``edges`` are undirected, with string node ids and an integer ``weight``. Nodes change
    community while that increases modularity, the intra-community weight in excess of chance.
    Each community is then contracted to one node, and this repeats until no merge is beneficial.

    Every sweep uses all edges and all sums are exact, so the result is independent of partitioning.
    """
    edges = add_reverse_edges(edges, "weight")
    members = None
    while True:
        merged_edges = edges.groupBy("source", "target").agg(*sums("weight"))
        edges, total_weight = observe_metrics(
            as_table, merged_edges, total_of("weight")
        )
        leaders, any_moved = _run_local_moves(edges, total_weight)
        members = leaders if members is None else propagate_leaders(members, leaders)
        if not any_moved:
            return label_groups(as_table(members))
        edges = contract_edges(edges, leaders)


def _run_local_moves(edges: DataFrame, total_weight: int) -> tuple[DataFrame, bool]:
    """Run one level's sweeps. Return each ``node`` with its ``leader``, and whether any moved.

    Nodes move in parallel, so moves can conflict. A sweep that does not improve modularity is
    discarded and retried with fewer nodes, down to the single best move.
    """
    strengths = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    current = initial = _evaluate_moves(
        strengths.withColumn("leader", col("node")), edges, total_weight
    )
    failures = 0
    for sweep in count():
        if current.all_gains <= (
            0 if current is initial else _MIN_IMPROVEMENT * total_weight**2
        ):
            return current.nodes.select("node", "leader"), current is not initial
        # Alternate moves to larger and smaller communities so that two do not just swap members.
        matches_direction = col("upward") if sweep % 2 == 0 else ~col("upward")
        is_sampled = (
            pmod(xxhash64(lit(sweep), "node"), lit(4 ** min(failures, 30))) == 0
        )
        can_move = (matches_direction & is_sampled) | (
            col("node") == current.best_mover
        )
        leader = when((col("gain") > 0) & can_move, col("wish")).otherwise(
            col("leader")
        )
        candidate = _evaluate_moves(
            current.nodes.withColumn("leader", leader), edges, total_weight
        )
        failures += 1
        if candidate.quality > current.quality:
            current, failures = candidate, 0


def _evaluate_moves(
    nodes: DataFrame, edges: DataFrame, total_weight: int
) -> _CommunityAssignment:
    """Score each node's current and neighbouring communities to find its best move."""
    nodes = nodes.select("node", "strength", "leader")
    volumes = nodes.groupBy(col("leader").alias("group")).agg(
        F.sum("strength").alias("volume")
    )
    target_communities = nodes.select(
        col("node").alias("target"), col("leader").alias("group")
    )
    community_weights = (
        edges.filter(col("source") != col("target"))
        .join(target_communities, "target")
        .select(col("source").alias("node"), "group", "weight")
        .union(nodes.select("node", "leader", lit(0)))
        .groupBy("node", "group")
        .agg(*sums("weight"))
    )

    def to_decimal(name: str) -> Column:
        return col(name).cast("decimal(18)")

    is_current = col("group") == col("leader")
    other_volume = to_decimal("volume") - when(
        is_current, to_decimal("strength")
    ).otherwise(0)
    excess_weight = (
        to_decimal("weight") * lit(total_weight).cast("decimal(18)")
        - to_decimal("strength") * other_volume
    )
    candidate = struct(
        excess_weight.alias("surplus"), struct("volume", "group").alias("standing")
    )
    best_moves = (
        community_weights.join(nodes, "node")
        .join(volumes, "group")
        .groupBy(*nodes.columns)
        .agg(
            F.max(candidate).alias("best"),
            F.max(when(is_current, candidate)).alias("home"),
        )
        .select(
            *nodes.columns,
            col("best.standing.group").alias("wish"),
            (col("best.standing") > col("home.standing")).alias("upward"),
            (2 * (col("best.surplus") - col("home.surplus"))).alias("gain"),
            col("home.surplus").alias("surplus"),
        )
    )
    max_gain_node = F.max(struct("gain", "node"))["node"]
    return _CommunityAssignment(
        *observe_metrics(
            as_table, best_moves, total_of("surplus"), total_of("gain"), max_gain_node
        )
    )
