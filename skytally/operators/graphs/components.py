"""Connected components of many graphs at once."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, xxhash64

from skytally.operators.graphs.contraction import (
    add_reverse_edges,
    contract_edges,
    propagate_leaders,
    label_groups,
)
from skytally.operators.lineage import as_table, observe_metrics


def connected_components(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` with its component's smallest node (``group``) and ``size``, per graph.

    The non-null ``keys`` identify each graph, and edges are undirected. In each iteration, every
    node picks the highest-degree node among itself and its neighbours as leader, and the graph is
    contracted. A hub merges with all its spokes in one iteration. Ties are broken by a reseeded
    hash, so even a long chain shrinks by a constant factor per iteration.
    """
    edges = as_table(add_reverse_edges(edges, *keys).distinct())
    members = None
    for seed in count():
        priority = struct(F.count("*"), xxhash64(lit(seed), "source"), "source")
        leaders = as_table(
            edges.join(
                edges.groupBy(*keys, "source").agg(priority.alias("bid")),
                [*keys, "source"],
            )
            .select(*keys, explode(array("source", "target")).alias("node"), "bid")
            .groupBy(*keys, "node")
            .agg(F.max("bid")["source"].alias("leader"))
        )
        members = (
            leaders if members is None else propagate_leaders(members, leaders, keys)
        )
        cross_edges = contract_edges(edges, leaders, keys).filter(
            col("source") != col("target")
        )
        edges, num_edges = observe_metrics(
            as_table, cross_edges.distinct(), F.count("*")
        )
        if not num_edges:
            break
    return label_groups(as_table(members), keys)
