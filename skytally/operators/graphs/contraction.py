"""Graph contraction helpers that merge each group of nodes into a representative ``leader``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from skytally.functions.rows import explode_projections


def add_reverse_edges(edges: DataFrame, *keep_cols: str) -> DataFrame:
    """Return every edge and its reverse, preserving the columns in ``keep_cols``."""
    source, target = col("source"), col("target")
    both_directions = explode_projections(
        {"source": source, "target": target}, {"source": target, "target": source}
    )
    return edges.select(*keep_cols, both_directions)


def contract_edges(
    edges: DataFrame, leaders: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Replace both endpoints of every edge with their ``leader``."""
    for endpoint in ("source", "target"):
        endpoint_leaders = leaders.select(*keys, col("node").alias(endpoint), "leader")
        edges = (
            edges.join(endpoint_leaders, [*keys, endpoint])
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    return edges


def propagate_leaders(
    members: DataFrame, leaders: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Replace each member's ``leader`` with that node's own leader, if it has one."""
    next_leaders = leaders.select(
        *keys, col("node").alias("leader"), col("leader").alias("next")
    )
    return members.join(next_leaders, [*keys, "leader"], "left").select(
        *keys, "node", coalesce("next", "leader").alias("leader")
    )


def label_groups(members: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` with the smallest node (``group``) and ``size`` of its leader's group."""
    groups = members.groupBy(*keys, "leader").agg(
        F.min("node").alias("group"), count("*").alias("size")
    )
    return members.join(groups, [*keys, "leader"]).select(
        *keys, "node", "group", "size"
    )
