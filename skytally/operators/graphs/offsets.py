"""Resolve node offsets in a graph from conflicting pairwise difference constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when

from skytally.functions.rows import explode_projections
from skytally.operators.lineage import as_table, observe_metrics


def resolve_offsets(constraints: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's ``leader`` and its ``offset`` from that leader.

    A constraint states that the value of ``target`` is that of ``source`` plus ``shift``. Each
    has a distinct ``rank`` and applies unless constraints of lower rank already connect its
    endpoints. The applied constraints form the minimum spanning forest, built with Boruvka's
    algorithm: in each iteration every component selects its lowest-rank outgoing edge, so the
    number of components at least halves.
    """
    source = col("source")
    target = col("target")
    shift = col("shift")
    both_directions = explode_projections(
        {"source": source, "target": target, "shift": shift},
        {"source": target, "target": source, "shift": -shift},
    )
    edges, num_edges = observe_metrics(
        as_table, constraints.select("rank", both_directions), count("*")
    )
    members = edges.select(
        source.alias("node"), source.alias("leader"), lit(0).alias("offset")
    )
    members = members.distinct()
    while num_edges:
        leaders = _merge_components(edges)
        members = as_table(_propagate_offsets(members, leaders))
        for endpoint, sign in (("source", 1), ("target", -1)):
            edges = (
                edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
                .withColumns(
                    {endpoint: col("leader"), "shift": shift + sign * col("offset")}
                )
                .drop("leader", "offset")
            )
        edges, num_edges = observe_metrics(
            as_table, edges.filter(source != target), count("*")
        )
    return members


def _merge_components(edges: DataFrame) -> DataFrame:
    """Attach each ``node`` to the target of its lowest-rank edge, then compress paths to the root."""
    best_edges = edges.groupBy(col("source").alias("node")).agg(
        F.min(struct("rank", "target", "shift")).alias("best")
    )
    target_parents = best_edges.select(
        col("node").alias("target"), col("best.target").alias("back")
    )
    # When two nodes select each other, the smaller becomes the root.
    is_root = (col("back") == col("node")) & (col("node") < col("target"))
    leaders = (
        best_edges.select("node", "best.*")
        .join(target_parents, "target")
        .select(
            "node",
            when(is_root, col("node")).otherwise(col("target")).alias("leader"),
            when(is_root, 0).otherwise(-col("shift")).alias("offset"),
        )
    )
    leaders, changed = as_table(leaders), True
    while changed:
        next_leaders = _propagate_offsets(
            leaders.withColumn("before", col("leader")), leaders
        )
        leaders, changed = observe_metrics(
            as_table, next_leaders, expr("count_if(leader <> before)")
        )
        leaders = leaders.drop("before")
    return leaders


def _propagate_offsets(members: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each member's leader with that node's own leader, if any, and sum the offsets."""
    next_leaders = leaders.select(
        col("node").alias("leader"), struct("leader", "offset").alias("next")
    )
    updates = {
        "leader": coalesce("next.leader", "leader"),
        "offset": col("offset") + coalesce("next.offset", lit(0)),
    }
    return (
        members.join(next_leaders, "leader", "left")
        .withColumns(updates)
        .select(members.columns)
    )
