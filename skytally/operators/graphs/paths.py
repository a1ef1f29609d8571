"""All-pairs shortest paths in a directed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from skytally.operators.lineage import as_table, observe_metrics


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest path per ``source`` and reachable ``target``, by ``hops`` then ``length``.

    ``edges`` has one row per ordered pair of distinct nodes, with a ``length``. Runs a
    breadth-first search from all nodes at once, extending only the frontier in each iteration.
    The frontier is extended by known paths rather than single edges, so a chain of ``n`` edges
    takes about ``log(n)`` iterations.
    """
    paths = as_table(edges.select("source", "target", lit(1).alias("hops"), "length"))
    depth = 1
    while True:
        stride = max(1, depth // 2)
        frontier = paths.filter(col("hops") == depth).toDF(
            "source", "via", "done", "so_far"
        )
        extensions = paths.filter(col("hops") <= stride).withColumnRenamed(
            "source", "via"
        )
        extended_paths = (
            frontier.join(extensions, "via")
            .filter(col("source") != col("target"))
            .groupBy("source", "target", (col("done") + col("hops")).alias("hops"))
            .agg(F.min(col("so_far").cast("long") + col("length")).alias("length"))
        )
        best_paths = (
            paths.unionByName(extended_paths)
            .groupBy("source", "target")
            .agg(F.min(struct("hops", "length")).alias("best"))
            .select("source", "target", "best.*")
        )
        depth += stride
        paths, frontier_count = observe_metrics(
            as_table, best_paths, count_if(col("hops") == depth)
        )
        if not frontier_count:
            return paths
