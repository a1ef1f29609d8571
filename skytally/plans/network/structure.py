"""PageRank, community detection and connected components for the airport network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from skytally.functions.dates import has_valid_month
from skytally.functions.status import has_distinct_airports, all_not_null, was_flown
from skytally.operators.graphs.communities import detect_communities
from skytally.operators.graphs.components import connected_components
from skytally.operators.graphs.contraction import add_reverse_edges
from skytally.operators.graphs.pagerank import pagerank
from skytally.operators.lineage import materialize
from skytally.schemas import MONTH_COLUMNS
from skytally.sources.tables import read_flights


def build_route_edges(flights: DataFrame, *keys: str) -> DataFrame:
    """Return one edge per key and route, with the number of operated flights as ``weight``."""
    return (
        flights.filter(was_flown() & has_distinct_airports())
        .groupBy(*keys, col("Origin").alias("source"), col("Dest").alias("target"))
        .agg(count("*").alias("weight"))
    )


def compute_airport_pagerank(flights: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return each airport's departure count and PageRank, weighting edges by flight count."""
    return pagerank(build_route_edges(flights), damping).toDF(
        "airport", "departures", "score"
    )


def find_carrier_network_components(flights: DataFrame) -> DataFrame:
    """Return each airport's connected component per carrier and month.

    A ``component`` is labeled with its smallest airport code.
    """
    group_keys = ("UniqueCarrier", *MONTH_COLUMNS)
    edges = build_route_edges(
        flights.filter(all_not_null("UniqueCarrier") & has_valid_month()), *group_keys
    )
    components = connected_components(edges, group_keys)
    return components.toDF(*group_keys, "airport", "component", "component_size")


def detect_airport_communities(flights: DataFrame) -> DataFrame:
    """Group airports into communities that share more flights than expected for their traffic.

    A ``community`` is labeled with its smallest airport code. ``flights`` counts the airport's
    departures and arrivals, and ``internal_share`` is the fraction within its community.
    """
    edges = materialize(build_route_edges(flights))
    communities = materialize(
        detect_communities(edges).toDF("airport", "community", "community_size")
    )
    target_communities = communities.select(
        col("airport").alias("target"), col("community").alias("other")
    )
    internal_weight = F.sum(
        when(col("community") == col("other"), col("weight")).otherwise(0)
    )
    return (
        add_reverse_edges(edges, "weight")
        .withColumnRenamed("source", "airport")
        .join(communities, "airport")
        .join(target_communities, "target")
        .groupBy(*communities.columns)
        .agg(
            F.sum("weight").alias("flights"),
            (internal_weight / F.sum("weight")).alias("internal_share"),
        )
    )


def run_airport_pagerank(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the PageRank centrality of each airport."""
    return compute_airport_pagerank(read_flights(spark, data_dir), **options)


def run_carrier_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each carrier's monthly network."""
    return find_carrier_network_components(read_flights(spark, data_dir))


def run_airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely connected airports."""
    return detect_airport_communities(read_flights(spark, data_dir))
