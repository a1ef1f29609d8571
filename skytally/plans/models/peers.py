"""Cluster airports into peer groups for benchmarking."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    stddev_pop,
    when,
)

from skytally.functions.status import is_cancelled, all_not_null
from skytally.operators.lineage import materialize
from skytally.plans.models.convergence import warn_if_not_converged
from skytally.sources.tables import read_flights

# K-means initialisation depends on input partitioning and row order, so both are fixed.
_NUM_PARTITIONS = 4


def build_airport_profiles(flights: DataFrame, min_flights: int = 10) -> DataFrame:
    """Compute flight count, cancellation rate, mean delay and mean distance per origin.

    Origins with a null mean or fewer than ``min_flights`` flights are dropped.
    """
    return (
        flights.filter(all_not_null("Origin"))
        .groupBy("Origin")
        .agg(
            count("*").alias("flights"),
            (count_if(is_cancelled()) / count("*")).alias("cancel_rate"),
            avg("DepDelay").alias("mean_dep_delay"),
            avg("Distance").alias("mean_distance"),
        )
        .filter(
            (col("flights") >= min_flights)
            & all_not_null("mean_dep_delay", "mean_distance")
        )
    )


def _standardise_features(profiles: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance over ``profiles``, dropping constant ones."""
    stats = profiles.agg(
        *(
            array(
                avg(feature), when(F.min(feature) < F.max(feature), stddev_pop(feature))
            )
            for feature in features
        )
    ).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, stats)
        if stddev
    ]


def cluster_airports(
    flights: DataFrame, clusters: int = 5, seed: int = 0, max_iterations: int = 300
) -> DataFrame:
    """Assign a k-means ``cluster`` to each profile from :func:`build_airport_profiles`.

    Flight count is log-transformed, and all four features are standardised for equal weight.
    """
    profiles = build_airport_profiles(flights).repartition(_NUM_PARTITIONS, "Origin")
    profiles = materialize(profiles.sortWithinPartitions("Origin"))
    features = [
        log("flights"),
        *map(col, ("cancel_rate", "mean_dep_delay", "mean_distance")),
    ]
    scaled_features = _standardise_features(profiles, features)
    if not scaled_features:
        return profiles.withColumn("cluster", lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    kmeans = KMeans(
        k=clusters, seed=seed, maxIter=max_iterations, tol=1e-9, predictionCol="cluster"
    )
    model = kmeans.fit(features_df)
    warn_if_not_converged("k-means", model.summary.numIter, max_iterations)
    return model.transform(features_df).drop("features")


def run_cluster_airports(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Cluster the airports into five peer groups."""
    return cluster_airports(read_flights(spark, data_dir), **options)
