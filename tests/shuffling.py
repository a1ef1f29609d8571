"""Helpers for generating a large flight dataset and measuring a job's shuffle size."""

import pytest
from pyspark.sql.functions import expr

from skytally.operators.joins import BROADCAST_BYTES_KEY
from skytally.schemas import FLIGHTS_SCHEMA
from skytally.sources.tables import read_flights
from tests.building import write_data_dir

FLIGHT_COUNT = 60_000
# The revised keys exceed this broadcast threshold, just as a large feed's exceed the default.
BROADCAST_BYTES = 20_000

_COLUMN_EXPRESSIONS = {
    "Year": "2008",
    "Month": "if(id % 500 = 1, 3, id div 30000 + 1)",
    "DayofMonth": "id div 5 % 28 + 1",
    "CRSDepTime": "id % 5 * 300 + 600",
    "UniqueCarrier": "'AA'",
    "FlightNum": "id",
    "TailNum": "'N' || id div 140",
    "Origin": "'LAS'",
    "Dest": "'JFK'",
    "Cancelled": "0",
    "CarrierDelay": "if(id % 50 = 2, 30, NULL)",
    "LateAircraftDelay": "if(id % 50 = 3, 20, NULL)",
}


def write_large_dataset(spark, path):
    """Write a data directory where 2% of flights are revised and 2% have a late-aircraft delay."""
    data_dir = write_data_dir(path)
    columns = (
        expr(_COLUMN_EXPRESSIONS.get(f.name, "NULL")).cast(f.dataType).alias(f.name)
        for f in FLIGHTS_SCHEMA
    )
    flights = spark.range(0, FLIGHT_COUNT, 1, 2).select(*columns)
    revisions = flights.filter("FlightNum % 50 = 0").selectExpr(
        "bigint(FlightNum) AS revision_id",
        "timestamp_seconds(1230000000) AS received_at",
        "if(FlightNum % 100 = 0, 'delete', 'upsert') AS change_type",
        "*",
    )
    flights.write.parquet(f"{data_dir}/airtraffic.parquet", "append")
    revisions.write.parquet(f"{data_dir}/flight_revisions.parquet", "append")
    return data_dir


def _shuffled_bytes(plan):
    if plan.nodeName() == "AdaptiveSparkPlan":
        return _shuffled_bytes(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return _shuffled_bytes(plan.plan())
    node_bytes = (
        plan.metrics().apply("dataSize").value() if plan.nodeName() == "Exchange" else 0
    )
    children = plan.children()
    return node_bytes + sum(
        _shuffled_bytes(children.apply(i)) for i in range(children.size())
    )


def _measure_shuffle_bytes(df):
    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    return _shuffled_bytes(execution.executedPlan())


def measure_shuffle_ratio(spark, configure, job, data_dir):
    """Return a job's result and its total shuffle size as a fraction of the flight table's size."""
    configure(BROADCAST_BYTES_KEY, str(BROADCAST_BYTES))
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    df_class, shuffle_sizes = type(spark.range(0)), []

    def track_shuffle(action):
        return lambda df: shuffle_sizes.append(_measure_shuffle_bytes(df)) or action(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(track_shuffle(df_class.write.fget)))
        patch.setattr(df_class, "checkpoint", track_shuffle(df_class.checkpoint))
        result = job(spark, data_dir)
    return result, (
        sum(shuffle_sizes) + _measure_shuffle_bytes(result)
    ) / _measure_shuffle_bytes(read_flights(spark, data_dir).repartition(2))
