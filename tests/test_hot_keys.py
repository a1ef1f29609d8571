"""Tests that a hot key (aircraft, minute or route) is split across window partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from skytally.plans.aircraft.propagation import delay_chains, delay_root_causes
from skytally.plans.aircraft.rotations import aircraft_turnarounds, rotation_breaks
from skytally.plans.routes.passengers import rebooking_wait
from skytally.schemas import FLIGHTS_SCHEMA

FLIGHT_COUNT = 30_000

HOT_MINUTE_VALUES = {
    "TailNum": "'UNKNOWN'",
    "Month": "1",
    "DayofMonth": "1",
    "CRSDepTime": "600",
}
HOT_ROUTE_VALUES = {"Origin": "'LAS'", "Dest": "'JFK'"}


def create_skewed_flights(spark, hot_key):
    """Create distinct flights where every third row has the column values in ``hot_key``."""
    exprs = {
        "Year": "2008",
        "Month": "id % 11 + 1",
        "DayofMonth": "id % 28 + 1",
        "CRSDepTime": "id % 23 * 100 + id % 59",
        "CRSArrTime": "2359",
        "TailNum": "'N' || id % 997",
        "Origin": "'A' || id",
        "Dest": "'A' || (id + 3)",
        "Cancelled": "int(id % 50 = 0)",
        "DepDelay": "20",
        "LateAircraftDelay": "20",
    }
    exprs |= {
        name: f"if(id % 3 = 0, {value}, {exprs[name]})"
        for name, value in hot_key.items()
    }
    columns = (
        expr(exprs.get(f.name, "NULL")).cast(f.dataType).alias(f.name)
        for f in FLIGHTS_SCHEMA
    )
    return spark.range(FLIGHT_COUNT).select(*columns)


@pytest.fixture
def largest_window(spark, monkeypatch):
    """Return a function giving a job's max rows per window partition, including materialized steps."""
    df_class = type(spark.range(0))
    materialized_dfs = []
    write = df_class.write.fget
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda self: materialized_dfs.append(self) or write(self)),
    )
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda self: materialized_dfs.append(self) or checkpoint(self),
    )

    def to_list(scala_seq):
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    def iter_window_sizes(plan):
        if plan.nodeName() == "Window":
            dataset_class = spark._jvm.org.apache.spark.sql.classic.Dataset
            input_df = df_class(
                dataset_class.ofRows(spark._jsparkSession, plan.child()), spark
            )
            partition_sizes = input_df.groupBy(
                *(key.name() for key in to_list(plan.partitionSpec()))
            ).count()
            yield partition_sizes.agg(F.max("count")).first()[0] or 0
        else:
            for child in to_list(plan.children()):
                yield from iter_window_sizes(child)

    def get_max_window_size(result):
        plans = [
            df._jdf.queryExecution().analyzed() for df in [*materialized_dfs, result]
        ]
        return max(size for plan in plans for size in iter_window_sizes(plan))

    return get_max_window_size


@pytest.mark.parametrize(
    ("job", "crowd"),
    [
        (aircraft_turnarounds, HOT_MINUTE_VALUES),
        (rotation_breaks, {"TailNum": "'UNKNOWN'"}),
        (delay_chains, HOT_MINUTE_VALUES),
        (delay_root_causes, HOT_MINUTE_VALUES),
        (rebooking_wait, HOT_ROUTE_VALUES),
    ],
)
def test_window_partitions_stay_below_half_of_hot_key_rows(
    spark, largest_window, job, crowd
):
    assert (
        0
        < largest_window(job(create_skewed_flights(spark, crowd)))
        < FLIGHT_COUNT / 3 / 2
    )
