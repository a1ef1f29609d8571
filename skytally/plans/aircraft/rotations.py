"""Aircraft utilization, turnaround times and rotation breaks."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    when,
)

from skytally.functions.clocks import (
    arrival_minute,
    departure_minute,
    has_schedule,
    to_local_timestamp,
)
from skytally.functions.dates import has_valid_date
from skytally.functions.rows import clamp_non_negative, sums
from skytally.functions.status import has_tail_number, all_not_null, was_flown
from skytally.operators.sequences import with_previous_values
from skytally.schemas import MONTH_COLUMNS, ROUTE_COLUMNS
from skytally.sources.tables import read_flights


def compute_aircraft_utilization(flights: DataFrame) -> DataFrame:
    """Compute monthly legs, days, air time, miles, airports and cumulative air time per aircraft.

    Null and negative air times and distances count as 0.
    """

    def sum_once_per_leg(value: Column) -> Column:
        return F.sum(when(col("end") == 0, value).otherwise(0))

    airport_totals = (
        flights.filter(was_flown() & has_tail_number() & has_valid_date())
        .select("*", posexplode(array(*ROUTE_COLUMNS)).alias("end", "airport"))
        .groupBy("TailNum", *MONTH_COLUMNS, "airport")
        .agg(
            sum_once_per_leg(lit(1)).alias("legs"),
            sum_once_per_leg(clamp_non_negative("AirTime")).alias("air_minutes"),
            sum_once_per_leg(clamp_non_negative("Distance")).alias("miles"),
            bit_or(expr("shiftleft(1L, DayofMonth)")).alias("day_bits"),
        )
    )
    cumulative_air_minutes = F.sum("air_minutes").over(
        Window.partitionBy("TailNum").orderBy(*MONTH_COLUMNS)
    )
    return (
        airport_totals.groupBy("TailNum", *MONTH_COLUMNS)
        .agg(
            *sums("legs"),
            bit_count(bit_or("day_bits")).cast("long").alias("days_flown"),
            *sums("air_minutes", "miles"),
            count("airport").alias("airports_seen"),
        )
        .withColumn("air_minutes_to_date", cumulative_air_minutes)
    )


def _get_consecutive_legs(flights: DataFrame) -> DataFrame:
    """Return each aircraft's deduplicated legs with the ``previous`` leg's arrival, across dates."""
    legs = (
        flights.filter(
            was_flown()
            & has_tail_number()
            & all_not_null(*ROUTE_COLUMNS)
            & has_schedule()
        )
        .withColumns({"leaves": departure_minute(), "lands": arrival_minute()})
        .select("TailNum", "leaves", "lands", *ROUTE_COLUMNS, "DepDelay", "ArrDelay")
    )
    return with_previous_values(
        legs.distinct(), ["TailNum"], ["lands", "Dest", "ArrDelay"]
    )


def aircraft_turnarounds(flights: DataFrame) -> DataFrame:
    """Return one row per turnaround, where an aircraft departs from its previous leg's destination.

    ``planned_minutes`` is the scheduled ground time, and ``ground_minutes`` adjusts it for the
    inbound and outbound delays. Records of a leg with the same times and delays are deduplicated.
    """
    inbound = col("previous")
    planned_minutes = col("leaves") - inbound["lands"]
    return (
        _get_consecutive_legs(flights)
        .filter(inbound["Dest"] == col("Origin"))
        .select(
            "TailNum",
            col("Origin").alias("airport"),
            to_local_timestamp(inbound["lands"]).alias("arrival"),
            to_local_timestamp(col("leaves")).alias("departure"),
            planned_minutes.alias("planned_minutes"),
            inbound["ArrDelay"].alias("inbound_delay"),
            col("DepDelay").alias("outbound_delay"),
            (planned_minutes + col("DepDelay") - inbound["ArrDelay"]).alias(
                "ground_minutes"
            ),
        )
    )


def rotation_breaks(flights: DataFrame) -> DataFrame:
    """Count discontinuities between consecutive legs for each tail number.

    ``jumps`` depart from an airport other than the previous destination, suggesting a missing
    record or an empty positioning flight. ``overlaps`` depart from the expected airport before the
    scheduled inbound arrival. A high ``break_rate`` indicates a placeholder shared by many aircraft.
    """
    inbound = col("previous")
    same_airport = inbound["Dest"] == col("Origin")
    return (
        _get_consecutive_legs(flights)
        .groupBy("TailNum")
        .agg(
            count("*").alias("legs"),
            count_if(~same_airport).alias("jumps"),
            count_if(same_airport & (col("leaves") < inbound["lands"])).alias(
                "overlaps"
            ),
        )
        .withColumn("break_rate", expr("try_divide(jumps + overlaps, legs - 1)"))
    )


def run_aircraft_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read flights and compute monthly utilization per aircraft."""
    return compute_aircraft_utilization(read_flights(spark, data_dir))


def run_aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read flights and list each aircraft's scheduled and actual turnaround times."""
    return aircraft_turnarounds(read_flights(spark, data_dir))


def run_rotation_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read flights and count rotation breaks per tail number."""
    return rotation_breaks(read_flights(spark, data_dir))
