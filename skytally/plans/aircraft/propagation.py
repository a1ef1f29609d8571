"""Delay propagation between an aircraft's consecutive legs within a day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    min_by,
    try_divide,
    when,
    xxhash64,
)

from skytally.functions.clocks import is_valid_clock
from skytally.functions.dates import flight_date, has_valid_date
from skytally.functions.rows import (
    clamp_non_negative,
    nulls_last_key,
    explode_projections,
    sums,
)
from skytally.functions.status import (
    has_tail_number,
    departed_late,
    all_not_null,
    was_flown,
)
from skytally.operators.joins import split_by_candidate_keys
from skytally.operators.lineage import as_table
from skytally.operators.sequences import accumulate_with_carry, with_previous_values
from skytally.schemas import (
    DATE_COLUMNS,
    DELAY_CAUSE_COLUMNS,
    FLIGHT_COLUMNS,
    ROUTE_COLUMNS,
)
from skytally.sources.tables import read_flights

_AIRCRAFT_DAY_KEY = ("TailNum", *DATE_COLUMNS)
_DEPARTURE_SLOT_KEY = (*_AIRCRAFT_DAY_KEY, "CRSDepTime")
_DIRECT_CAUSES = tuple(
    cause for cause in DELAY_CAUSE_COLUMNS if cause != "late_aircraft"
)
ROOT_CAUSES = (*_DIRECT_CAUSES, "unexplained")


def delay_chains(flights: DataFrame) -> DataFrame:
    """Find runs of two or more late legs per aircraft and day, each departing where the last arrived.

    Duplicate records of a leg are merged, keeping the maximum delay.
    """
    day_keys = ("TailNum", "date")
    legs = (
        flights.filter(
            was_flown() & has_tail_number() & all_not_null(*ROUTE_COLUMNS, "DepDelay")
        )
        .filter(has_valid_date() & is_valid_clock("CRSDepTime"))
        .groupBy("TailNum", flight_date().alias("date"), "CRSDepTime", *ROUTE_COLUMNS)
        .agg(F.max("DepDelay").alias("DepDelay"))
        .withColumn("late", departed_late())
    )
    continues_chain = expr("(previous.late AND previous.Dest = Origin) <=> true")
    late_legs = with_previous_values(legs, day_keys, ["late", "Dest"]).filter("late")
    # The chain ID is the row index of its first leg, forward-filled to the remaining legs.
    chain_start = when(continues_chain, 0).otherwise(col("place"))
    chain_exprs = {"chain": chain_start, "carry": continues_chain.cast("long")}
    return (
        accumulate_with_carry(
            as_table(late_legs.withColumns(chain_exprs).drop("previous")),
            day_keys,
            ["chain"],
        )
        .groupBy(*day_keys, "chain")
        .agg(
            F.min("CRSDepTime").alias("first_time"),
            min_by("Origin", "place").alias("first_origin"),
            max_by("Dest", "place").alias("last_dest"),
            count("*").alias("legs"),
            min_by("DepDelay", "place").alias("first_delay"),
            F.sum("DepDelay").alias("total_delay"),
        )
        .filter(col("legs") >= 2)
        .drop("chain")
    )


def _get_legs_with_delay_causes(flights: DataFrame) -> DataFrame:
    """Return deduplicated legs: sort columns first, then the carrier and delay minutes by cause.

    Only records with the same aircraft and departure time can be duplicates or need their other
    columns as a ``tiebreak``, so only those few are shuffled with all their columns.
    """
    flights = flights.select(
        *FLIGHT_COLUMNS, xxhash64(*_DEPARTURE_SLOT_KEY).alias("slot")
    )
    duplicate_slots = (
        flights.groupBy("slot").count().filter(col("count") > 1).select("slot")
    )
    duplicate_candidates, unique_flights = split_by_candidate_keys(
        flights, as_table(duplicate_slots)
    )
    tiebreak = nulls_last_key(
        name for name in FLIGHT_COLUMNS if name not in _DEPARTURE_SLOT_KEY
    )
    delay_exprs = [
        clamp_non_negative(name).alias(cause)
        for cause, name in DELAY_CAUSE_COLUMNS.items()
    ]
    return (
        duplicate_candidates.distinct()
        .select(
            *_DEPARTURE_SLOT_KEY,
            tiebreak.alias("tiebreak"),
            "UniqueCarrier",
            *delay_exprs,
        )
        .unionByName(
            unique_flights.select(*_DEPARTURE_SLOT_KEY, "UniqueCarrier", *delay_exprs),
            allowMissingColumns=True,
        )
    )


def _get_late_aircraft_legs(legs: DataFrame) -> DataFrame:
    """Return the legs with late-aircraft delay, each with the ``previous`` leg's delay minutes."""
    has_inherited_delay = col("late_aircraft") > 0
    # The Bloom filter keeps either all of an aircraft's legs for a day or none of them.
    candidate_legs, _ = split_by_candidate_keys(
        legs, legs.filter(has_inherited_delay).select(*_AIRCRAFT_DAY_KEY)
    )
    legs_with_previous = with_previous_values(
        candidate_legs, _AIRCRAFT_DAY_KEY, list(DELAY_CAUSE_COLUMNS)
    )
    return as_table(
        legs_with_previous.filter(has_inherited_delay).drop(
            "tiebreak", "CRSDepTime", *_DIRECT_CAUSES
        )
    )


def _attribute_late_aircraft_delay(legs: DataFrame) -> DataFrame:
    """Allocate each affected leg's late-aircraft delay across the ``ROOT_CAUSES``.

    The same fraction applies to all of the previous leg's delay: its direct minutes, which are
    already known, and its inherited minutes, which are carried forward.
    """
    inherited_delay = col("late_aircraft")
    previous = col("previous")
    fraction = try_divide(
        inherited_delay,
        sum(previous[cause].cast("long") for cause in DELAY_CAUSE_COLUMNS),
    )
    allocations = _get_late_aircraft_legs(legs).select(
        *_AIRCRAFT_DAY_KEY,
        "place",
        "UniqueCarrier",
        *(
            coalesce(fraction * previous[name], lit(0.0)).alias(name)
            for name in _DIRECT_CAUSES
        ),
        when(fraction.isNull(), inherited_delay).otherwise(0.0).alias("unexplained"),
        when(previous["late_aircraft"] > 0, fraction).otherwise(0.0).alias("carry"),
    )
    return accumulate_with_carry(allocations, _AIRCRAFT_DAY_KEY, ROOT_CAUSES)


def delay_root_causes(flights: DataFrame) -> DataFrame:
    """Compute direct and inherited delay minutes per carrier and root cause.

    A leg's late-aircraft delay is allocated in proportion to the delay minutes of the aircraft's
    previous leg that day, including inherited minutes. If there are none, it is ``unexplained``.
    """
    valid_flights = flights.filter(
        was_flown() & has_tail_number() & has_valid_date() & all_not_null("CRSDepTime")
    )
    legs = as_table(_get_legs_with_delay_causes(valid_flights))
    inherited_delays = _attribute_late_aircraft_delay(legs).select(
        "UniqueCarrier", *(col(cause).alias(f"from_{cause}") for cause in ROOT_CAUSES)
    )
    direct_delays = legs.select(
        "UniqueCarrier", *_DIRECT_CAUSES, lit(0).alias("unexplained")
    )
    cause_projections = [
        {
            "cause": cause,
            "direct_minutes": coalesce(cause, lit(0)),
            "inherited_minutes": coalesce(f"from_{cause}", lit(0.0)),
        }
        for cause in ROOT_CAUSES
    ]
    return (
        direct_delays.unionByName(inherited_delays, allowMissingColumns=True)
        .groupBy("UniqueCarrier")
        .agg(*sums(*ROOT_CAUSES, *(f"from_{cause}" for cause in ROOT_CAUSES)))
        .select("UniqueCarrier", explode_projections(*cause_projections))
    )


def run_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read flights and find each aircraft's runs of consecutive late departures."""
    return delay_chains(read_flights(spark, data_dir))


def run_delay_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read flights and attribute propagated delay to its root causes."""
    return delay_root_causes(read_flights(spark, data_dir))
