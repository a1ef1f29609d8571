"""Row-level consistency rules for flight records."""

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)

from skytally.functions.clocks import is_valid_clock
from skytally.functions.dates import flight_date
from skytally.functions.rows import zero_if_null
from skytally.functions.status import is_cancelled, was_flown
from skytally.operators.joins import join_null_safe
from skytally.schemas import CANCELLATION_CODES, HHMM_COLUMNS, DELAY_CAUSE_COLUMNS
from skytally.sources.parquet_table import save_table
from skytally.sources.tables import read_flights
from skytally.sources.workspace import resolve_output_dir


def _differs_from_sum(total_col: str, *part_cols: str) -> Column:
    return col(total_col) != reduce(add, (col(name).cast("long") for name in part_cols))


def build_violation_conditions() -> dict[str, Column]:
    """Map each rule to a condition that is true on violation and null if it cannot be evaluated."""
    code = coalesce("CancellationCode", lit(""))
    has_valid_code = code.isin(*CANCELLATION_CODES.values())
    return {
        "bad_date": flight_date().isNull(),
        "bad_clock": reduce(or_, (~is_valid_clock(name) for name in HHMM_COLUMNS)),
        "bad_elapsed": _differs_from_sum(
            "ActualElapsedTime", "TaxiOut", "AirTime", "TaxiIn"
        ),
        "bad_causes": _differs_from_sum("ArrDelay", *DELAY_CAUSE_COLUMNS.values()),
        "bad_code": (is_cancelled() & ~has_valid_code) | (was_flown() & (code != "")),
        "same_airport": col("Origin") == col("Dest"),
    }


def faulty_flights(flights: DataFrame) -> DataFrame:
    """Return rows that violate at least one rule, listing the rule names in ``broken_rules``."""
    conditions = build_violation_conditions()
    violations = array_compact(
        array(*(when(condition, rule) for rule, condition in conditions.items()))
    )
    return flights.filter(reduce(or_, conditions.values())).withColumn(
        "broken_rules", violations
    )


def audit_flight_rules(flights: DataFrame, violations_path: str) -> DataFrame:
    """Save the :func:`faulty_flights` for correction, and count them per carrier and rule."""
    rules = list(build_violation_conditions())
    violation_counts = (
        save_table(faulty_flights(flights), violations_path)
        .groupBy("UniqueCarrier")
        .agg(
            *(
                count_if(array_contains("broken_rules", rule)).alias(rule)
                for rule in rules
            ),
            count("*").alias("any_fault"),
        )
    )
    totals = flights.groupBy("UniqueCarrier").agg(count("*").alias("flights"))
    return join_null_safe(totals, violation_counts, ["UniqueCarrier"], "left").select(
        "UniqueCarrier", "flights", *zero_if_null(*rules, "any_fault")
    )


def run_audit_flight_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rule violations per carrier and save the invalid records."""
    violations_path = f"{resolve_output_dir(spark, output_dir)}/faulty_flights"
    return audit_flight_rules(read_flights(spark, data_dir), violations_path)
