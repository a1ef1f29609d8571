"""Shared predicates for flight rows. A null input never satisfies a predicate."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col

from skytally.schemas import FLIGHT_KEY

# Minimum delay, in minutes, for a flight to count as late.
LATE_MINUTES = 15


def all_not_null(*col_names: str) -> Column:
    """Return true where all of the given columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in col_names))


def has_complete_key() -> Column:
    """Return true where all flight key columns are non-null."""
    return all_not_null(*FLIGHT_KEY)


def is_cancelled() -> Column:
    return col("Cancelled") == 1


def was_flown() -> Column:
    """Return true for non-cancelled flights. A null flag counts as neither flown nor cancelled."""
    return col("Cancelled") == 0


def is_diverted() -> Column:
    return col("Diverted") == 1


def departed_late() -> Column:
    return col("DepDelay") >= LATE_MINUTES


def arrived_late() -> Column:
    return col("ArrDelay") >= LATE_MINUTES


def has_tail_number() -> Column:
    """Return true where the tail number is neither null nor empty."""
    return col("TailNum") != ""


def has_distinct_airports() -> Column:
    """Return true where Origin and Dest are both non-null and differ."""
    return col("Origin") != col("Dest")


def is_delete() -> Column:
    """Return true for a revision that deletes its flight record."""
    return col("change_type") == "delete"
