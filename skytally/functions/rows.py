"""Generic column expressions for sort keys, null handling, exploding rows and aggregation."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)


def nulls_last_key(col_names: Iterable[str]) -> Column:
    """Build a struct sort key for ``min_by`` that orders by the given columns with nulls last."""
    return expr(
        "struct({})".format(
            ", ".join(f"`{name}` IS NULL, `{name}`" for name in col_names)
        )
    )


def null_count(col_names: Iterable[str]) -> Column:
    """Count how many of the given columns are null in each row."""
    return expr(" + ".join(f"int(`{name}` IS NULL)" for name in col_names))


def null_bitmask(col_names: Iterable[str]) -> Column:
    """Build a bitmask with one bit per column (up to 64), set where that column is null."""
    bits = (
        f"shiftleft(bigint(`{name}` IS NULL), {bit})"
        for bit, name in enumerate(col_names)
    )
    return expr(" | ".join(bits))


def explode_projections(*projections: Mapping[str, object]) -> Column:
    """Emit one row per mapping of column name to expression or literal.

    Equivalent to a UNION ALL of the projections, but scans the input only once.
    """
    structs = [
        struct(*(lit(value).alias(name) for name, value in row.items()))
        for row in projections
    ]
    return inline(array(*structs))


def sums(*col_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in col_names]


def total_of(value: Column | str) -> Column:
    """Return a sum aggregate that defaults to 0 when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def zero_if_null(*col_names: str) -> list[Column]:
    """Replace nulls with 0 in the given columns."""
    return [coalesce(name, lit(0)).alias(name) for name in col_names]


def clamp_non_negative(col_name: str) -> Column:
    """Replace nulls and negative values with 0 in the given column."""
    return greatest(col_name, lit(0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range from ``low`` to ``high``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
