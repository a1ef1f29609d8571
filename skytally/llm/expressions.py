"""Column expression helpers for working with array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    length,
    lit,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression referenced in a lambda for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum.

    Each pass doubles the range that an element covers, for O(n log n) total work. Appending
    to an accumulator would copy it at every step, which is O(n^2).
    """

    def scan_pass(acc: Column, offset: Column) -> Column:
        def combine_at_offset(value: Column, index: Column) -> Column:
            return when(index < offset, value).otherwise(
                combine(acc[index - offset], value)
            )

        return transform(acc, combine_at_offset)

    def scan(items: Column) -> Column:
        passes = sequence(lit(0), length(F.bin(size(items))) - 1)
        return aggregate(
            transform(passes, lambda n: F.pow(2, n).cast("int")), items, scan_pass
        )

    return let(values, scan)
