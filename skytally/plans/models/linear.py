"""Flight-level correlation and linear regression, computed from exact sums in a single pass."""

from fractions import Fraction
from math import sqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    sequence,
    try_divide,
    when,
)

from skytally.functions.rows import clamp, null_bitmask
from skytally.functions.status import all_not_null
from skytally.operators.moments import centred_product_sum, compute_exact_moments
from skytally.sources.tables import read_flights

MEASURES = (
    "DepDelay",
    "ArrDelay",
    "TaxiIn",
    "TaxiOut",
    "Distance",
    "CarrierDelay",
    "WeatherDelay",
)

# Maps each coefficient of the arrival delay regression to its predictor column.
PREDICTORS = {
    "per_dep_minute": "DepDelay",
    "per_taxi_minute": "TaxiOut",
    "per_mile": "Distance",
}


def delay_correlations(flights: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of ``MEASURES`` over rows where both are non-null.

    The correlation is null if either measure is constant. Flights are aggregated once per null
    pattern, then rolled up for each pair over the patterns in which both measures are present.
    """
    tagged_df = flights.withColumn("pattern", null_bitmask(MEASURES))
    moments = compute_exact_moments(tagged_df, MEASURES, by=["pattern"])
    # A placeholder pattern ensures every pair gets a row even when the input is empty.
    placeholder_df = flights.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("count")
    )

    i = col("i")
    j = col("j")
    last_index = len(MEASURES) - 1
    sums = col("sums")
    products = col("products")
    names = lit(list(MEASURES))
    terms = {
        "n": col("count"),
        "x": sums[i],
        "y": sums[j],
        "xx": products[i][i],
        "xy": products[i][j],
        "yy": products[j][j],
    }
    has_both = terms["xy"].isNotNull()
    variance_product = centred_product_sum("n", "x", "x", "xx") * centred_product_sum(
        "n", "y", "y", "yy"
    )
    correlation = try_divide(
        centred_product_sum("n", "x", "y", "xy"), F.sqrt(variance_product)
    )
    return (
        moments.unionByName(placeholder_df, allowMissingColumns=True)
        .withColumn("i", explode(sequence(lit(0), lit(last_index - 1))))
        .withColumn("j", explode(sequence(i + 1, lit(last_index))))
        .groupBy("i", "j")
        .agg(*(F.sum(when(has_both, term)).alias(name) for name, term in terms.items()))
        .select(
            names[i].alias("first_measure"),
            names[j].alias("second_measure"),
            coalesce("n", lit(0)).alias("observations"),
            clamp(correlation, -1.0, 1.0).alias("correlation"),
        )
    )


def _solve_normal_equations(matrix: list[list[Fraction]]) -> list[Fraction] | None:
    """Solve normal equations given as an augmented matrix; return None if singular."""
    for i in range(len(matrix)):
        # In normal equations, a zero pivot has only zeros below it, so swapping rows cannot help.
        if matrix[i][i] == 0:
            return None
        pivot_row = [value / matrix[i][i] for value in matrix[i]]
        matrix = [
            [value - row[i] * pivot_value for value, pivot_value in zip(row, pivot_row)]
            for row in matrix
        ]
        matrix[i] = pivot_row
    return [row[-1] for row in matrix]


def fit_arrival_delay(flights: DataFrame) -> DataFrame:
    """Return the least-squares fit of ArrDelay on ``PREDICTORS`` and its ``rmse`` as one row.

    Spark aggregates the flights to one row of sums. The four normal equations are solved with
    rational arithmetic, so a singular system is detected exactly; its results are null.
    """
    columns = [*PREDICTORS.values(), "ArrDelay"]
    count, sums, products = compute_exact_moments(
        flights.filter(all_not_null(*columns)), columns
    ).first()
    names = ["intercept", *PREDICTORS, "rmse"]
    values = [None] * len(names)
    if count:
        gram_matrix = [
            [count, *sums],
            *([total, *row] for total, row in zip(sums, products)),
        ]
        *equations, response = [
            [Fraction(value) for value in row] for row in gram_matrix
        ]
        if weights := _solve_normal_equations(equations):
            squared_error = response[-1] - sum(
                w * moment for w, moment in zip(weights, response)
            )
            values = [*map(float, weights), sqrt(squared_error / count)]
    return flights.sparkSession.range(1, numPartitions=1).select(
        lit(count).cast("long").alias("observations"),
        *(lit(value).cast("double").alias(name) for name, value in zip(names, values)),
    )


def run_delay_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between delays, taxi times and distance."""
    return delay_correlations(read_flights(spark, data_dir))


def run_arrival_delay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress arrival delay on departure delay, taxi-out time and distance."""
    return fit_arrival_delay(read_flights(spark, data_dir))
