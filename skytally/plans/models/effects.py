"""Estimate carrier, route and date effects on arrival delay, each controlling for the others.

A carrier's raw mean is confounded by where and when it flies. A joint ridge regression with
one effect per carrier, route and date adjusts for this.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when, xxhash64

from skytally.functions.dates import flight_date, has_valid_date
from skytally.functions.rows import explode_projections, sums, total_of
from skytally.functions.status import all_not_null
from skytally.operators.joins import apply_join_hint, size_in_bytes
from skytally.operators.lineage import as_table, observe_metrics
from skytally.schemas import ROUTE_COLUMNS
from skytally.sources.tables import read_flights

_FACTORS = {"carrier": ("UniqueCarrier",), "route": ROUTE_COLUMNS, "date": ("date",)}
_KEYS = ("UniqueCarrier", *ROUTE_COLUMNS, "date")


def fit_adjusted_delay_effects(
    flights: DataFrame, penalty: float = 10.0, tolerance: float = 0.04
) -> DataFrame:
    """Return the flight count, mean delay and fitted ``effect`` of each carrier, route and date.

    The effects minimise the squared residuals of the mean-centred delays plus an L2 term
    weighted by ``penalty``. Each effect is within ``tolerance`` of the exact solution.
    """
    if penalty <= 0 or tolerance <= 0:
        raise ValueError("the penalty and the tolerance must be positive")
    id_cols = {
        f"{name}_id": xxhash64(lit(name), *keys) for name, keys in _FACTORS.items()
    }
    cells, global_mean = observe_metrics(
        as_table,
        flights.filter(
            has_valid_date() & all_not_null("UniqueCarrier", *ROUTE_COLUMNS, "ArrDelay")
        )
        .groupBy("UniqueCarrier", *ROUTE_COLUMNS, flight_date().alias("date"))
        .agg(count("*").alias("flights"), F.sum("ArrDelay").alias("minutes"))
        .withColumns(id_cols),
        F.sum("minutes") / F.sum("flights"),
    )
    factor_projections = (
        {"id": col(f"{name}_id"), "factor": name}
        | {key: when(lit(key in factor_keys), col(key)) for key in _KEYS}
        for name, factor_keys in _FACTORS.items()
    )
    levels = as_table(
        cells.select(explode_projections(*factor_projections), "flights", "minutes")
        .groupBy("id", "factor", *_KEYS)
        .agg(*sums("flights", "minutes"))
    )
    system = levels.select(
        "id",
        (col("flights") + penalty).alias("diagonal"),
        (col("minutes") - col("flights") * (global_mean or 0.0)).alias("residual"),
    )
    effects = _solve_conjugate_gradient(
        cells.select(*id_cols, "flights"), system, penalty, tolerance
    )
    mean_delay = (col("minutes") / col("flights")).alias("mean_arr_delay")
    return levels.join(effects, "id").select(
        "factor", *_KEYS, "flights", mean_delay, "effect"
    )


def _solve_conjugate_gradient(
    cells: DataFrame, system: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Solve the normal equations by conjugate gradients, scanning ``cells`` once per iteration.

    Every eigenvalue is at least ``penalty``, so the error in each effect is bounded by the
    residual norm divided by ``penalty``.
    """
    residual = col("residual")
    direction = col("direction")
    matvec = col("image")
    preconditioned = residual / col("diagonal")
    state = system.withColumns({"effect": lit(0.0), "direction": preconditioned})
    (size_bytes,) = state.agg(size_in_bytes(state.select("id", "direction"))).first()
    products = (
        residual * residual,
        residual * preconditioned,
        direction * matvec,
        matvec * preconditioned,
    )
    products += (matvec * matvec / col("diagonal"),)
    while True:
        matvec_df = state.join(
            _compute_matrix_vector_product(cells, state, size_bytes), "id"
        ).withColumn("image", matvec + penalty * direction)
        state, residual_norm_sq, rho, curvature, cross_term, quadratic_term = (
            observe_metrics(as_table, matvec_df, *map(total_of, products))
        )
        if residual_norm_sq <= (penalty * tolerance) ** 2:
            return state.select("id", "effect")
        alpha = rho / curvature
        beta = (rho - 2 * alpha * cross_term + alpha * alpha * quadratic_term) / rho
        state = (
            state.withColumn("effect", col("effect") + alpha * direction)
            .withColumn("residual", residual - alpha * matvec)
            .withColumn("direction", preconditioned + beta * direction)
            .drop("image")
        )


def _compute_matrix_vector_product(
    cells: DataFrame, state: DataFrame, size_bytes: int
) -> DataFrame:
    """For each ``id``, sum the ``direction`` of all three factor levels over its flights."""
    id_cols = [f"{name}_id" for name in _FACTORS]
    for name, join_key in zip(_FACTORS, id_cols):
        directions = state.select("id", "direction").toDF(join_key, name)
        cells = cells.join(apply_join_hint(directions, size_bytes), join_key)
    contribution = col("flights") * sum(map(col, _FACTORS))
    exploded_df = cells.select(
        explode(array(*id_cols)).alias("id"), contribution.alias("image")
    )
    return exploded_df.groupBy("id").agg(*sums("image"))


def run_adjusted_delay_effects(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Estimate the adjusted effect of each carrier, route and date on arrival delay."""
    return fit_adjusted_delay_effects(read_flights(spark, data_dir), **options)
