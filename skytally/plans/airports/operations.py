"""Airport traffic and delay metrics by day, hour and schedule congestion."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, when

from skytally.functions.clocks import departure_minute, hour_of_day, is_valid_clock
from skytally.functions.dates import flight_date, has_valid_date, iso_weekday
from skytally.functions.rows import explode_projections, sums
from skytally.functions.status import (
    is_cancelled,
    is_diverted,
    departed_late,
    all_not_null,
)
from skytally.operators.joins import broadcast_if_small
from skytally.operators.lineage import materialize
from skytally.operators.windows import SlidingSum, with_sliding_sums
from skytally.plans.questions.moving_average import (
    DAILY_TOTAL_COLUMNS,
    DAYS_EACH_SIDE,
    compute_daily_totals,
    with_moving_average,
)
from skytally.schemas import ROUTE_COLUMNS
from skytally.sources.parquet_table import save_table
from skytally.sources.tables import read_flights
from skytally.sources.workspace import resolve_output_dir


def airport_daily_operations(flights: DataFrame) -> DataFrame:
    """Aggregate departures and arrivals per airport and date, using the departure date for both."""
    daily_route_totals = (
        flights.filter(has_valid_date())
        .groupBy(*ROUTE_COLUMNS, flight_date().alias("date"))
        .agg(
            count("*").alias("flights"),
            count_if(is_cancelled()).alias("cancelled"),
            count_if(is_diverted()).alias("diverted"),
            F.sum("DepDelay").alias("dep_minutes"),
            count("DepDelay").alias("dep_delays"),
            F.sum("ArrDelay").alias("arr_minutes"),
            count("ArrDelay").alias("arr_delays"),
        )
    )
    route_endpoints = explode_projections(
        {"airport": col("Origin"), "outbound": True},
        {"airport": col("Dest"), "outbound": False},
    )
    is_outbound = col("outbound")

    def sum_outbound(col_name: str) -> Column:
        return F.sum(when(is_outbound, col(col_name)).otherwise(0))

    def sum_inbound(col_name: str) -> Column:
        return F.sum(when(~is_outbound, col(col_name)).otherwise(0))

    return (
        daily_route_totals.select("*", route_endpoints)
        .filter(all_not_null("airport"))
        .groupBy("airport", "date")
        .agg(
            sum_outbound("flights").alias("departures"),
            sum_inbound("flights").alias("arrivals"),
            sum_outbound("cancelled").alias("cancelled_departures"),
            sum_inbound("diverted").alias("diverted_arrivals"),
            try_divide(sum_outbound("dep_minutes"), sum_outbound("dep_delays")).alias(
                "mean_dep_delay"
            ),
            try_divide(sum_inbound("arr_minutes"), sum_inbound("arr_delays")).alias(
                "mean_arr_delay"
            ),
            count_if(is_outbound & all_not_null("Dest")).alias("destinations"),
        )
    )


def _filter_scheduled_departures(flights: DataFrame) -> DataFrame:
    return flights.filter(
        all_not_null("Origin") & has_valid_date() & is_valid_clock("CRSDepTime")
    )


def compute_departure_hour_profile(flights: DataFrame) -> DataFrame:
    """Aggregate delay and taxi times per origin, weekday and scheduled departure hour.

    The weekday is derived from the date, since the reported DayOfWeek is sometimes wrong.
    """
    return (
        _filter_scheduled_departures(flights)
        .groupBy(
            "Origin",
            iso_weekday(flight_date()).alias("weekday"),
            hour_of_day("CRSDepTime").alias("hour"),
        )
        .agg(
            count("*").alias("flights"),
            avg("DepDelay").alias("mean_dep_delay"),
            avg("TaxiIn").alias("mean_taxi_in"),
            avg("TaxiOut").alias("mean_taxi_out"),
            avg(departed_late().cast("int")).alias("late_rate"),
        )
    )


def airport_moving_average(flights: DataFrame, days: int = DAYS_EACH_SIDE) -> DataFrame:
    """Compute the centred moving average of departure delay, per origin and network-wide."""
    daily_totals = materialize(compute_daily_totals(flights, "Origin"))
    network_averages = with_moving_average(
        daily_totals.groupBy("date").agg(*sums(*DAILY_TOTAL_COLUMNS)), days=days
    )
    network_averages = network_averages.select(
        "date", col("moving_average").alias("network_average")
    )
    return (
        with_moving_average(
            daily_totals.filter(all_not_null("Origin")), "Origin", days=days
        )
        .join(broadcast_if_small(network_averages), "date")
        .select("Origin", "date", "observations", "moving_average", "network_average")
    )


def departure_congestion(flights: DataFrame, minutes: int = 30) -> DataFrame:
    """Aggregate delay by origin and number of other departures within ``minutes`` (``neighbours``).

    Departures are counted per scheduled minute and those counts summed over a sliding window,
    which avoids a self-join on flights.
    """
    minute_totals = (
        _filter_scheduled_departures(flights)
        .groupBy("Origin", departure_minute().alias("minute"))
        .agg(
            count("*").alias("flights"),
            count_if(is_cancelled()).alias("cancelled"),
            count("DepDelay").alias("delays"),
            F.sum("DepDelay").alias("delay_minutes"),
        )
    )
    departures_in_window = SlidingSum("flights", -minutes, minutes)
    return (
        with_sliding_sums(
            minute_totals, ["Origin"], col("minute"), nearby=departures_in_window
        )
        .groupBy("Origin", (col("nearby") - 1).alias("neighbours"))
        .agg(
            *sums("flights", "cancelled"),
            try_divide(F.sum("delay_minutes"), F.sum("delays")).alias("mean_dep_delay"),
        )
    )


def run_airport_daily_operations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save daily metrics per airport for dashboards."""
    daily_metrics = airport_daily_operations(read_flights(spark, data_dir))
    return save_table(
        daily_metrics,
        f"{resolve_output_dir(spark, output_dir)}/airport_daily_operations",
    )


def run_departure_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's departure performance by weekday and hour."""
    return compute_departure_hour_profile(read_flights(spark, data_dir))


def run_airport_moving_average(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Compare each airport's moving average of departure delay with the network-wide average."""
    return airport_moving_average(read_flights(spark, data_dir), **options)


def run_departure_congestion(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Compute each airport's mean departure delay by level of schedule congestion."""
    return departure_congestion(read_flights(spark, data_dir), **options)
