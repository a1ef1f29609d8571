"""Air traffic report: run all standard queries on three CSV inputs and write the results."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, explode, lit
from pyspark.sql.types import NumericType

from skytally.functions.rows import sums
from skytally.operators.lineage import as_table
from skytally.operators.summaries import Keys, build_summaries
from skytally.plans.questions import moving_average, statistics, taxiing, traffic
from skytally.schemas import DATE_COLUMNS, FLIGHT_KEY, ROUTE_COLUMNS
from skytally.sources.archive import restore_archive
from skytally.sources.staging import StagedOutput
from skytally.sources.tables import read_parquet
from skytally.sources.views import load_table
from skytally.sources.workspace import resolve_output_dir

_REQUIRED_COLUMNS = (
    *FLIGHT_KEY,
    "TailNum",
    "DepDelay",
    "Dest",
    "Distance",
    "TaxiIn",
    "TaxiOut",
    "Cancelled",
    "CancellationCode",
    "CarrierDelay",
    "WeatherDelay",
)
_AVERAGED_COLUMNS = ("DepDelay", "WeatherDelay", "TaxiIn", "TaxiOut")
_SERVICE_GROUP_KEYS = ("UniqueCarrier", *ROUTE_COLUMNS, "Cancelled")


@dataclass(frozen=True)
class Question:
    """A standard query: a function of flights and an optional ``lookup``, with a sort order."""

    function: Callable[..., DataFrame]
    lookup: str | None = None
    # Sort columns of the result; a leading minus sign means descending.
    order: tuple[str, ...] = ()
    # Grouping keys of the summary table, if any, that can be queried instead of the flights.
    per: Keys = ()

    def answer(self, spark: SparkSession) -> DataFrame:
        """Run the query against the tables registered in the session."""
        return self.answer_from(spark.table)

    def answer_from(self, get_table: Callable[[str], DataFrame]) -> DataFrame:
        return self.function(*map(get_table, filter(None, ("airtraffic", self.lookup))))


QUESTIONS = {
    "flights_per_aircraft": Question(
        traffic.flights_per_aircraft, order=("-count", "TailNum"), per=("TailNum",)
    ),
    "security_cancellations": Question(traffic.security_cancellations),
    "max_weather_delay": Question(statistics.max_weather_delay),
    "idle_carriers": Question(
        traffic.idle_carriers, "carriers", per=_SERVICE_GROUP_KEYS
    ),
    "route_carriers": Question(
        traffic.route_carriers,
        "carriers",
        ("-Num", "Description"),
        per=_SERVICE_GROUP_KEYS,
    ),
    "taxi_time_pooled": Question(
        taxiing.taxi_time_pooled, order=("taxi", "airport"), per=_SERVICE_GROUP_KEYS
    ),
    "median_distance": Question(statistics.median_distance, per=("Distance",)),
    "carrier_delay_p95": Question(statistics.carrier_delay_p95, per=("CarrierDelay",)),
    "cancellation_rate": Question(
        traffic.cancellation_rate,
        "airports",
        ("-percentage", "-airport", "city"),
        per=_SERVICE_GROUP_KEYS,
    ),
    "delay_regression": Question(statistics.delay_regression, per=("DepDelay",)),
    "moving_average_delay": Question(
        moving_average.moving_average_delay, order=("date",), per=DATE_COLUMNS
    ),
}


def build_flight_summaries(flights: DataFrame) -> dict[Keys, DataFrame]:
    """Compute all summary tables for the standard queries in a single scan."""
    grouping_sets = (question.per for question in QUESTIONS.values() if question.per)
    return build_summaries(flights, grouping_sets, _AVERAGED_COLUMNS)


def build_standard_answers(
    flights: DataFrame,
    carriers: DataFrame,
    airports: DataFrame,
    summaries: Mapping[Keys, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Build a lazy DataFrame for each of the eleven standard queries, keyed by name.

    Given the output of :func:`build_flight_summaries`, only queries without a summary table
    read ``flights``.
    """

    def build_answer(question: Question) -> DataFrame:
        source = (summaries or {}).get(question.per, flights)
        tables = {"airtraffic": source, "carriers": carriers, "airports": airports}
        return question.answer_from(tables.get)

    return {name: build_answer(question) for name, question in QUESTIONS.items()}


def _compute_control_totals(
    spark: SparkSession, answers: dict[str, DataFrame]
) -> DataFrame:
    # Seed a zero-count row per query so empty results still appear in the totals.
    control_rows = spark.range(1, numPartitions=1).select(
        explode(lit(list(answers))).alias("question"),
        lit(0).alias("row_count"),
        lit(None).cast("double").alias("total"),
    )
    for question, answer in answers.items():
        last_field = answer.schema[-1]
        value = (
            col(last_field.name)
            if isinstance(last_field.dataType, NumericType)
            else lit(None)
        )
        control_rows = control_rows.union(
            answer.select(lit(question), lit(1), value.cast("double"))
        )
    return control_rows.groupBy("question").agg(*sums("row_count", "total"))


def save_answers(
    spark: SparkSession, answers: dict[str, DataFrame], output_dir: str
) -> DataFrame:
    """Compute the results concurrently and write each to ``answers/<name>`` under ``output_dir``.

    The results are staged and replace any previous report together, once all writes finish.
    Reading a result's part files in filename order preserves its row order.

    Returns control totals per result: the row count and the sum of the last column, if numeric.
    """
    path = f"{output_dir}/answers"
    with StagedOutput(spark, path).staging() as staging_dir, ThreadPoolExecutor(
        len(answers)
    ) as pool:

        def write_answer(name: str) -> None:
            answers[name].write.parquet(f"{staging_dir}/{name}")

        # Each thread needs its own copy of the caller's Spark local properties.
        for future in [
            pool.submit(inheritable_thread_target(spark)(write_answer), name)
            for name in answers
        ]:
            future.result()
    saved_answers = {
        name: read_parquet(spark, f"{path}/{name}", df.schema)
        for name, df in answers.items()
    }
    return _compute_control_totals(spark, saved_answers)


def generate_air_traffic_report(
    spark: SparkSession,
    flights_path: str,
    carriers_path: str,
    airports_path: str,
    output_dir: str,
) -> DataFrame:
    """Run the standard queries on CSV files and write the results with :func:`save_answers`.

    The flights are parsed only once. Input paths ending in ``.parquet`` are read as Parquet.
    """
    flights = as_table(
        load_table(spark, flights_path, "airtraffic").select(*_REQUIRED_COLUMNS)
    )
    carriers = load_table(spark, carriers_path, "carriers")
    airports = load_table(spark, airports_path, "airports")
    return save_answers(
        spark, build_standard_answers(flights, carriers, airports), output_dir
    )


def read_answer(spark: SparkSession, output_dir: str, question: str) -> DataFrame:
    """Read one result from the latest complete report under ``output_dir``, in its sort order."""
    answer = spark.read.parquet(f"{output_dir}/answers/{question}")
    sort_order = QUESTIONS[question].order if question in QUESTIONS else ()
    sort_keys = [
        desc(name[1:]) if name.startswith("-") else asc(name) for name in sort_order
    ]
    return answer.orderBy(*sort_keys) if sort_keys else answer


def run_air_traffic_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate the full report from the archived CSV files."""
    return generate_air_traffic_report(
        spark,
        restore_archive(spark, data_dir, "airtraffic_csv"),
        restore_archive(spark, data_dir, "carriers_csv"),
        restore_archive(spark, data_dir, "airports_csv"),
        resolve_output_dir(spark, output_dir),
    )
