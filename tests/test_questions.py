"""Test the standard queries on datasets small enough to verify by hand."""

from datetime import date

import pytest

from skytally import schemas
from skytally.plans.questions import moving_average, statistics, taxiing, traffic
from skytally.plans.questions.ad_hoc import ask, run_sql_over_views
from skytally.plans.questions.report import (
    generate_air_traffic_report,
    read_answer,
    build_standard_answers,
)
from skytally.sources.csv_files import FLIGHT_CSV
from tests.building import (
    csv_line,
    write_data_dir,
    create_flights_df,
    create_df,
    records,
)
from tests.comparing import (
    assert_rows,
    assert_rows_in_order,
    read_parquet_rows,
    collect_rows,
)

# Ten flights by one carrier on one day, none of them cancelled.
ONE_DAY = records(
    "FlightNum TailNum DepDelay Origin Dest Distance TaxiIn TaxiOut CarrierDelay WeatherDelay",
    (1250, "N961DL", -3, "TPA", "CVG", 773, 7, 11, None, None),
    (1251, "N3741S", 58, "PIT", "CVG", 256, 5, 9, 0, 0),
    (1251, "N921DL", 21, "CVG", "TPA", 773, 4, 10, None, None),
    (1252, "N3732J", -9, "CVG", "BWI", 430, 4, 11, None, None),
    (1253, "N961DL", -3, "CVG", "TPA", 773, 5, 11, None, None),
    (1254, "N968DL", -6, "ATL", "PHL", 665, 9, 17, None, None),
    (1256, "N397DA", -4, "MCO", "LGA", 950, 11, 10, None, None),
    (1257, "N973DL", -4, "CVG", "TPA", 773, 4, 9, None, None),
    (1260, "N904DA", -5, "SNA", "SLC", 588, 3, 21, None, None),
    (1263, "N908DA", -8, "SLC", "SNA", 588, 8, 26, None, None),
    Year=2008,
    Month=5,
    DayofMonth=10,
    UniqueCarrier="DL",
    Cancelled=0,
)

ONE_DAY_ANSWERS = {
    "flights_per_aircraft": [
        ("N961DL", 2),
        *sorted((row["TailNum"], 1) for row in ONE_DAY if row["TailNum"] != "N961DL"),
    ],
    "security_cancellations": [],
    "max_weather_delay": [(None,)],
    "idle_carriers": [("Alpha",), ("Alpha",), ("Beta, Inc.",), ("Gamma",), ("Gamma",)],
    "route_carriers": [],
    "taxi_time_pooled": [
        ("PIT", 5),
        ("CVG", 37 / 6),
        ("ATL", 9),
        ("TPA", 9.25),
        ("LGA", 10),
        ("BWI", 11),
        ("MCO", 11),
        ("SLC", 14.5),
        ("SNA", 14.5),
        ("PHL", 17),
    ],
    "taxi_time_summed": [("CVG", 14.25), ("TPA", 17), ("SLC", 29), ("SNA", 29)],
    "median_distance": [(719,)],
    "carrier_delay_p95": [(0,)],
    "cancellation_rate": [],
    "delay_regression": [(0, 0)],
    "moving_average_delay": [("2008-05-10", 3.7)],
}

# Covers cancellations, missing and unknown codes, date gaps, a leap day and a year boundary.
EDGE_CASE_FLIGHTS = records(
    "Year Month DayofMonth UniqueCarrier FlightNum TailNum DepDelay Origin Dest Distance "
    "TaxiIn TaxiOut Cancelled CancellationCode CarrierDelay WeatherDelay",
    (2008, 2, 27, "AA", 1, "T1", 0, "LAS", "JFK", 100, 4, 10, 0, None, None, None),
    (2008, 2, 29, "AB", 2, "T1", 10, "LAS", "JFK", 200, 6, 20, 0, None, 0, 2),
    (2008, 2, 29, "BB", 3, "T2", 10, "LAS", "JFK", 300, 8, 30, 0, None, 10, 4),
    (2008, 3, 3, "BB", 4, "T2", 20, "JFK", "LAS", 400, 12, 14, 0, None, 20, 12),
    (2008, 3, 31, "BB", 5, "T1", -4, "JFK", "SEA", 500, 8, 9, 0, None, None, 15),
    (2008, 4, 1, "ZZ", 6, "T3", 30, "ORD", "LAS", 600, 5, 18, 0, None, 100, 21),
    (
        2008,
        6,
        1,
        "AA",
        7,
        None,
        None,
        "LAS",
        "JFK",
        700,
        None,
        None,
        1,
        "D",
        None,
        None,
    ),
    (
        2008,
        12,
        31,
        "AA",
        7,
        None,
        None,
        "LAS",
        "JFK",
        800,
        None,
        None,
        1,
        "D",
        None,
        None,
    ),
    (
        2008,
        12,
        31,
        None,
        8,
        "T3",
        None,
        "XXX",
        "JFK",
        900,
        None,
        None,
        1,
        "A",
        None,
        None,
    ),
    (2009, 1, 2, "BB", 9, "T4", -6, "JFK", "ORD", None, 10, 7, 0, None, None, None),
)

EDGE_CASE_ANSWERS = {
    "flights_per_aircraft": [("T1", 3), ("T2", 2), ("T3", 2), ("T4", 1), (None, 0)],
    "security_cancellations": [(7, "JFK"), (7, "JFK")],
    "max_weather_delay": [(15,)],
    "idle_carriers": [("Fourth",), ("Gamma",), ("Gamma",)],
    "route_carriers": [("Alpha", 4), ("Beta, Inc.", 1)],
    "taxi_time_pooled": [
        ("XXX", None),
        ("ORD", 6),
        ("SEA", 9),
        ("LAS", 10),
        ("JFK", 15),
    ],
    "taxi_time_summed": [("ORD", 12), ("LAS", 22), ("JFK", 30)],
    "median_distance": [(500,)],
    "carrier_delay_p95": [(88,)],
    "cancellation_rate": [("Desert Field", "Las Vegas", 0.4)],
    # Excluding the data point with a null weather delay would give (-6, 0.9).
    "delay_regression": [(-1.8, 0.72)],
    "moving_average_delay": [
        ("2008-02-27", 10),
        ("2008-02-29", 10),
        ("2008-03-03", 10),
        ("2008-03-31", 13),
        ("2008-04-01", 13),
        ("2008-06-01", None),
        ("2008-12-31", -6),
        ("2009-01-02", -6),
    ],
}

CARRIERS = records(
    "Code Description",
    ("AA", "Alpha"),
    ("AB", "Alpha"),
    ("BB", "Beta, Inc."),
    ("CC", "Gamma"),
    ("DL", "Fourth"),
    ("NA", "Gamma"),
)

AIRPORTS = records(
    "iata airport city",
    ("LAS", "Desert Field", "Las Vegas"),
    ("JFK", "Bay Field", "New York"),
    ("ORD", "Lake Field", "Chicago"),
)


def assert_answer(question, actual, expected):
    assert_equal = assert_rows if question == "idle_carriers" else assert_rows_in_order
    assert_equal(actual, expected[question])


@pytest.mark.parametrize(
    ("rows", "expected"),
    [(ONE_DAY, ONE_DAY_ANSWERS), (EDGE_CASE_FLIGHTS, EDGE_CASE_ANSWERS)],
    ids=["day", "edges"],
)
def test_standard_answers_match_expected_rows_and_order(spark, rows, expected):
    flights_df = create_flights_df(spark, rows)
    carriers_df = create_df(spark, schemas.CARRIERS_SCHEMA, CARRIERS)
    answers = build_standard_answers(
        flights_df, carriers_df, create_df(spark, schemas.AIRPORTS_SCHEMA, AIRPORTS)
    )
    answers["taxi_time_summed"] = taxiing.taxi_time_summed(flights_df)
    assert answers.keys() == expected.keys()
    for question, answer_df in answers.items():
        assert_answer(question, answer_df, expected)


def test_moving_average_is_flight_weighted_with_partial_boundary_windows(spark):
    days = [
        (date(2008, 3, 27), [12, -2], 119 / 9),
        (date(2008, 3, 28), [3], 113 / 10),
        (date(2008, 3, 29), [-5, 12], 115 / 13),
        (date(2008, 3, 30), [5], 117 / 14),
        (date(2008, 3, 31), [47], 144 / 15),
        (date(2008, 4, 1), [45, 2], 144 / 15),
        (date(2008, 4, 2), [-6], 134 / 13),
        (date(2008, 4, 3), [0, 4, -2], 131 / 12),
        (date(2008, 4, 4), [2], 124 / 10),
        (date(2008, 4, 5), [27], 119 / 9),
    ]
    rows = [
        (day.year, day.month, day.day, delay)
        for day, delays, _ in days
        for delay in delays
    ]
    flights_df = create_flights_df(
        spark, records("Year Month DayofMonth DepDelay", *rows)
    )

    assert_rows_in_order(
        moving_average.moving_average_delay(flights_df),
        [(str(day), mean) for day, _, mean in days],
    )
    assert_rows_in_order(
        moving_average.moving_average_delay(flights_df, days=0),
        [(str(day), sum(delays) / len(delays)) for day, delays, _ in days],
    )
    assert_rows(
        moving_average.window_range_mean(flights_df).select(
            "date", "DepDelay", "moving_average"
        ),
        [(day, delay, mean) for day, delays, mean in days for delay in delays],
    )


def test_queries_respect_parameters(spark):
    flights_df = create_flights_df(spark, EDGE_CASE_FLIGHTS)
    carriers_df = create_df(spark, schemas.CARRIERS_SCHEMA, CARRIERS)
    assert_rows(traffic.security_cancellations(flights_df, code="A"), [(8, "JFK")])
    assert_rows(
        traffic.route_carriers(flights_df, carriers_df, "JFK", "LAS"),
        [("Beta, Inc.", 1)],
    )
    assert_rows(
        statistics.max_weather_delay(flights_df, first_month=4, last_month=4), [(21,)]
    )
    assert_rows(statistics.carrier_delay_p95(flights_df, fraction=0.5), [(15,)])
    assert_rows(statistics.delay_regression(flights_df, min_delay=20), [(-6, 0.9)])
    assert_rows(statistics.delay_regression(flights_df, min_delay=30), [(None, None)])


def test_cancellation_rate_ties_sort_by_name_descending_then_city(spark):
    airport_values = [
        ("A", "Bay", "Y"),
        ("B", "Bay", "X"),
        ("C", "Lake", "Z"),
        ("D", "Z", "Z"),
    ]
    airports = records("iata airport city", *airport_values)
    flights = records(
        "Origin Cancelled", ("A", 1), ("B", 1), ("C", 1), ("D", 1), ("D", None)
    )
    assert_rows_in_order(
        traffic.cancellation_rate(
            create_flights_df(spark, flights),
            create_df(spark, schemas.AIRPORTS_SCHEMA, airports),
        ),
        [("Lake", "Z", 1), ("Bay", "X", 1), ("Bay", "Y", 1), ("Z", "Z", 0.5)],
    )


def test_report_saves_ordered_answers_and_overwrites_on_rerun(spark, tmp_path):
    def write_lines(name, lines):
        (tmp_path / name).write_text("\n".join(lines))
        return str(tmp_path / name)

    def write_lookup_csv(name, rows):
        return write_lines(
            name,
            ["header", *(",".join(f'"{v}"' for v in row.values()) for row in rows)],
        )

    lookup_paths = write_lookup_csv("carriers.csv", CARRIERS), write_lookup_csv(
        "airports.csv", AIRPORTS
    )
    output_dir = str(tmp_path / "report")
    for rows, expected in [
        (ONE_DAY, ONE_DAY_ANSWERS),
        (EDGE_CASE_FLIGHTS, EDGE_CASE_ANSWERS),
    ]:
        flights_path = write_lines(
            "flights.csv", [FLIGHT_CSV.header, *map(csv_line, rows)]
        )
        summary = generate_air_traffic_report(
            spark, flights_path, *lookup_paths, output_dir
        ).collect()

        assert len(summary) == 11
        for question, row_count, _ in summary:
            saved_rows = read_parquet_rows(f"{output_dir}/answers/{question}")
            assert_answer(question, saved_rows, expected)
            assert row_count == len(saved_rows)
    for question, *_ in summary:
        assert_answer(
            question, collect_rows(read_answer(spark, output_dir, question)), expected
        )
        assert_answer(
            question,
            collect_rows(ask(spark, question, flights_path, *lookup_paths)),
            expected,
        )
    assert spark.table("airtraffic").count() == len(EDGE_CASE_FLIGHTS)


def test_sql_is_case_insensitive_and_uses_latest_views(spark, tmp_path):
    query = "SELECT max(DISTANCE) FROM AirTraffic JOIN CARRIERS ON code = uniquecarrier"
    for name, rows, max_distance in [
        ("first", ONE_DAY, 950),
        ("second", EDGE_CASE_FLIGHTS, 800),
    ]:
        data_dir = write_data_dir(tmp_path / name, airtraffic=rows, carriers=CARRIERS)
        assert_rows(run_sql_over_views(spark, data_dir, query), [(max_distance,)])
