"""Tests against hand-calculated results, with rows on both sides of each job's boundary conditions."""

from datetime import UTC, date, datetime

from skytally import schemas
from skytally.plans.aircraft.propagation import delay_chains, delay_root_causes
from skytally.plans.aircraft.rotations import aircraft_turnarounds, rotation_breaks
from skytally.plans.ingest.validation import find_resent_files
from skytally.plans.quality.coverage import repair_codes, find_reporting_gaps
from skytally.plans.quality.drift import compute_delivery_drift
from skytally.plans.routes.passengers import connection_reliability, rebooking_wait
from skytally.plans.upkeep.enrichment import flight_timestamps
from skytally.plans.upkeep.history import flight_history, get_flights_as_of
from skytally.plans.upkeep.revisions import preview_revisions
from skytally.sources.csv_files import FLIGHT_CSV
from tests.building import create_flights_df, create_df, number_lines, records
from tests.comparing import assert_rows

FLIGHT_DEFAULTS = {
    "Year": 2008,
    "Month": 3,
    "DayofMonth": 1,
    "UniqueCarrier": "AA",
    "TailNum": "N1",
    "Origin": "A",
    "Dest": "B",
    "Cancelled": 0,
}


def flights(spark, columns, *rows):
    return create_flights_df(spark, records(columns, *rows, **FLIGHT_DEFAULTS))


def march_datetime(day, hour, minute=0):
    return datetime(2008, 3, day, hour, minute)


def test_late_aircraft_delay_is_allocated_in_proportion_to_previous_leg_causes(spark):
    legs_df = flights(
        spark,
        "UniqueCarrier DayofMonth CRSDepTime Cancelled CarrierDelay WeatherDelay LateAircraftDelay",
        # First leg of the day, duplicated. Delay minutes: 10 carrier, 30 weather, 20 unexplained.
        *[("AA", 1, 600, 0, 10, 30, 20)] * 2,
        ("AA", 1, 700, 1, 500, None, None),
        # Inherits half of the first leg's delay (5, 15, 10), for totals of 15, 15 and 10.
        ("AA", 1, 800, 0, 10, -7, 30),
        # Inherits a fifth of the previous leg's delay, under a different carrier.
        ("BB", 1, 900, 0, None, None, 8),
        # Delay stays unexplained if the previous leg was on the day before or was on time.
        ("BB", 2, 600, 0, None, None, 100),
        ("CC", 2, 700, 0, None, None, None),
        ("BB", 2, 800, 0, None, None, 1000),
    )
    actual_rows = delay_root_causes(legs_df).collect()
    assert len(actual_rows) == 3 * 5
    assert_rows(
        [
            tuple(row)
            for row in actual_rows
            if row.direct_minutes or row.inherited_minutes
        ],
        [
            ("AA", "carrier", 20, 5.0),
            ("AA", "weather", 30, 15.0),
            ("AA", "unexplained", 0, 30.0),
            ("BB", "carrier", 0, 3.0),
            ("BB", "weather", 0, 3.0),
            ("BB", "unexplained", 0, 1102.0),
        ],
    )


def test_delay_chain_requires_delayed_connected_legs_on_same_day(spark):
    legs_df = flights(
        spark,
        "DayofMonth CRSDepTime Origin Dest DepDelay Cancelled",
        (1, 600, "A", "B", 15, 0),
        (1, 700, "B", "X", 0, 1),
        (1, 800, "B", "C", 5, 0),
        (1, 800, "B", "C", 40, 0),
        (1, 900, "C", "D", 14, 0),
        (1, 1000, "D", "E", 50, 0),
        (1, 1100, "e", "F", 20, 0),
        (1, 1200, "F", "G", 21, 0),
        (1, 2400, "G", "H", 22, 0),
        (2, 100, "H", "I", 60, 0),
    )
    aircraft_day = ("N1", date(2008, 3, 1))
    expected = [
        (*aircraft_day, 600, "A", "C", 2, 15, 55),
        (*aircraft_day, 1100, "e", "H", 3, 20, 63),
    ]
    assert_rows(delay_chains(legs_df), expected)


def test_computes_turnarounds_and_rotation_breaks_between_consecutive_legs(spark):
    legs_df = flights(
        spark,
        "DayofMonth CRSDepTime CRSArrTime Origin Dest DepDelay ArrDelay",
        *[(1, 2200, 100, "A", "B", 0, 10)] * 2,
        (2, 600, 800, "B", "C", 25, None),
        (2, 759, 900, "C", "D", 0, 0),
        (2, 900, 1000, "D", "E", 0, 0),
        (9, 600, 700, "X", "A", 0, 0),
    )
    assert_rows(
        aircraft_turnarounds(legs_df),
        [
            ("N1", "B", march_datetime(2, 1), march_datetime(2, 6), 300, 10, 25, 315),
            (
                "N1",
                "C",
                march_datetime(2, 8),
                march_datetime(2, 7, 59),
                -1,
                None,
                0,
                None,
            ),
            ("N1", "D", march_datetime(2, 9), march_datetime(2, 9), 0, 0, 0, 0),
        ],
    )
    assert_rows(rotation_breaks(legs_df), [("N1", 5, 1, 1, 0.5)])


def test_rebooking_wait_uses_first_strictly_later_operated_flight(spark):
    flights_df = flights(
        spark,
        "FlightNum DayofMonth CRSDepTime Cancelled UniqueCarrier Dest",
        (1, 1, 800, 1, "AA", "B"),
        (0, 1, 800, 0, "AA", "B"),
        (0, 1, 801, 0, "AA", "C"),
        (0, 1, 802, None, "AA", "B"),
        *[(0, 1, 900, 0, carrier, "B") for carrier in ("ZZ", None, "BB")],
        *[(2, 1, 2400, 1, "AA", "B")] * 2,
        (0, 2, 0, 0, "AA", "B"),
        (3, 3, 600, 1, "AA", "B"),
        (0, 5, 1, 0, None, "B"),
        (4, 5, 2, 1, "AA", "B"),
    )
    assert_rows(
        rebooking_wait(flights_df).select(
            "FlightNum", "next_departure", "wait_minutes", "next_carrier"
        ),
        [
            (1, march_datetime(1, 9), 60, "BB"),
            *[(2, march_datetime(5, 0, 1), 3 * 1440 + 1, None)] * 2,
            (3, march_datetime(5, 0, 1), 42 * 60 + 1, None),
            (4, None, None, None),
        ],
    )


def test_connection_requires_30_to_120_minute_layover_and_succeeds_with_30_remaining(
    spark,
):
    flights_df = flights(
        spark,
        "DayofMonth CRSDepTime CRSArrTime Origin Dest DepDelay ArrDelay Cancelled",
        (1, 2100, 2300, "A", "HUB", 0, 10, 0),
        (1, 2329, 2359, "HUB", "B", 99, 0, 0),
        (1, 2330, 2359, "HUB", "B", 9, 0, 0),
        (1, 2330, 2359, "HUB", "B", 10, 0, 0),
        (2, 0, 300, "HUB", "B", None, 0, 0),
        (2, 0, 300, "HUB", "B", 0, 0, 1),
        (2, 100, 300, "HUB", "B", 0, 0, 0),
        (2, 101, 300, "HUB", "B", 0, 0, 0),
    )
    assert_rows(connection_reliability(flights_df), [("HUB", "AA", 5, 2, 0.4)])


def test_arrival_rolls_over_to_next_day_when_over_two_hours_before_departure(spark):
    flights_df = flights(
        spark,
        "DayofMonth CRSDepTime CRSArrTime DepDelay ArrDelay",
        (9, 1000, 800, -5, None),
        (9, 1000, 759, None, 1),
        (9, 2400, 230, 0, 0),
        (9, 960, 1100, 0, 0),
        (32, 900, 1100, 0, 0),
    )
    date_values = ("2008-03-09", 13947)
    assert_rows(
        flight_timestamps(flights_df).drop("UniqueCarrier", "FlightNum", "Origin"),
        [
            (
                *date_values,
                march_datetime(9, 10),
                march_datetime(9, 8),
                march_datetime(9, 9, 55),
                None,
            ),
            (
                *date_values,
                march_datetime(9, 10),
                march_datetime(10, 7, 59),
                None,
                march_datetime(10, 8),
            ),
            (
                *date_values,
                march_datetime(10, 0),
                march_datetime(10, 2, 30),
                march_datetime(10, 0),
                march_datetime(10, 2, 30),
            ),
            (*date_values, None, None, None, None),
            (None,) * 6,
        ],
    )


def test_reporting_gaps_are_limited_to_each_carriers_date_range(spark):
    flights_df = flights(
        spark,
        "UniqueCarrier Month DayofMonth",
        *[("AA", 2, 27), ("AA", 2, 30), ("AA", 3, 2), ("AA", 3, 3), ("AA", 3, 5)],
        *[("BB", 2, 29), (None, 3, 1)],
    )
    assert_rows(
        find_reporting_gaps(flights_df),
        [
            ("AA", date(2008, 2, 28), date(2008, 3, 1), 3, 2),
            ("AA", date(2008, 3, 4), date(2008, 3, 4), 1, 1),
        ],
    )


def test_only_cross_file_duplicates_count_as_resent(spark):
    header = FLIGHT_CSV.header
    files = {
        "a": ["x", "x", "y", "y", "z"],
        "b": ["x", "", header],
        "c": ["X"],
        "d": [],
    }
    lines = [
        line
        for name, body in files.items()
        for line in number_lines([header, *body], file_name=name)
    ]
    assert_rows(
        find_resent_files(create_df(spark, schemas.FILE_LINES_SCHEMA, lines)),
        [("a", 5, 2, 0.4), ("b", 1, 1, 1.0), ("c", 1, 0, 0.0)],
    )


def test_preview_reports_effect_of_latest_revision_per_flight(spark):
    stored_df = flights(
        spark, "FlightNum DepDelay", (1, 5), (2, 5), (3, 5), (3, 5), (4, 5)
    )
    revisions = records(
        "revision_id change_type FlightNum DepDelay",
        *[
            (1, "delete", 1, None),
            (2, "upsert", 1, 5),
            (3, "upsert", 2, None),
            (4, "upsert", 3, 5),
        ],
        *[(5, "delete", 4, None), (6, "delete", 5, None)],
        *[(7, "upsert", 6, 0), (8, "upsert", None, 0)],
        received_at=datetime(2008, 4, 1, tzinfo=UTC),
        **FLIGHT_DEFAULTS,
    )
    assert_rows(
        preview_revisions(
            stored_df, create_df(spark, schemas.REVISIONS_SCHEMA, revisions)
        ).drop("UniqueCarrier"),
        [("confirmed", 1, 1), ("changed", 2, 3), ("added", 1, 0)]
        + [("withdrawn", 1, 1), ("not_found", 1, 0)],
    )


def test_repairs_only_unknown_codes_whose_normalized_form_is_in_lookup(spark):
    flights_df = flights(
        spark, "UniqueCarrier Origin Dest", (" aa", "las ", "jfk"), ("zz", None, "aa")
    )
    carriers_df = create_df(spark, schemas.CARRIERS_SCHEMA, [{"Code": "AA"}] * 2)
    airports_df = create_df(
        spark,
        schemas.AIRPORTS_SCHEMA,
        [{"iata": code} for code in ("LAS", "JFK", "jfk")],
    )
    assert_rows(
        repair_codes(flights_df, carriers_df, airports_df).select(
            "UniqueCarrier", "Origin", "Dest", "repairs"
        ),
        [("AA", "LAS", "jfk", 2), ("zz", None, "aa", 0)],
    )


def test_version_validity_interval_includes_start_and_excludes_end(spark):
    def april_datetime(day):
        return datetime(2008, 4, day, tzinfo=UTC)

    revisions = records(
        "revision_id received_at change_type DepDelay",
        *[
            (9, april_datetime(2), "upsert", 20),
            (8, april_datetime(2), "upsert", 10),
            (9, april_datetime(2), "upsert", 20),
        ],
        *[(1, april_datetime(4), "delete", None), (2, april_datetime(6), "upsert", 30)],
        FlightNum=1,
        **FLIGHT_DEFAULTS,
    )
    stored_df = flights(spark, "FlightNum DepDelay", (1, 0), (1, 0))
    history_df = flight_history(
        stored_df, create_df(spark, schemas.REVISIONS_SCHEMA, revisions)
    )
    for day, expected_delays in {1: [0, 0], 2: [20], 3: [20], 4: [], 6: [30]}.items():
        assert [
            row.DepDelay
            for row in get_flights_as_of(history_df, april_datetime(day)).collect()
        ] == expected_delays
    assert_rows(history_df.filter("withdrawn").select("revision_id"), [(9,)])


def test_drift_is_max_cdf_distance_from_same_month_of_prior_years(spark):
    delivered_df = flights(
        spark, "Month TaxiIn", (3, 1), (3, 5), (3, 5), (3, 9), (3, None), (4, 1)
    )
    stored_df = flights(
        spark, "Year TaxiIn", (2006, 5), (2007, 2), (2007, 3), (2007, 4), (2008, 99)
    )
    drift_df = compute_delivery_drift(delivered_df, stored_df).filter(
        "measure = 'TaxiIn'"
    )
    assert_rows(
        drift_df.drop("UniqueCarrier", "Year", "measure"),
        [(3, 4, 1, 4, 0, 0.5), (4, 1, 0, 0, 0, None)],
    )
