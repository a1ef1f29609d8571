"""Synthetic test tables with far more key collisions and invalid values than real data.

Aircraft, airports and dates have low cardinality, so ties, duplicates and long sequences are
common. The dates span a year boundary, a leap day and a daylight saving time transition.
"""

import random
from datetime import UTC, date, datetime, timedelta

from skytally.schemas import (
    DELAY_CAUSE_COLUMNS,
    FLIGHT_COLUMNS,
    FLIGHT_KEY,
    INTEGER_COLUMNS,
)
from skytally.sources.csv_files import AIRPORT_CSV, FLIGHT_CSV
from tests.building import csv_line, number_lines, records

LARGEST, SMALLEST = 2**31 - 1, -(2**31)

_DAYS = [
    start + timedelta(days)
    for start in (
        date(2007, 12, 29),
        date(2008, 2, 27),
        date(2008, 3, 8),
        date(2008, 6, 29),
    )
    for days in (0, 1, 2, 3, 5)
]
_CODES = ["LAS", "LAS", "LAS", "JFK", "JFK", "ORD", "SEA"]
_EDGE_CASE_CODES = ["", "las", " JFK ", "XXX", "ÖRD", "0E8"]
_EDGE_CASE_TIMES = [0, 2359, 2400, 2401, 1260, -1, LARGEST]
_EDGE_CASE_VALUES = {
    "Year": [999, 1000, 1900, 2000, 2010, 10000, LARGEST],
    "Month": [0, 2, 13, SMALLEST],
    "DayofMonth": [0, 29, 30, 31, 32],
    "DepTime": _EDGE_CASE_TIMES,
    "CRSDepTime": _EDGE_CASE_TIMES,
    "CRSArrTime": _EDGE_CASE_TIMES,
    "UniqueCarrier": ["", "aa", " AA", "ZZ", "NA", "007"],
    "TailNum": ["", " ", "t1", "spare, see log"],
    "ActualElapsedTime": [0, -5, LARGEST],
    "AirTime": [-1400, 900, LARGEST, SMALLEST],
    "ArrDelay": [-1440, 14, 15, 10**8],
    "DepDelay": [-1440, 14, 15, 10**8],
    "Origin": _EDGE_CASE_CODES,
    "Dest": _EDGE_CASE_CODES,
    "Distance": [0, -3, 20000, LARGEST],
    "TaxiIn": [LARGEST],
    "Cancelled": [2, -1],
    "CancellationCode": ["", "d", " D", "D", "E"],
    "CarrierDelay": [-4, LARGEST],
    "WeatherDelay": [-4, LARGEST],
    "LateAircraftDelay": [-4, LARGEST],
}


def _generate_flight(rng):
    flight_date = rng.choice(_DAYS)
    cancelled = rng.random() < 0.12
    dep_minutes = rng.randrange(0, 1440, 30)
    arr_minutes = (
        dep_minutes + rng.choice([-121, -120, -30, 59, 60, 61, 90, 300])
    ) % 1440
    flight = {
        "Year": flight_date.year,
        "Month": flight_date.month,
        "DayofMonth": flight_date.day,
        "CRSDepTime": dep_minutes // 60 * 100 + dep_minutes % 60,
        "CRSArrTime": arr_minutes // 60 * 100 + arr_minutes % 60,
        "UniqueCarrier": rng.choice(["AA", "AA", "AA", "AB", "BB"]),
        "FlightNum": rng.choice([1, 1, 1, 2, rng.randrange(40)]),
        "TailNum": rng.choice(
            ["UNKNOWN", "UNKNOWN", "T1", "T2", f"T{rng.randrange(20)}"]
        ),
        "ActualElapsedTime": rng.randrange(55, 70),
        "CRSElapsedTime": rng.choice([60, 65]),
        "AirTime": rng.randrange(40, 46),
        "ArrDelay": rng.randrange(-20, 60),
        "DepDelay": rng.randrange(-10, 45),
        "Origin": rng.choice(_CODES),
        "Dest": rng.choice(_CODES),
        "Distance": rng.choice([730, 1500, 2240]),
        "TaxiIn": rng.randrange(3, 9),
        "TaxiOut": rng.randrange(8, 20),
        "Cancelled": int(cancelled),
        "CancellationCode": rng.choice("ABCDD") if cancelled else None,
        "Diverted": int(rng.random() < 0.03),
        **{
            column: rng.choice([None, 0, 5, 20, 30])
            for column in DELAY_CAUSE_COLUMNS.values()
        },
    }
    for column in FLIGHT_COLUMNS:
        if rng.random() < 0.02:
            flight[column] = None
        elif column in _EDGE_CASE_VALUES and rng.random() < 0.03:
            flight[column] = rng.choice(_EDGE_CASE_VALUES[column])
    return flight


def _flights(rng, count):
    flights = [_generate_flight(rng) for _ in range(count)]
    conflicting_duplicates = [
        {
            **flight,
            rng.choice(["DepDelay", "ArrDelay", "NASDelay"]): rng.choice([None, 16]),
        }
        for flight in rng.sample(flights, count // 10)
    ]
    flights += conflicting_duplicates + rng.choices(flights, k=count // 10)
    rng.shuffle(flights)
    return flights


def _generate_revisions(rng, flights):
    revisions = []
    target_flights = [
        *rng.sample(flights, 60),
        *(_generate_flight(rng) for _ in range(40)),
    ]
    for revision_id in rng.sample(range(10_000), 300):
        flight = rng.choice(target_flights)
        change_type = rng.choice(["upsert", "upsert", "delete", "Delete"])
        hours = rng.choice([0, 7, 23, 24, 25, 48, 1500, 5000])
        revisions.append(
            {
                **(
                    {}
                    if change_type == "delete"
                    else rng.choice([flight, _generate_flight(rng)])
                ),
                **{column: flight[column] for column in FLIGHT_KEY},
                "revision_id": revision_id,
                "received_at": datetime(2008, 1, 29, tzinfo=UTC)
                + timedelta(hours=hours),
                "change_type": change_type,
            }
        )
    revisions += rng.choices(revisions, k=40)
    rng.shuffle(revisions)
    return revisions


def _generate_csv_line(rng, flight):
    line = csv_line(flight)
    if rng.random() < 0.75:
        return line
    int_edge_cases = [
        "",
        '""',
        '"12"',
        "+6",
        "-0",
        "007",
        " 7",
        "7 ",
        "1.0",
        "1e2",
        "-",
        "na",
        "2147483648",
    ]
    return rng.choice(
        [
            csv_line(
                flight, **{rng.choice(INTEGER_COLUMNS): rng.choice(int_edge_cases)}
            ),
            csv_line(
                flight, **{rng.choice(INTEGER_COLUMNS): rng.choice(int_edge_cases)}
            ),
            csv_line(
                flight,
                TailNum=rng.choice(["", '"NA"', "a\\b", '"a\\"', '"a ""b"", c"']),
            ),
            ",".join(line.split(",")[: rng.randrange(1, 9)]),
            line + rng.choice([",", ",surplus", ',"x, y"', "," + "long note " * 2000]),
            rng.choice(["", "   ", ",", "#end of file", "2008;1;2"]),
            rng.choice(
                [FLIGHT_CSV.header, FLIGHT_CSV.header.upper(), FLIGHT_CSV.header + ","]
            ),
        ]
    )


def _generate_csv_archive(rng, existing_flights):
    def generate_lines(count):
        return [
            _generate_csv_line(rng, flight)
            for flight in _flights(rng, count) + rng.sample(existing_flights, 5)
        ]

    files = {
        "january.csv": [FLIGHT_CSV.header, *generate_lines(400)],
        "re-sent 100% +1.csv": [FLIGHT_CSV.header.upper(), *generate_lines(60)],
        "_größe=2.csv": ["", *generate_lines(20)],
        "007": generate_lines(20),
        "header only.csv": [FLIGHT_CSV.header],
    }
    lines = [
        line
        for name, text in files.items()
        for line in number_lines(text, file_name=name)
    ]
    rng.shuffle(lines)
    return lines


CARRIERS = records(
    "Code Description",
    ("AA", "Alpha"),
    ("AA", "Alpha"),
    ("AA", None),
    ("AB", "Alpha"),
    ("BB", "beta"),
    ("BB", "Beta, Inc."),
    ("CC", "Gamma"),
    ("NA", "Gamma"),
    ("007", None),
    ("DD", ""),
    (None, "Nameless"),
)

AIRPORTS = records(
    "iata airport city lat lon",
    ("LAS", "Desert Field", "Las Vegas", 36.08, -115.15),
    ("LAS", "Desert Field", None, 36.08, -115.15),
    ("LAS", None, "A Town", 136.08, -115.15),
    ("JFK", "Bay Field", "New York", 40.64, -73.78),
    ("ORD", "Lake Field", "Chicago", 41.98, -87.9),
    ("ORD", "Bay Field", "Chicago", 41.98, 87.9),
    ("0E8", None, None, -36.08, 64.85),
    ("OLD", "Closed Field", "Nowhere", None, 3.0),
    (None, "Nameless", "Nowhere", 1.0, 1.0),
)

CARRIER_LINES = [
    '"Code","Description"',
    '"AA","Alpha"',
    '"AA","Zulu"',
    '"BB","Beta ""Express"", Inc."',
    "NA,NA",
    '007," Ünïcode "',
    '"CC",""',
    "",
    "  ",
    '"NEW"',
    ',"Nameless"',
    '"XT","Extra","withdrawn"',
    "Code,Description",
]

AIRPORT_LINES = [
    AIRPORT_CSV.header,
    '"LAS","Desert ""Sun"" Field","Las Vegas","NV","USA",36.08,-115.15',
    '"JFK","Bay Field",NA,NA,"",+40.,NA,"surplus"',
    "0E8,Numeric,,,,.5,-200",
    '"NEW","New Field","A, B","XX","USA",NaN,1d',
    '"PAD","Pad Field","C","XX","USA", 7,"8.25"',
    "",
    '"ORD"',
]


def generate_edge_case_tables(seed=1):
    """Generate all tables for a data directory, deterministically for a given seed."""
    rng = random.Random(seed)
    flights = _flights(rng, 1500)
    return {
        "airtraffic": flights,
        "carriers": CARRIERS,
        "airports": AIRPORTS,
        "flight_revisions": _generate_revisions(rng, flights),
        "airtraffic_csv": _generate_csv_archive(rng, flights),
        "carriers_csv": number_lines(CARRIER_LINES),
        "airports_csv": number_lines(AIRPORT_LINES),
    }
