"""Date and time SQL fragments (DuckDB dialect) for the queries that accompany the jobs."""

FLIGHT_DATE = """
    CASE WHEN Year BETWEEN 1000 AND 9999 AND Month BETWEEN 1 AND 12 AND DayofMonth BETWEEN 1 AND 31
         THEN TRY_CAST(printf('%d-%02d-%02d', Year, Month, DayofMonth) AS DATE) END
"""

FLIGHT_KEY = "Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin"

COMPLETE_KEY = """
    (Year IS NOT NULL AND Month IS NOT NULL AND DayofMonth IS NOT NULL
     AND UniqueCarrier IS NOT NULL AND FlightNum IS NOT NULL AND Origin IS NOT NULL)
"""


def valid_clock(column: str) -> str:
    return f"({column} BETWEEN 0 AND 2400 AND {column} % 100 < 60)"


def _clock_to_timestamp(column: str) -> str:
    return f"""
        CASE WHEN {valid_clock(column)}
             THEN date + to_hours({column} // 100) + to_minutes({column} % 100) END
    """


# Flights with a valid date, which is added as the date column.
DATED_FLIGHTS = f"""
    (SELECT * FROM (SELECT *, {FLIGHT_DATE} AS date FROM airtraffic) WHERE date IS NOT NULL)
"""

# All flights, with nullable columns for the date and the scheduled departure and arrival.
TIMED_FLIGHTS = f"""
    (SELECT * EXCLUDE (landing),
            CASE WHEN landing < departure - INTERVAL 120 MINUTE THEN landing + INTERVAL 1 DAY
                 WHEN departure IS NOT NULL THEN landing END AS arrival
     FROM (SELECT *,
                  {_clock_to_timestamp("CRSDepTime")} AS departure,
                  {_clock_to_timestamp("CRSArrTime")} AS landing
           FROM (SELECT *, {FLIGHT_DATE} AS date FROM airtraffic)))
"""
