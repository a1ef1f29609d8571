"""Reference SQL queries for the drill-down jobs (DuckDB dialect)."""

from skytally.functions.sql import FLIGHT_DATE

_SERVICE_COLUMNS = "UniqueCarrier, FlightNum, Origin, Dest"

DEPARTURE_LIST = "SELECT FlightNum, Origin AS airport FROM airtraffic"

CANCELLATION_LIST = "SELECT * FROM airtraffic WHERE Cancelled = 1"

ROUTE_FLIGHTS = "SELECT * FROM airtraffic WHERE Origin = 'LAS' AND Dest = 'JFK'"

SEASON_FLIGHTS = "SELECT * FROM airtraffic WHERE Month IN (1, 2, 3)"

DELAYED_FLIGHTS = "SELECT * FROM airtraffic WHERE DepDelay >= 0"

FLIGHTS_WITHOUT_AIRCRAFT = "SELECT * FROM airtraffic WHERE TailNum IS NULL"

NAMED_FLIGHTS = f"""
    SELECT Code, Description, {_SERVICE_COLUMNS} FROM airtraffic JOIN carriers ON Code = UniqueCarrier
"""

IDLE_CARRIER_ROWS = (
    "SELECT * FROM carriers ANTI JOIN airtraffic ON Code = UniqueCarrier"
)

CARRIER_ROSTER = f"""
    SELECT Code, Description, {_SERVICE_COLUMNS} FROM carriers LEFT JOIN airtraffic ON Code = UniqueCarrier
"""

DATED_FLIGHTS = (
    f"SELECT * EXCLUDE (Year, Month, DayofMonth), {FLIGHT_DATE} AS date FROM airtraffic"
)

REPORTED_DATES = f"""
    SELECT {_SERVICE_COLUMNS}, concat_ws('-', Year, Month, DayofMonth) AS reported_date FROM airtraffic
"""

CALENDAR_DATES = f"SELECT {_SERVICE_COLUMNS}, {FLIGHT_DATE} AS date FROM airtraffic"

DAY_NUMBERS = f"""
    SELECT {_SERVICE_COLUMNS}, ({FLIGHT_DATE} - DATE '1970-01-01')::INTEGER AS day_number FROM airtraffic
"""

DATE_LABELS = f"SELECT {_SERVICE_COLUMNS}, strftime({FLIGHT_DATE}, '%Y-%m-%d') AS date FROM airtraffic"

FLIGHT_TERMS = f"""
    SELECT {_SERVICE_COLUMNS}, TaxiIn::BIGINT + TaxiOut AS taxi,
           DepDelay::BIGINT * DepDelay AS squared_delay
    FROM airtraffic
"""

DEPARTURES_BY_ORIGIN = (
    "SELECT Origin, count(*) AS flights FROM airtraffic GROUP BY Origin"
)

BUSIEST_ORIGINS = f"{DEPARTURES_BY_ORIGIN} ORDER BY flights DESC, Origin NULLS FIRST"

TAIL_REPORTS_BY_ORIGIN = """
    SELECT Origin, count(TailNum) AS with_tail FROM airtraffic GROUP BY Origin
"""

CANCELLATIONS_BY_ORIGIN = f"""
    SELECT Origin, count(*) AS cancelled FROM ({CANCELLATION_LIST}) GROUP BY Origin
"""

MOST_CANCELLED_ORIGINS = (
    f"{CANCELLATIONS_BY_ORIGIN} ORDER BY count(*) DESC, Origin DESC"
)

CANCELLATION_COUNTS = f"""
    SELECT * FROM ({DEPARTURES_BY_ORIGIN}) JOIN ({CANCELLATIONS_BY_ORIGIN}) USING (Origin)
"""

NAMED_CANCELLATION_COUNTS = f"""
    SELECT Origin, flights, cancelled, airport, city
    FROM ({CANCELLATION_COUNTS}) JOIN airports ON iata = Origin
"""

CANCELLATION_RATE_BY_CODE = f"""
    SELECT Origin, cancelled / flights AS percentage FROM ({CANCELLATION_COUNTS})
"""

TAXI_IN_BY_ORIGIN = (
    "SELECT Origin AS airport, avg(TaxiIn) AS taxi FROM airtraffic GROUP BY Origin"
)

QUICKEST_TAXI_IN = f"{TAXI_IN_BY_ORIGIN} ORDER BY taxi NULLS FIRST, airport NULLS FIRST"

RECORD_WEATHER_DELAY = "SELECT max(WeatherDelay) AS longest FROM airtraffic"

LONG_HAUL_THRESHOLD = (
    "SELECT quantile_cont(Distance::DOUBLE, 0.95) AS p95 FROM airtraffic"
)

DELAY_SUMS = """
    SELECT sum(DepDelay)::BIGINT AS delay_minutes,
           sum(DepDelay::BIGINT * WeatherDelay)::DECIMAL(38) AS delay_times_weather
    FROM airtraffic
"""

REGRESSION_POINTS = f"""
    SELECT count(*) AS points, sum(coalesce(y, 0)) AS weather_minutes
    FROM (SELECT avg(WeatherDelay) AS y FROM ({DELAYED_FLIGHTS}) GROUP BY DepDelay)
"""
