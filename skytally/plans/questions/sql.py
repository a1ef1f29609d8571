"""Reference SQL (DuckDB dialect) for the standard queries."""

from skytally.functions.sql import DATED_FLIGHTS
from skytally.sources.sql import PARSED_AIRPORTS, PARSED_CARRIERS, PARSED_FLIGHTS

FLIGHTS_PER_AIRCRAFT = (
    "SELECT TailNum, count(TailNum) AS count FROM airtraffic GROUP BY TailNum"
)

SECURITY_CANCELLATIONS = (
    "SELECT FlightNum, Dest FROM airtraffic WHERE CancellationCode = 'D'"
)

MAX_WEATHER_DELAY = (
    "SELECT max(WeatherDelay) AS _c0 FROM airtraffic WHERE Month IN (1, 2, 3)"
)

IDLE_CARRIERS = """
    SELECT Description
    FROM carriers
    WHERE NOT EXISTS (SELECT 1 FROM airtraffic WHERE UniqueCarrier = Code)
"""

ROUTE_CARRIERS = """
    SELECT Description, count(*) AS Num
    FROM airtraffic JOIN carriers ON Code = UniqueCarrier
    WHERE Origin = 'LAS' AND Dest = 'JFK'
    GROUP BY Description
"""

TAXI_TIME_POOLED = """
    SELECT airport, avg(minutes) AS taxi
    FROM (SELECT Origin AS airport, TaxiIn AS minutes FROM airtraffic
          UNION ALL
          SELECT Dest, TaxiOut FROM airtraffic)
    GROUP BY airport
"""

TAXI_TIME_SUMMED = """
    SELECT Origin AS airport, mean_in + mean_out AS taxi
    FROM (SELECT Origin, avg(TaxiIn) AS mean_in FROM airtraffic GROUP BY Origin)
    JOIN (SELECT Dest, avg(TaxiOut) AS mean_out FROM airtraffic GROUP BY Dest) ON Origin = Dest
"""

MEDIAN_DISTANCE = "SELECT quantile_cont(Distance::DOUBLE, 0.5) AS _c0 FROM airtraffic"

CARRIER_DELAY_P95 = (
    "SELECT quantile_cont(CarrierDelay::DOUBLE, 0.95) AS _c0 FROM airtraffic"
)

CANCELLATION_RATE = """
    SELECT airport, city, percentage
    FROM (SELECT Origin, avg(CASE WHEN Cancelled = 1 THEN 1 ELSE 0 END) AS percentage
          FROM airtraffic
          GROUP BY Origin)
    JOIN airports ON iata = Origin
    WHERE percentage > 0
"""

DELAY_REGRESSION = """
    SELECT CASE WHEN count(*) > 1 THEN regr_intercept(y, x) END AS intercept,
           CASE WHEN count(*) > 1 THEN regr_slope(y, x) END AS slope
    FROM (SELECT DepDelay AS x, coalesce(avg(WeatherDelay), 0) AS y
          FROM airtraffic
          WHERE DepDelay >= 0
          GROUP BY DepDelay)
"""

# Every flight with a valid date, plus the delay count and mean over a centred 11-day window.
FLIGHTS_WITH_MOVING_AVERAGE = f"""
    (SELECT *,
            count(DepDelay) OVER days AS observations,
            avg(DepDelay) OVER days AS moving_average
     FROM {DATED_FLIGHTS}
     WINDOW days AS (
         ORDER BY date RANGE BETWEEN INTERVAL 5 DAY PRECEDING AND INTERVAL 5 DAY FOLLOWING))
"""

MOVING_AVERAGE_DELAY = f"""
    SELECT DISTINCT date::VARCHAR AS date, moving_average FROM {FLIGHTS_WITH_MOVING_AVERAGE}
"""

WINDOW_RANGE_MEAN = f"""
    SELECT date, UniqueCarrier, FlightNum, Origin, DepDelay, moving_average
    FROM {FLIGHTS_WITH_MOVING_AVERAGE}
"""

SQL_OVER_VIEWS = """
    SELECT Description, city, count(*) AS flights
    FROM airtraffic JOIN carriers ON Code = UniqueCarrier JOIN airports ON iata = Origin
    GROUP BY Description, city
"""

_DELIVERY_CTES = f"""
    WITH airtraffic AS MATERIALIZED ({PARSED_FLIGHTS}),
         carriers AS ({PARSED_CARRIERS}),
         airports AS ({PARSED_AIRPORTS})
"""

ASK_CSV_FILES = f"""
    {_DELIVERY_CTES}
    SELECT Description, origins.state AS origin_state, dests.state AS dest_state,
           count(*) AS flights, count(*) FILTER (Cancelled = 1) AS cancelled,
           avg(ArrDelay) AS mean_arr_delay
    FROM airtraffic
    JOIN carriers ON Code = UniqueCarrier
    JOIN airports AS origins ON origins.iata = Origin
    JOIN airports AS dests ON dests.iata = Dest
    GROUP BY ALL
"""

ANSWER_TOTALS = f"""
    SELECT 'flights_per_aircraft' AS question, count(*) AS row_count, sum(count)::DOUBLE AS total
    FROM ({FLIGHTS_PER_AIRCRAFT})
    UNION ALL SELECT 'security_cancellations', count(*), NULL FROM ({SECURITY_CANCELLATIONS})
    UNION ALL SELECT 'max_weather_delay', count(*), sum(_c0) FROM ({MAX_WEATHER_DELAY})
    UNION ALL SELECT 'idle_carriers', count(*), NULL FROM ({IDLE_CARRIERS})
    UNION ALL SELECT 'route_carriers', count(*), sum(Num) FROM ({ROUTE_CARRIERS})
    UNION ALL SELECT 'taxi_time_pooled', count(*), sum(taxi) FROM ({TAXI_TIME_POOLED})
    UNION ALL SELECT 'median_distance', count(*), sum(_c0) FROM ({MEDIAN_DISTANCE})
    UNION ALL SELECT 'carrier_delay_p95', count(*), sum(_c0) FROM ({CARRIER_DELAY_P95})
    UNION ALL SELECT 'cancellation_rate', count(*), sum(percentage) FROM ({CANCELLATION_RATE})
    UNION ALL SELECT 'delay_regression', count(*), sum(slope) FROM ({DELAY_REGRESSION})
    UNION ALL SELECT 'moving_average_delay', count(*), sum(moving_average)
              FROM ({MOVING_AVERAGE_DELAY})
"""

AIR_TRAFFIC_REPORT = _DELIVERY_CTES + ANSWER_TOTALS
