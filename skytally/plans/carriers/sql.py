"""Reference SQL queries for the carrier jobs (DuckDB dialect)."""

from skytally.functions.sql import FLIGHT_DATE
from skytally.plans.upkeep.sql import CARRIER_NAMES

CARRIER_ACTIVITY = f"""
    SELECT Code, Description, coalesce(flights, 0) AS flights, coalesce(cancelled, 0) AS cancelled,
           coalesce(aircraft, 0) AS aircraft, first_date, last_date
    FROM carriers
    LEFT JOIN (SELECT UniqueCarrier, count(*) AS flights,
                      count(*) FILTER (Cancelled = 1) AS cancelled,
                      count(DISTINCT nullif(TailNum, '')) AS aircraft,
                      min({FLIGHT_DATE}) AS first_date, max({FLIGHT_DATE}) AS last_date
               FROM airtraffic
               GROUP BY UniqueCarrier) ON UniqueCarrier = Code
"""

CARRIER_MONTHLY_SCORECARD = f"""
    SELECT *, rank() OVER (PARTITION BY Year, Month ORDER BY on_time_rate DESC)::INTEGER AS rank
    FROM (SELECT UniqueCarrier, Year, Month, carrier_name, count(*) AS flights,
                 count(*) FILTER (Cancelled = 1) AS cancelled,
                 count(*) FILTER (Diverted = 1) AS diverted,
                 count(*) FILTER (ArrDelay < 15 AND Cancelled IS DISTINCT FROM 1
                                  AND Diverted IS DISTINCT FROM 1) / count(*) AS on_time_rate,
                 avg(ArrDelay) AS mean_arr_delay
          FROM airtraffic LEFT JOIN {CARRIER_NAMES} ON Code = UniqueCarrier
          WHERE UniqueCarrier IS NOT NULL AND Year IS NOT NULL AND Month BETWEEN 1 AND 12
          GROUP BY UniqueCarrier, Year, Month, carrier_name)
"""

DELAY_CAUSE_ROLLUP = """
    SELECT *, weather_minutes / nullif(carrier_minutes + weather_minutes + nas_minutes
                                       + security_minutes + late_aircraft_minutes, 0
                                      ) AS weather_share
    FROM (SELECT CASE grouping(Year, Month, UniqueCarrier)
                     WHEN 0 THEN 'carrier' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total'
                 END AS level,
                 Year, Month, UniqueCarrier, count(*) AS flights,
                 sum(coalesce(CarrierDelay, 0))::BIGINT AS carrier_minutes,
                 sum(coalesce(WeatherDelay, 0))::BIGINT AS weather_minutes,
                 sum(coalesce(NASDelay, 0))::BIGINT AS nas_minutes,
                 sum(coalesce(SecurityDelay, 0))::BIGINT AS security_minutes,
                 sum(coalesce(LateAircraftDelay, 0))::BIGINT AS late_aircraft_minutes
          FROM airtraffic
          GROUP BY ROLLUP (Year, Month, UniqueCarrier))
    WHERE flights > 0
"""

CARRIER_DELAY_PERCENTILES = """
    SELECT UniqueCarrier, measure, count(minutes) AS observations,
           quantile_cont(minutes, 0.5) AS p50, quantile_cont(minutes, 0.9) AS p90,
           quantile_cont(minutes, 0.95) AS p95, quantile_cont(minutes, 0.99) AS p99
    FROM (SELECT UniqueCarrier, 'DepDelay' AS measure, DepDelay::DOUBLE AS minutes FROM airtraffic
          UNION ALL SELECT UniqueCarrier, 'ArrDelay', ArrDelay FROM airtraffic
          UNION ALL SELECT UniqueCarrier, 'CarrierDelay', CarrierDelay FROM airtraffic)
    GROUP BY UniqueCarrier, measure
"""

CARRIER_DELAY_REGRESSION = """
    SELECT UniqueCarrier, Year, count(*) AS points,
           CASE WHEN count(*) > 1 THEN regr_intercept(y, x) END AS intercept,
           CASE WHEN count(*) > 1 THEN regr_slope(y, x) END AS slope,
           CASE WHEN count(DISTINCT y) > 1 THEN corr(y, x) ^ 2 END AS r_squared
    FROM (SELECT UniqueCarrier, Year, DepDelay AS x, coalesce(avg(WeatherDelay), 0) AS y
          FROM airtraffic
          WHERE UniqueCarrier IS NOT NULL AND Year IS NOT NULL AND DepDelay >= 0
          GROUP BY UniqueCarrier, Year, DepDelay)
    GROUP BY UniqueCarrier, Year
"""

SECURITY_CANCELLATION_RANKING = """
    SELECT *, rank() OVER (ORDER BY cancellations DESC) AS rank
    FROM (SELECT UniqueCarrier, FlightNum, Dest,
                 count(*) FILTER (CancellationCode = 'D') AS cancellations, count(*) AS flights
          FROM airtraffic
          GROUP BY UniqueCarrier, FlightNum, Dest)
    WHERE cancellations > 0
"""

CHRONICALLY_LATE_FLIGHTS = """
    WITH chronic AS (
             SELECT UniqueCarrier, FlightNum, Origin, Dest, Year, Month, count(*) AS flights,
                    count(*) FILTER (Cancelled = 1 OR Diverted = 1 OR ArrDelay >= 15)
                        AS bad_flights,
                    avg(ArrDelay) AS mean_arr_delay, 12 * Year::BIGINT + Month AS serial
             FROM airtraffic
             WHERE UniqueCarrier IS NOT NULL AND FlightNum IS NOT NULL AND Origin IS NOT NULL
                   AND Dest IS NOT NULL AND Year IS NOT NULL AND Month BETWEEN 1 AND 12
             GROUP BY UniqueCarrier, FlightNum, Origin, Dest, Year, Month
             HAVING flights >= 10 AND bad_flights > flights / 2),
         marked AS (
             SELECT *, lag(serial) OVER (PARTITION BY UniqueCarrier, FlightNum, Origin, Dest
                                         ORDER BY serial) IS DISTINCT FROM serial - 1 AS opens
             FROM chronic)
    SELECT * EXCLUDE (serial, opens),
           (serial + 1 - max(serial) FILTER (opens) OVER (
               PARTITION BY UniqueCarrier, FlightNum, Origin, Dest ORDER BY serial)
           )::INTEGER AS months_running
    FROM marked
"""
