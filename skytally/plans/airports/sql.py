"""Reference SQL queries for the airport jobs (DuckDB dialect)."""

from skytally.functions.sql import DATED_FLIGHTS, TIMED_FLIGHTS
from skytally.plans.questions.sql import FLIGHTS_WITH_MOVING_AVERAGE

AIRPORT_DAILY_OPERATIONS = f"""
    SELECT airport, date,
           count(*) FILTER (leaves) AS departures, count(*) FILTER (NOT leaves) AS arrivals,
           count(*) FILTER (leaves AND Cancelled = 1) AS cancelled_departures,
           count(*) FILTER (NOT leaves AND Diverted = 1) AS diverted_arrivals,
           avg(DepDelay) FILTER (leaves) AS mean_dep_delay,
           avg(ArrDelay) FILTER (NOT leaves) AS mean_arr_delay,
           count(DISTINCT Dest) FILTER (leaves) AS destinations
    FROM (SELECT Origin AS airport, true AS leaves, * FROM {DATED_FLIGHTS}
          UNION ALL
          SELECT Dest, false, * FROM {DATED_FLIGHTS})
    WHERE airport IS NOT NULL
    GROUP BY airport, date
"""

DEPARTURE_HOUR_PROFILE = f"""
    SELECT Origin, isodow(date)::INTEGER AS weekday, least(CRSDepTime // 100, 23) AS hour,
           count(*) AS flights, avg(DepDelay) AS mean_dep_delay,
           avg(TaxiIn) AS mean_taxi_in, avg(TaxiOut) AS mean_taxi_out,
           count(*) FILTER (DepDelay >= 15) / nullif(count(DepDelay), 0) AS late_rate
    FROM {TIMED_FLIGHTS}
    WHERE Origin IS NOT NULL AND departure IS NOT NULL
    GROUP BY ALL
"""

AIRPORT_MOVING_AVERAGE = f"""
    SELECT DISTINCT Origin, date, count(DepDelay) OVER here AS observations,
           avg(DepDelay) OVER here AS moving_average, everywhere.moving_average AS network_average
    FROM {FLIGHTS_WITH_MOVING_AVERAGE} AS everywhere
    WHERE Origin IS NOT NULL
    WINDOW here AS (PARTITION BY Origin ORDER BY date
                    RANGE BETWEEN INTERVAL 5 DAY PRECEDING AND INTERVAL 5 DAY FOLLOWING)
"""

DEPARTURE_CONGESTION = f"""
    SELECT Origin, neighbours, count(*) AS flights, count(*) FILTER (Cancelled = 1) AS cancelled,
           avg(DepDelay) AS mean_dep_delay
    FROM (SELECT Origin, Cancelled, DepDelay,
                 count(*) OVER (
                     PARTITION BY Origin ORDER BY departure
                     RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 30 MINUTE FOLLOWING
                 ) - 1 AS neighbours
          FROM {TIMED_FLIGHTS}
          WHERE Origin IS NOT NULL AND departure IS NOT NULL)
    GROUP BY Origin, neighbours
"""

CANCELLATION_CAUSES = """
    SELECT Origin, Year, Month, count(*) AS flights, count(reason) AS cancelled,
           count(*) FILTER (reason = 'A') AS by_carrier,
           count(*) FILTER (reason = 'B') AS by_weather,
           count(*) FILTER (reason = 'C') AS by_system,
           count(*) FILTER (reason = 'D') AS by_security,
           count(*) FILTER (reason NOT IN ('A', 'B', 'C', 'D')) AS by_other,
           count(reason) / count(*) AS rate
    FROM (SELECT Origin, Year, Month,
                 CASE WHEN Cancelled = 1 THEN coalesce(CancellationCode, '') END AS reason
          FROM airtraffic)
    GROUP BY Origin, Year, Month
"""

WORST_WEATHER_DELAYS = """
    SELECT *, rank() OVER (PARTITION BY Origin, Year, quarter
                           ORDER BY WeatherDelay DESC)::INTEGER AS rank
    FROM (SELECT DISTINCT Origin, Year, (Month - 1) // 3 + 1 AS quarter, Month, DayofMonth,
                 UniqueCarrier, FlightNum, WeatherDelay
          FROM airtraffic
          WHERE Origin IS NOT NULL AND Year IS NOT NULL AND Month BETWEEN 1 AND 12
                AND WeatherDelay > 0)
    QUALIFY rank <= 3
"""

AIRPORT_DISRUPTION_SPELLS = f"""
    WITH disrupted AS (
             SELECT Origin, date, count(*) AS departures,
                    count(*) FILTER (Cancelled = 1 OR DepDelay >= 15) AS bad
             FROM {DATED_FLIGHTS}
             WHERE Origin IS NOT NULL
             GROUP BY Origin, date
             HAVING departures >= 3 AND bad >= departures / 2),
         openings AS (
             SELECT Origin, date AS first_date
             FROM disrupted
             QUALIFY lag(date) OVER (PARTITION BY Origin ORDER BY date) IS DISTINCT FROM date - 1)
    SELECT disrupted.Origin, first_date, max(date) AS last_date, count(*)::INTEGER AS days,
           sum(departures)::BIGINT AS flights, sum(bad)::BIGINT AS troubled,
           first(date ORDER BY bad DESC, date) AS worst_date
    FROM disrupted ASOF JOIN openings ON disrupted.Origin = openings.Origin AND date >= first_date
    GROUP BY disrupted.Origin, first_date
"""
