"""Reference SQL (DuckDB dialect) for each streaming job's output once all input is processed."""

from skytally.functions.sql import FLIGHT_DATE, FLIGHT_KEY, TIMED_FLIGHTS
from skytally.plans.questions.sql import FLIGHTS_WITH_MOVING_AVERAGE
from skytally.plans.upkeep.sql import AIRPORT_NAMES, LATEST_REVISIONS
from skytally.sources.sql import FLIGHTS_BY_FILE

STREAM_FLIGHT_FILES = f"""
    SELECT file_name, Year, Month, count(*) AS flights,
           count(*) FILTER (Cancelled = 1) AS cancelled, sum(DepDelay)::BIGINT AS delay_minutes
    FROM ({FLIGHTS_BY_FILE})
    GROUP BY file_name, Year, Month
"""

STREAM_SECURITY_ALERTS = f"""
    SELECT DISTINCT {FLIGHT_KEY}, Dest FROM airtraffic WHERE CancellationCode = 'D'
"""

STREAM_CANCELLATION_RATE = f"""
    SELECT Origin, airport, city, count(*) AS flights, count(*) FILTER (Cancelled = 1) AS cancelled,
           count(*) FILTER (Cancelled = 1) / count(*) AS percentage
    FROM airtraffic LEFT JOIN {AIRPORT_NAMES} ON iata = Origin
    WHERE Origin IS NOT NULL
    GROUP BY Origin, airport, city
"""

STREAM_MOVING_AVERAGE = f"""
    SELECT date::VARCHAR AS date, count(*) AS flights, observations, moving_average
    FROM {FLIGHTS_WITH_MOVING_AVERAGE}
    GROUP BY ALL
"""

STREAM_FLIGHT_STATE = f"""
    SELECT {FLIGHT_KEY}, revision_id, change_type = 'delete' AS withdrawn,
           DepDelay, ArrDelay, Cancelled, revisions
    FROM {LATEST_REVISIONS}
    JOIN (SELECT {FLIGHT_KEY}, count(DISTINCT revision_id) AS revisions
          FROM flight_revisions
          GROUP BY {FLIGHT_KEY}) USING ({FLIGHT_KEY})
"""

STREAM_LATE_REVISIONS = f"""
    SELECT received_date, UniqueCarrier, count(*) AS revisions,
           count(*) FILTER (change_type = 'delete') AS deletes, count(*) FILTER (age > 30) AS late,
           count(*) FILTER (age IS NULL) AS undated, max(age)::INTEGER AS max_age
    FROM (SELECT DISTINCT revision_id, UniqueCarrier, change_type,
                 make_timestamp(epoch_us(received_at))::DATE AS received_date,
                 received_date - {FLIGHT_DATE} AS age
          FROM flight_revisions)
    GROUP BY received_date, UniqueCarrier
"""

STREAM_AIRCRAFT_DUTY_PERIODS = f"""
    SELECT TailNum, min(departure) AS first_departure, max(departure) AS last_departure,
           count(*) AS legs, sum(coalesce(Distance, 0))::BIGINT AS miles
    FROM (SELECT *, count(*) FILTER (pause > 360) OVER (PARTITION BY TailNum ORDER BY departure)
                        AS duty
          FROM (SELECT TailNum, departure, Distance,
                       date_diff('minute',
                                 lag(departure) OVER (PARTITION BY TailNum ORDER BY departure),
                                 departure) AS pause
                FROM {TIMED_FLIGHTS}
                WHERE Cancelled = 0 AND TailNum <> '' AND departure IS NOT NULL))
    GROUP BY TailNum, duty
"""
