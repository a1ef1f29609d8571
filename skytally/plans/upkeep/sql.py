"""Reference SQL queries (DuckDB dialect) for the table maintenance jobs."""

from skytally.functions.sql import COMPLETE_KEY, FLIGHT_KEY, TIMED_FLIGHTS
from skytally.plans.questions.sql import (
    ANSWER_TOTALS,
    FLIGHTS_WITH_MOVING_AVERAGE,
    SQL_OVER_VIEWS,
)
from skytally.schemas import FLIGHT_COLUMNS
from skytally.sources.sql import PARSED_AIRPORTS, PARSED_CARRIERS, PARSED_FLIGHTS

_COLUMNS = ", ".join(FLIGHT_COLUMNS)
_NULL_COUNT = " + ".join(f"({name} IS NULL)::INTEGER" for name in FLIGHT_COLUMNS)

LATEST_REVISIONS = f"""
    (SELECT *
     FROM flight_revisions
     WHERE {COMPLETE_KEY}
     QUALIFY row_number() OVER (
         PARTITION BY {FLIGHT_KEY} ORDER BY received_at DESC, revision_id DESC) = 1)
"""

CARRIER_NAMES = (
    "(SELECT Code, min(Description) AS carrier_name FROM carriers GROUP BY Code)"
)

AIRPORT_NAMES = """
    (SELECT iata, airport, city
     FROM airports
     QUALIFY row_number() OVER (PARTITION BY iata ORDER BY airport NULLS LAST, city NULLS LAST) = 1)
"""

MERGE_FLIGHT_REVISIONS = f"""
    SELECT {_COLUMNS}, NULL::BIGINT AS revision_id
    FROM airtraffic ANTI JOIN flight_revisions USING ({FLIGHT_KEY})
    UNION ALL
    SELECT {_COLUMNS}, revision_id FROM {LATEST_REVISIONS} WHERE change_type <> 'delete'
"""

_ALL_COLUMNS_MATCH = " AND ".join(
    f"a.{name} IS NOT DISTINCT FROM r.{name}" for name in FLIGHT_COLUMNS
)

PREVIEW_REVISIONS = f"""
    SELECT UniqueCarrier,
           CASE WHEN change_type = 'delete' THEN if(reports > 0, 'withdrawn', 'not_found')
                WHEN reports = 0 THEN 'added'
                WHEN reports = 1 AND same THEN 'confirmed'
                ELSE 'changed' END AS effect,
           count(*) AS flights, sum(reports)::BIGINT AS stored_rows
    FROM (SELECT r.UniqueCarrier, change_type, count(a.Year) AS reports,
                 bool_and({_ALL_COLUMNS_MATCH}) AS same
          FROM {LATEST_REVISIONS} AS r LEFT JOIN airtraffic AS a USING ({FLIGHT_KEY})
          GROUP BY revision_id, r.UniqueCarrier, change_type)
    GROUP BY UniqueCarrier, effect
"""

_DAILY_MOVING_AVERAGE = f"""
    SELECT date, count(*) AS flights, max(moving_average) AS average
    FROM {FLIGHTS_WITH_MOVING_AVERAGE}
    GROUP BY date
"""

REFRESH_MOVING_AVERAGE = f"""
    WITH merged AS ({MERGE_FLIGHT_REVISIONS}),
         earlier AS ({_DAILY_MOVING_AVERAGE}),
         later AS (WITH airtraffic AS (SELECT * FROM merged) {_DAILY_MOVING_AVERAGE})
    SELECT date::VARCHAR AS date,
           coalesce(earlier.flights, 0) AS old_flights, coalesce(later.flights, 0) AS new_flights,
           earlier.average AS old_average, later.average AS new_average
    FROM earlier FULL JOIN later USING (date)
"""

DEDUPE_FLIGHTS = f"""
    SELECT {_COLUMNS}, sum(copies) OVER flight::BIGINT AS reports, count(*) OVER flight AS versions
    FROM (SELECT *, count(*) AS copies FROM airtraffic WHERE {COMPLETE_KEY} GROUP BY ALL)
    WINDOW flight AS (PARTITION BY {FLIGHT_KEY})
    QUALIFY row_number() OVER (PARTITION BY {FLIGHT_KEY} ORDER BY {_NULL_COUNT}, {_COLUMNS}) = 1
"""

REFRESH_LOOKUPS = f"""
    WITH kept (lookup, code, name) AS (
             SELECT 'carriers', Code, min(Description) FROM carriers GROUP BY Code
             UNION ALL
             SELECT 'airports', iata, min(airport) FROM airports GROUP BY iata),
         edition (lookup, code, name) AS (
             SELECT 'carriers', Code, min(Description) FROM ({PARSED_CARRIERS}) GROUP BY Code
             UNION ALL
             SELECT 'airports', iata, min(airport) FROM ({PARSED_AIRPORTS}) GROUP BY iata),
         uses (lookup, code, flights) AS (
             SELECT 'carriers', UniqueCarrier, count(*) FROM airtraffic GROUP BY UniqueCarrier
             UNION ALL
             SELECT 'airports', Origin, count(*) FROM airtraffic GROUP BY Origin)
    SELECT lookup, code,
           CASE WHEN kept.code IS NULL THEN 'added'
                WHEN edition.code IS NULL THEN 'retired'
                WHEN kept.name IS DISTINCT FROM edition.name THEN 'renamed'
                ELSE 'unchanged' END AS change,
           kept.name AS previous_name,
           CASE WHEN edition.code IS NULL THEN kept.name ELSE edition.name END AS name,
           coalesce(flights, 0) AS flights
    FROM kept FULL JOIN edition USING (lookup, code) LEFT JOIN uses USING (lookup, code)
    WHERE code IS NOT NULL
"""

FLIGHTS_WITH_NAMES = f"""
    SELECT airtraffic.*, carrier_name,
           leaves.airport AS origin_airport, leaves.city AS origin_city,
           lands.airport AS dest_airport, lands.city AS dest_city
    FROM airtraffic
    LEFT JOIN {CARRIER_NAMES} ON Code = UniqueCarrier
    LEFT JOIN {AIRPORT_NAMES} AS leaves ON leaves.iata = Origin
    LEFT JOIN {AIRPORT_NAMES} AS lands ON lands.iata = Dest
"""

FLIGHT_TIMESTAMPS = f"""
    SELECT UniqueCarrier, FlightNum, Origin, date::VARCHAR AS date,
           (date - DATE '1970-01-01')::INTEGER AS day_number,
           departure AS scheduled_departure, arrival AS scheduled_arrival,
           departure + to_minutes(DepDelay) AS actual_departure,
           arrival + to_minutes(ArrDelay) AS actual_arrival
    FROM {TIMED_FLIGHTS}
"""

UPDATED_FLIGHTS = f"""
    WITH extended AS MATERIALIZED (
        SELECT {_COLUMNS} FROM airtraffic
        UNION ALL
        SELECT DISTINCT *
        FROM ({PARSED_FLIGHTS}) ANTI JOIN airtraffic USING ({FLIGHT_KEY})
        WHERE {COMPLETE_KEY})
    SELECT {_COLUMNS} FROM (WITH airtraffic AS (FROM extended) {MERGE_FLIGHT_REVISIONS})
"""

UPDATE_AND_REPORT = f"""
    WITH updated AS MATERIALIZED ({UPDATED_FLIGHTS})
    SELECT *, (SELECT count(*) FROM updated) AS table_rows
    FROM (WITH airtraffic AS (FROM updated)
          {ANSWER_TOTALS}
          UNION ALL SELECT 'sql_over_views', count(*), sum(flights) FROM ({SQL_OVER_VIEWS}))
"""

FLIGHT_HISTORY = f"""
    WITH changes AS (
        SELECT *, row_number() OVER flight AS place, lead(received_at) OVER flight AS next_at,
               lead(change_type) OVER flight AS next_type
        FROM (SELECT DISTINCT * FROM flight_revisions WHERE {COMPLETE_KEY})
        WINDOW flight AS (PARTITION BY {FLIGHT_KEY} ORDER BY received_at, revision_id))
    SELECT airtraffic.*, NULL::BIGINT AS revision_id, NULL::TIMESTAMPTZ AS valid_from,
           received_at AS valid_to, coalesce(change_type = 'delete', false) AS withdrawn
    FROM airtraffic LEFT JOIN (FROM changes WHERE place = 1) USING ({FLIGHT_KEY})
    UNION ALL
    SELECT {_COLUMNS}, revision_id, received_at, next_at, coalesce(next_type = 'delete', false)
    FROM changes
    WHERE change_type <> 'delete'
"""
