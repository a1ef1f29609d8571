"""Reference SQL (DuckDB dialect) for the data quality jobs."""

from skytally.functions.sql import DATED_FLIGHTS, FLIGHT_DATE, valid_clock
from skytally.schemas import HHMM_COLUMNS, FLIGHT_COLUMNS, STRING_COLUMNS
from skytally.sources.sql import PARSED_FLIGHTS


def _build_column_profile_sql(column: str) -> str:
    numeric_expr = "NULL" if column in STRING_COLUMNS else column
    return f"""
        SELECT '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count,
               count(*) FILTER ({column}::VARCHAR = '') AS empty_count,
               count(DISTINCT {column}) AS distinct_count,
               min({numeric_expr}::INTEGER) AS smallest, max({numeric_expr}::INTEGER) AS largest
        FROM airtraffic
    """


FLIGHT_COLUMN_PROFILE = " UNION ALL ".join(
    _build_column_profile_sql(name) for name in FLIGHT_COLUMNS
)

_BAD_CLOCK = " OR ".join(f"NOT {valid_clock(name)}" for name in HHMM_COLUMNS)

AUDIT_FLIGHT_RULES = f"""
    SELECT UniqueCarrier, count(*) AS flights,
           count(*) FILTER (dates) AS bad_date, count(*) FILTER (clocks) AS bad_clock,
           count(*) FILTER (elapsed) AS bad_elapsed, count(*) FILTER (causes) AS bad_causes,
           count(*) FILTER (codes) AS bad_code, count(*) FILTER (ends) AS same_airport,
           count(*) FILTER (dates OR clocks OR elapsed OR causes OR codes OR ends) AS any_fault
    FROM (SELECT UniqueCarrier,
                 {FLIGHT_DATE} IS NULL AS dates,
                 {_BAD_CLOCK} AS clocks,
                 ActualElapsedTime <> TaxiOut::BIGINT + AirTime + TaxiIn AS elapsed,
                 ArrDelay <> CarrierDelay::BIGINT + WeatherDelay + NASDelay + SecurityDelay
                             + LateAircraftDelay AS causes,
                 CASE Cancelled
                     WHEN 1 THEN (CancellationCode IN ('A', 'B', 'C', 'D')) IS NOT TRUE
                     WHEN 0 THEN CancellationCode <> '' END AS codes,
                 Origin = Dest AS ends
          FROM airtraffic)
    GROUP BY UniqueCarrier
"""


def _build_unknown_codes_sql(column: str, lookup_sql: str) -> str:
    return f"""
        SELECT '{column}' AS column_name, code, flights,
               CASE WHEN tidied IN ({lookup_sql}) THEN tidied END AS suggestion
        FROM (SELECT {column} AS code, count(*) AS flights,
                     translate(trim({column}, ' '), 'abcdefghijklmnopqrstuvwxyz',
                               'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidied
              FROM airtraffic
              GROUP BY {column})
        WHERE code IS NOT NULL AND (code IN ({lookup_sql})) IS NOT TRUE
    """


UNKNOWN_CODES = f"""
    {_build_unknown_codes_sql("UniqueCarrier", "SELECT carriers.Code FROM carriers")}
    UNION ALL {_build_unknown_codes_sql("Origin", "SELECT iata FROM airports")}
    UNION ALL {_build_unknown_codes_sql("Dest", "SELECT iata FROM airports")}
"""

REPAIR_CODES = f"""
    WITH fixes AS MATERIALIZED ({UNKNOWN_CODES})
    SELECT airtraffic.* REPLACE (coalesce(a.suggestion, UniqueCarrier) AS UniqueCarrier,
                                 coalesce(b.suggestion, Origin) AS Origin,
                                 coalesce(c.suggestion, Dest) AS Dest),
           list_count([a.suggestion, b.suggestion, c.suggestion])::INTEGER AS repairs
    FROM airtraffic
    LEFT JOIN fixes AS a ON a.column_name = 'UniqueCarrier' AND a.code = UniqueCarrier
    LEFT JOIN fixes AS b ON b.column_name = 'Origin' AND b.code = Origin
    LEFT JOIN fixes AS c ON c.column_name = 'Dest' AND c.code = Dest
"""

REPORTING_GAPS = f"""
    WITH reported AS (SELECT DISTINCT UniqueCarrier, date
                      FROM {DATED_FLIGHTS}
                      WHERE UniqueCarrier IS NOT NULL),
         gaps AS (SELECT UniqueCarrier, date + 1 AS gap_start,
                         lead(date) OVER (PARTITION BY UniqueCarrier ORDER BY date) - 1 AS gap_end
                  FROM reported)
    SELECT *, (gap_end - gap_start + 1)::INTEGER AS days,
           (gap_end - gap_start + 1 - (SELECT count(DISTINCT date)
                                       FROM reported
                                       WHERE date BETWEEN gap_start AND gap_end)
           )::INTEGER AS silent_days
    FROM gaps
    WHERE gap_end >= gap_start
"""

ROUTE_DISTANCE_CHECK = """
    WITH located AS (SELECT iata, radians(min(lat)) AS lat, radians(min(lon)) AS lon
                     FROM airports
                     WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
                     GROUP BY iata
                     HAVING count(DISTINCT (lat, lon)) = 1),
         measured AS (SELECT Origin, Dest, Distance,
                             2 * 3958.8 * asin(sqrt(least(1,
                                 sin((b.lat - a.lat) / 2) ^ 2
                                 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2
                             ))) AS great_circle
                      FROM airtraffic
                      JOIN located AS a ON a.iata = Origin
                      JOIN located AS b ON b.iata = Dest
                      WHERE Origin <> Dest)
    SELECT Origin, Dest, great_circle, count(*) AS flights,
           median(Distance::DOUBLE) AS median_distance,
           count(*) FILTER (abs(Distance - great_circle) > 0.05 * great_circle) AS off_rows
    FROM measured
    GROUP BY Origin, Dest, great_circle
"""

AIR_TIME_OUTLIERS = """
    SELECT Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, Dest, AirTime, route_median,
           greatest(median(abs(AirTime - route_median)) OVER route, 1) AS route_spread
    FROM (SELECT *, median(AirTime::DOUBLE) OVER (PARTITION BY Origin, Dest) AS route_median
          FROM airtraffic
          WHERE Origin IS NOT NULL AND Dest IS NOT NULL AND AirTime IS NOT NULL)
    WINDOW route AS (PARTITION BY Origin, Dest)
    QUALIFY count(*) OVER route >= 10 AND abs(AirTime - route_median) > 6 * route_spread
"""

_UNPIVOT_MEASURES = """
    UNPIVOT INCLUDE NULLS (
        value FOR measure IN (DepDelay, ArrDelay, TaxiIn, TaxiOut, AirTime, Distance))
"""

DELIVERY_DRIFT = f"""
    WITH delivered AS MATERIALIZED (
             SELECT UniqueCarrier, Year, Month, measure, value, true AS fresh
             FROM ({PARSED_FLIGHTS}) {_UNPIVOT_MEASURES}
             WHERE UniqueCarrier IS NOT NULL AND Year IS NOT NULL AND Month BETWEEN 1 AND 12),
         baseline AS (
             SELECT UniqueCarrier, months.Year, Month, measure, value, false
             FROM (SELECT DISTINCT UniqueCarrier, Year, Month FROM delivered) AS months
             JOIN (FROM airtraffic {_UNPIVOT_MEASURES}) AS earlier USING (UniqueCarrier, Month)
             WHERE earlier.Year < months.Year)
    SELECT UniqueCarrier, Year, Month, measure,
           count(value) FILTER (fresh) AS observations,
           count(*) FILTER (fresh AND value IS NULL) AS missing,
           count(value) FILTER (NOT fresh) AS baseline_observations,
           count(*) FILTER (NOT fresh AND value IS NULL) AS baseline_missing,
           max(abs(share - baseline_share)) AS drift
    FROM (SELECT *,
                 count(value) FILTER (fresh) OVER up_to
                     / nullif(count(value) FILTER (fresh) OVER whole, 0) AS share,
                 count(value) FILTER (NOT fresh) OVER up_to
                     / nullif(count(value) FILTER (NOT fresh) OVER whole, 0) AS baseline_share
          FROM (FROM delivered UNION ALL FROM baseline)
          WINDOW whole AS (PARTITION BY UniqueCarrier, Year, Month, measure),
                 up_to AS (PARTITION BY UniqueCarrier, Year, Month, measure ORDER BY value))
    GROUP BY ALL
"""
