"""Reference SQL queries for the aircraft jobs (DuckDB dialect)."""

from skytally.functions.sql import DATED_FLIGHTS, TIMED_FLIGHTS
from skytally.schemas import FLIGHT_COLUMNS

AIRCRAFT_UTILIZATION = f"""
    SELECT *, sum(air_minutes) OVER (PARTITION BY TailNum ORDER BY Year, Month)::BIGINT
                  AS air_minutes_to_date
    FROM (SELECT TailNum, Year, Month, count(*) AS legs, count(DISTINCT date) AS days_flown,
                 sum(greatest(AirTime, 0))::BIGINT AS air_minutes,
                 sum(greatest(Distance, 0))::BIGINT AS miles,
                 list_unique(list(Origin) || list(Dest))::BIGINT AS airports_seen
          FROM {DATED_FLIGHTS}
          WHERE Cancelled = 0 AND TailNum <> ''
          GROUP BY TailNum, Year, Month)
"""

_NUMBERED_LEGS = f"""
    SELECT *, row_number() OVER (
                  PARTITION BY TailNum
                  ORDER BY departure, arrival, Origin, Dest, DepDelay, ArrDelay) AS leg
    FROM (SELECT DISTINCT TailNum, departure, arrival, Origin, Dest, DepDelay, ArrDelay
          FROM {TIMED_FLIGHTS}
          WHERE Cancelled = 0 AND Origin IS NOT NULL AND Dest IS NOT NULL AND TailNum <> ''
                AND arrival IS NOT NULL)
"""

ROTATION_BREAKS = f"""
    WITH numbered AS ({_NUMBERED_LEGS})
    SELECT b.TailNum, count(*) AS legs, count(*) FILTER (a.Dest <> b.Origin) AS jumps,
           count(*) FILTER (a.Dest = b.Origin AND b.departure < a.arrival) AS "overlaps",
           avg((a.Dest <> b.Origin OR b.departure < a.arrival)::INTEGER) AS break_rate
    FROM numbered AS b LEFT JOIN numbered AS a ON a.TailNum = b.TailNum AND a.leg = b.leg - 1
    GROUP BY b.TailNum
"""

AIRCRAFT_TURNAROUNDS = f"""
    WITH legs AS ({_NUMBERED_LEGS})
    SELECT a.TailNum, a.Dest AS airport, a.arrival, b.departure,
           date_diff('minute', a.arrival, b.departure) AS planned_minutes,
           a.ArrDelay AS inbound_delay, b.DepDelay AS outbound_delay,
           planned_minutes + b.DepDelay - a.ArrDelay AS ground_minutes
    FROM legs AS a
    JOIN legs AS b ON b.TailNum = a.TailNum AND b.leg = a.leg + 1 AND b.Origin = a.Dest
"""

DELAY_CHAINS = f"""
    WITH legs AS (SELECT TailNum, date, CRSDepTime, Origin, Dest, max(DepDelay) AS delay
                  FROM {TIMED_FLIGHTS}
                  WHERE Cancelled = 0 AND TailNum <> '' AND departure IS NOT NULL
                        AND Origin IS NOT NULL AND Dest IS NOT NULL AND DepDelay IS NOT NULL
                  GROUP BY ALL),
         marked AS (SELECT *, row_number() OVER today AS leg,
                           delay >= 15 AND lag(delay) OVER today >= 15
                               AND lag(Dest) OVER today = Origin AS follows
                    FROM legs
                    WINDOW today AS (PARTITION BY TailNum, date ORDER BY CRSDepTime, Origin, Dest)),
         chained AS (SELECT *, count(*) FILTER (follows IS NOT TRUE) OVER (
                                   PARTITION BY TailNum, date ORDER BY leg) AS chain
                     FROM marked)
    SELECT TailNum, date, first(CRSDepTime ORDER BY leg) AS first_time,
           first(Origin ORDER BY leg) AS first_origin, last(Dest ORDER BY leg) AS last_dest,
           count(*) AS legs, first(delay ORDER BY leg) AS first_delay,
           sum(delay)::BIGINT AS total_delay
    FROM chained
    GROUP BY TailNum, date, chain
    HAVING count(*) >= 2
"""

DELAY_ROOT_CAUSES = f"""
    WITH RECURSIVE
         legs AS MATERIALIZED (
             SELECT TailNum, date, UniqueCarrier,
                    row_number() OVER (PARTITION BY TailNum, date
                                       ORDER BY CRSDepTime, {", ".join(FLIGHT_COLUMNS)}) AS leg,
                    [greatest(CarrierDelay, 0), greatest(WeatherDelay, 0), greatest(NASDelay, 0),
                     greatest(SecurityDelay, 0), 0] AS direct,
                    greatest(LateAircraftDelay, 0)::DOUBLE AS late
             FROM (SELECT DISTINCT * FROM {DATED_FLIGHTS}
                   WHERE Cancelled = 0 AND TailNum <> '' AND CRSDepTime IS NOT NULL)),
         traced AS (
             SELECT *, [0, 0, 0, 0, late] AS inherited FROM legs WHERE leg = 1
             UNION ALL
             SELECT * EXCLUDE (held),
                    CASE WHEN list_sum(held) = 0 THEN [0, 0, 0, 0, late]
                         ELSE [late * part / list_sum(held) FOR part IN held] END
             FROM (SELECT legs.*,
                          [traced.direct[i] + traced.inherited[i] FOR i IN range(1, 6)] AS held
                   FROM traced JOIN legs ON legs.TailNum = traced.TailNum
                        AND legs.date = traced.date AND legs.leg = traced.leg + 1))
    SELECT UniqueCarrier, cause, sum(own)::BIGINT AS direct_minutes, sum(added) AS inherited_minutes
    FROM (SELECT UniqueCarrier, unnest(direct) AS own, unnest(inherited) AS added,
                 unnest(['carrier', 'weather', 'nas', 'security', 'unexplained']) AS cause
          FROM traced)
    GROUP BY UniqueCarrier, cause
"""
