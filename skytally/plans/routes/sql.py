"""Reference SQL queries (DuckDB dialect) for the route jobs."""

from skytally.functions.sql import TIMED_FLIGHTS

ROUTE_MARKET_SHARES = """
    SELECT *, rank() OVER (PARTITION BY Origin, Dest ORDER BY flights DESC)::INTEGER AS rank,
           sum(share * share) OVER (PARTITION BY Origin, Dest) AS concentration
    FROM (SELECT Origin, Dest, UniqueCarrier, count(*) AS flights,
                 count(*) / sum(count(*)) OVER (PARTITION BY Origin, Dest) AS share
          FROM airtraffic
          WHERE Origin IS NOT NULL AND Dest IS NOT NULL AND UniqueCarrier IS NOT NULL
          GROUP BY Origin, Dest, UniqueCarrier)
"""

ROUTE_YEAR_OVER_YEAR = """
    WITH usable AS (SELECT Origin, Dest, Year::BIGINT AS flown, ArrDelay
                    FROM airtraffic
                    WHERE Origin IS NOT NULL AND Dest IS NOT NULL AND Year IS NOT NULL),
         years AS (SELECT flown AS compared FROM usable INTERSECT SELECT flown + 1 FROM usable)
    SELECT compared::INTEGER AS Year, Origin, Dest,
           count(*) FILTER (flown = compared) AS flights,
           count(*) FILTER (flown < compared) AS previous_flights,
           avg(ArrDelay) FILTER (flown = compared) AS mean_delay,
           avg(ArrDelay) FILTER (flown < compared) AS previous_mean_delay,
           CASE WHEN previous_flights = 0 THEN 'opened' WHEN flights = 0 THEN 'closed' ELSE 'kept'
           END AS status
    FROM years JOIN usable ON flown BETWEEN compared - 1 AND compared
    GROUP BY compared, Origin, Dest
"""

ROUTE_SCHEDULE_PADDING = """
    SELECT UniqueCarrier, Origin, Dest, count(*) AS flights,
           median(CRSElapsedTime::DOUBLE) AS scheduled_median,
           median(ActualElapsedTime::DOUBLE) AS actual_median,
           scheduled_median - actual_median AS padding,
           count(*) FILTER (ActualElapsedTime > CRSElapsedTime) / count(*) AS overrun_rate,
           list_sort(list(ActualElapsedTime))[(4 * count(*) + 4) // 5] AS safe_minutes
    FROM airtraffic
    WHERE UniqueCarrier IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL
          AND CRSElapsedTime > 0 AND ActualElapsedTime > 0
    GROUP BY UniqueCarrier, Origin, Dest
"""

REBOOKING_WAIT = f"""
    WITH usable AS (SELECT * FROM {TIMED_FLIGHTS}
                    WHERE Origin IS NOT NULL AND Dest IS NOT NULL AND departure IS NOT NULL),
         lost AS (SELECT * FROM usable WHERE Cancelled = 1),
         ran AS (SELECT Origin, Dest, departure AS next_departure,
                        min(UniqueCarrier) AS next_carrier
                 FROM usable
                 WHERE Cancelled = 0
                 GROUP BY Origin, Dest, departure)
    SELECT UniqueCarrier, FlightNum, lost.Origin, lost.Dest, departure, next_departure,
           date_diff('minute', departure, next_departure) AS wait_minutes, next_carrier
    FROM lost ASOF LEFT JOIN ran
         ON lost.Origin = ran.Origin AND lost.Dest = ran.Dest AND departure < next_departure
"""

CONNECTION_RELIABILITY = f"""
    WITH legs AS (SELECT * FROM {TIMED_FLIGHTS} WHERE Origin <> Dest AND arrival IS NOT NULL),
         inbound AS (SELECT *, unnest([arrival::DATE, arrival::DATE + 1]) AS onward_day FROM legs),
         changes AS (
             SELECT inbound.Dest AS airport, inbound.UniqueCarrier,
                    date_diff('minute', inbound.arrival, onward.departure) AS layover,
                    inbound.Cancelled = 0 AND onward.Cancelled = 0
                        AND layover + onward.DepDelay - inbound.ArrDelay >= 30 AS caught
             FROM inbound JOIN legs AS onward
                  ON onward.UniqueCarrier = inbound.UniqueCarrier AND onward.Origin = inbound.Dest
                     AND onward.departure::DATE = onward_day)
    SELECT airport, UniqueCarrier, count(*) AS connections, count(*) FILTER (caught) AS held,
           held / connections AS held_rate
    FROM changes
    WHERE layover BETWEEN 30 AND 120
    GROUP BY airport, UniqueCarrier
"""
