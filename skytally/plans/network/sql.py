"""Reference SQL queries for the network jobs (DuckDB dialect)."""

from skytally.functions.sql import TIMED_FLIGHTS

# After 250 iterations the convergence error, 0.85 ** 250, is below double precision.
AIRPORT_PAGERANK = """
    WITH RECURSIVE
         links AS MATERIALIZED (SELECT Origin, Dest, count(*) AS flights
                                FROM airtraffic
                                WHERE Cancelled = 0 AND Origin <> Dest
                                GROUP BY Origin, Dest),
         nodes AS MATERIALIZED (
             SELECT airport, sum(flights)::BIGINT AS departures, count(*) OVER () AS n
             FROM (SELECT Origin AS airport, flights FROM links UNION ALL SELECT Dest, 0 FROM links)
             GROUP BY airport),
         walk AS (
             SELECT *, 1 / n AS score, 0 AS step FROM nodes
             UNION ALL
             SELECT airport, departures, n,
                    0.15::DOUBLE / n + 0.85::DOUBLE * (coalesce(inflow, 0)
                        + coalesce(sum(score) FILTER (departures = 0) OVER (), 0) / n),
                    step + 1
             FROM walk
             LEFT JOIN (SELECT Dest, sum(score * flights / departures) AS inflow
                        FROM links JOIN walk ON airport = Origin
                        GROUP BY Dest) ON Dest = airport
             WHERE step < 250)
    SELECT airport, departures, score FROM walk WHERE step = 250
"""

CARRIER_NETWORK_COMPONENTS = """
    WITH RECURSIVE
         links AS MATERIALIZED (
             SELECT DISTINCT UniqueCarrier, Year, Month,
                    unnest([Origin, Dest]) AS here, unnest([Dest, Origin]) AS there
             FROM airtraffic
             WHERE Cancelled = 0 AND UniqueCarrier IS NOT NULL AND Year IS NOT NULL
                   AND Month BETWEEN 1 AND 12 AND Origin <> Dest),
         reach AS (
             SELECT UniqueCarrier, Year, Month, here AS airport, here FROM links
             UNION
             SELECT UniqueCarrier, Year, Month, airport, there
             FROM reach JOIN links USING (UniqueCarrier, Year, Month, here))
    SELECT UniqueCarrier, Year, Month, airport, min(here) AS component,
           count(DISTINCT here) AS component_size
    FROM reach
    GROUP BY UniqueCarrier, Year, Month, airport
"""

FEWEST_LEGS = """
    WITH RECURSIVE
         links AS MATERIALIZED (
             SELECT Origin, Dest, first(Distance ORDER BY reports DESC, Distance)::BIGINT AS miles
             FROM (SELECT Origin, Dest, Distance, count(*) AS reports
                   FROM airtraffic
                   WHERE Cancelled = 0 AND Origin <> Dest AND Distance > 0
                   GROUP BY Origin, Dest, Distance)
             GROUP BY Origin, Dest),
         ways (Origin, Dest, legs, miles) USING KEY (Origin, Dest) AS (
             SELECT Origin, Dest, 1, miles FROM links
             UNION ALL
             SELECT ways.Origin, links.Dest, min(ways.legs) + 1, min(ways.miles + links.miles)
             FROM ways
             JOIN links ON links.Origin = ways.Dest AND links.Dest <> ways.Origin
             ANTI JOIN recurring.ways AS seen
                  ON seen.Origin = ways.Origin AND seen.Dest = links.Dest
             GROUP BY ways.Origin, links.Dest)
    SELECT * FROM ways
"""

EARLIEST_ARRIVAL = f"""
    WITH RECURSIVE
         timetable AS MATERIALIZED (
             SELECT DISTINCT date, Origin, Dest, departure, arrival
             FROM {TIMED_FLIGHTS}
             WHERE Cancelled = 0 AND Origin <> Dest AND arrival IS NOT NULL),
         stops (date, airport, arrival, legs) USING KEY (date, airport, arrival) AS (
             SELECT DISTINCT date, Dest, arrival, 1 FROM timetable WHERE Origin = 'LAS'
             UNION ALL
             SELECT DISTINCT onward.date, onward.Dest, onward.arrival, stops.legs + 1
             FROM stops
             JOIN timetable AS onward ON onward.date = stops.date AND onward.Origin = stops.airport
                  AND onward.departure >= stops.arrival + INTERVAL 30 MINUTE
             ANTI JOIN recurring.stops AS seen ON seen.date = onward.date
                  AND seen.airport = onward.Dest AND seen.arrival = onward.arrival)
    SELECT date, airport, min(arrival) AS arrival, arg_min(legs, arrival) AS legs
    FROM stops
    WHERE airport <> 'LAS'
    GROUP BY date, airport
"""
