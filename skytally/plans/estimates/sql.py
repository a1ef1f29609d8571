"""Reference SQL (DuckDB dialect) for the estimation jobs that return exact results."""

APPROX_BUSIEST_ROUTES = """
    SELECT Origin, Dest, count(*) AS flights, sum(count(*)) OVER ()::BIGINT AS total
    FROM airtraffic
    WHERE Origin IS NOT NULL AND Dest IS NOT NULL
    GROUP BY Origin, Dest
    QUALIFY flights >= 0.002 * total
"""
