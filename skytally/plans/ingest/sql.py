"""Reference SQL (DuckDB dialect) for the ingest jobs."""

from skytally.functions.sql import COMPLETE_KEY, FLIGHT_DATE, FLIGHT_KEY
from skytally.schemas import FLIGHT_COLUMNS, INTEGER_COLUMNS
from skytally.sources.sql import (
    PARSED_AIRPORTS,
    PARSED_CARRIERS,
    PARSED_FLIGHTS,
    FLIGHT_HEADER,
    PARSED_FLIGHT_COLUMNS,
    RAW_FIELDS,
    unquote_field,
)

LOAD_FLIGHTS_CSV = PARSED_FLIGHTS

LOAD_CARRIERS_CSV = PARSED_CARRIERS

LOAD_AIRPORTS_CSV = PARSED_AIRPORTS

LOAD_FLIGHTS_BY_HEADER = f"""
    WITH headers AS (
        SELECT file_name, line AS header,
               [list_position(names, name) FOR name IN string_split(lower('{FLIGHT_HEADER}'), ',')]
                   AS places
        FROM (SELECT *, [lower(trim(name, '"')) FOR name IN {RAW_FIELDS}] AS names
              FROM airtraffic_csv
              WHERE line_no = 1))
    SELECT file_name, {PARSED_FLIGHT_COLUMNS}
    FROM (SELECT file_name, [written[place] FOR place IN places] AS fields
          FROM (SELECT *, {RAW_FIELDS} AS written FROM airtraffic_csv)
          JOIN headers USING (file_name)
          WHERE list_max(places) > 0 AND line_no <> 1 AND trim(line, ' ') <> ''
                AND line NOT IN (header, '{FLIGHT_HEADER}'))
"""

LOAD_FLIGHTS_PARQUET = f"SELECT {FLIGHT_HEADER} FROM airtraffic"

FLIGHTS_CSV_TO_PARQUET = f"""
    SELECT Year, Month, count(*) AS flights,
           count(*) FILTER (Cancelled = 1) AS cancelled,
           sum(Distance)::BIGINT AS miles,
           count(*) FILTER (TailNum IS NULL) AS null_tails,
           count(*) FILTER (TailNum = '') AS empty_tails
    FROM ({PARSED_FLIGHTS})
    GROUP BY Year, Month
"""

_HAS_BAD_INTEGER = " OR ".join(
    f"({name} IS NULL AND {unquote_field(position)} NOT IN ('', 'NA'))"
    for position, name in enumerate(FLIGHT_COLUMNS, start=1)
    if name in INTEGER_COLUMNS
)

VALIDATE_FLIGHT_FILES = f"""
    SELECT file_name, line_no,
           CASE WHEN line_no = 1 THEN CASE WHEN line <> '{FLIGHT_HEADER}' THEN 'bad_header' END
                WHEN trim(line, ' ') = '' THEN NULL
                WHEN line = '{FLIGHT_HEADER}' THEN 'repeated_header'
                WHEN len(fields) <> 29 THEN 'field_count'
                WHEN {_HAS_BAD_INTEGER} THEN 'bad_integer'
                WHEN {FLIGHT_DATE} IS NULL THEN 'bad_date' END AS reason,
           line
    FROM (SELECT *, {PARSED_FLIGHT_COLUMNS} FROM (SELECT *, {RAW_FIELDS} AS fields FROM airtraffic_csv))
    WHERE reason IS NOT NULL
"""

RESENT_FILES = f"""
    SELECT file_name, count(*) AS records, count(*) FILTER (files > 1) AS shared,
           shared / records AS shared_rate
    FROM (SELECT file_name, count(DISTINCT file_name) OVER (PARTITION BY line) AS files
          FROM airtraffic_csv
          WHERE line_no <> 1 AND trim(line, ' ') <> '' AND line <> '{FLIGHT_HEADER}')
    GROUP BY file_name
"""

APPEND_NEW_FLIGHTS = f"""
    WITH delivery AS MATERIALIZED ({PARSED_FLIGHTS}),
         fresh AS (SELECT DISTINCT *
                   FROM delivery ANTI JOIN airtraffic USING ({FLIGHT_KEY})
                   WHERE {COMPLETE_KEY})
    SELECT Year, Month,
           count(*) FILTER (kind = 'stored') AS rows_before,
           count(*) FILTER (kind = 'delivered') AS delivered,
           count(*) FILTER (kind = 'added') AS added,
           count(*) FILTER (kind <> 'delivered') AS rows_after
    FROM (SELECT Year, Month, 'stored' AS kind FROM airtraffic
          UNION ALL SELECT Year, Month, 'delivered' FROM delivery
          UNION ALL SELECT Year, Month, 'added' FROM fresh)
    GROUP BY Year, Month
"""
