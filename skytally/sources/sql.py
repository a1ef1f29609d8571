"""SQL equivalents (DuckDB dialect) of the CSV loaders, run over the archived lines."""

from skytally.schemas import FLIGHT_COLUMNS, STRING_COLUMNS

FLIGHT_HEADER = ",".join(FLIGHT_COLUMNS)

# Splits a line into fields without removing their quotes.
RAW_FIELDS = """regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""


def unquote_field(position: int) -> str:
    field = f"fields[{position}]"
    return f"""
        CASE WHEN {field} LIKE '"%"' THEN replace({field}[2:-2], '""', '"')
             ELSE nullif({field}, '') END
    """


def _parse_number(position: int, pattern: str, sql_type: str) -> str:
    unquoted = unquote_field(position)
    return f"CASE WHEN regexp_full_match({unquoted}, '{pattern}') THEN TRY_CAST({unquoted} AS {sql_type}) END"


def parse_integer(position: int) -> str:
    return _parse_number(position, "[+-]?[0-9]+", "INTEGER")


def _parse_decimal(position: int) -> str:
    return _parse_number(
        position, "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", "DOUBLE"
    )


def _parse_string(position: int, null_token: str = "") -> str:
    return f"nullif({unquote_field(position)}, '{null_token}')"


def _select_csv_records(archive_table: str) -> str:
    return f"""
        (SELECT *, {RAW_FIELDS} AS fields
         FROM {archive_table}
         WHERE line_no <> 1 AND trim(line, ' ') <> '')
    """


PARSED_FLIGHT_COLUMNS = ", ".join(
    f"{_parse_string(position, 'NA') if name in STRING_COLUMNS else parse_integer(position)} AS {name}"
    for position, name in enumerate(FLIGHT_COLUMNS, start=1)
)

FLIGHTS_BY_FILE = f"""
    SELECT file_name, {PARSED_FLIGHT_COLUMNS}
    FROM {_select_csv_records("airtraffic_csv")}
    WHERE line <> '{FLIGHT_HEADER}'
"""

PARSED_FLIGHTS = f"SELECT * EXCLUDE (file_name) FROM ({FLIGHTS_BY_FILE})"

PARSED_CARRIERS = f"""
    SELECT {_parse_string(1)} AS Code, {_parse_string(2)} AS Description FROM {_select_csv_records("carriers_csv")}
"""

PARSED_AIRPORTS = f"""
    SELECT {_parse_string(1)} AS iata, {_parse_string(2)} AS airport, {_parse_string(3)} AS city, {_parse_string(4)} AS state,
           {_parse_string(5)} AS country, {_parse_decimal(6)} AS lat, {_parse_decimal(7)} AS lon
    FROM {_select_csv_records("airports_csv")}
"""
