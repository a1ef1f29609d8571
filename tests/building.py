"""Helpers for building small test tables from dictionaries. Missing columns default to null."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from skytally import schemas
from skytally.sources.tables import TABLE_SCHEMAS


def records(columns, *rows, **defaults):
    """Build a dict per row, keyed by the space-separated ``columns``, on top of ``defaults``."""
    return [
        {**defaults, **dict(zip(columns.split(), row, strict=True))} for row in rows
    ]


def _to_arrow_table(schema, rows):
    assert all(row.keys() <= set(schema.names) for row in rows)
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def create_df(spark, schema, rows):
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def create_flights_df(spark, rows):
    return create_df(spark, schemas.FLIGHTS_SCHEMA, rows)


def add_parquet_file(data_dir, table_name, rows):
    """Add one Parquet part file to a table in the data directory."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        _to_arrow_table(TABLE_SCHEMAS[table_name], rows), table_dir / file_name
    )


def write_data_dir(path, **tables):
    """Write a data directory, creating empty tables for any that are not provided."""
    for name in TABLE_SCHEMAS:
        add_parquet_file(path, name, tables.get(name, []))
    return str(path)


def csv_line(flight, **raw):
    """Format a flight as a source CSV line, overriding fields with the verbatim text in ``raw``."""

    def format_field(name):
        value = flight.get(name)
        if value is None:
            return "NA"
        return f'"{value}"' if value == "" or "," in str(value) else str(value)

    return ",".join(
        raw.get(name, format_field(name)) for name in schemas.FLIGHT_COLUMNS
    )


def nullify_na_strings(rows):
    """Replace "NA" strings with None to match a CSV round trip, where NA is the null marker."""
    return [tuple(None if value == "NA" else value for value in row) for row in rows]


def number_lines(lines, **defaults):
    return records("line_no line", *enumerate(lines, start=1), **defaults)
