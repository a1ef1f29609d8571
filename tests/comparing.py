"""Helpers for comparing results with expected rows or with reference SQL run in DuckDB."""

import importlib
import io
import math
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from skytally.sources.tables import TABLE_SCHEMAS

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DECIMAL(38,0)": "decimal(38,0)",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "VARCHAR": "string",
}


def get_reference_sql(name, job):
    """Return the job's reference SQL, or None if it has no SQL equivalent."""
    package = job.__module__.rpartition(".")[0]
    return getattr(importlib.import_module(f"{package}.sql"), name.upper(), None)


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
    return connection


def get_physical_plan(df):
    """Return the physical plan printed by ``explain("formatted")``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def read_raw_table(spark, path, columns):
    """Read a directory with the plain Parquet reader and assert it has exactly these columns."""
    df = spark.read.parquet(path)
    assert sorted(df.columns) == sorted(columns)
    return df.select(*columns)


def _arrow_rows(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_parquet_rows(directory):
    """Read the rows of a directory's Parquet files in file name order."""
    files = sorted(Path(directory).glob("*.parquet"))
    return [row for file in files for row in _arrow_rows(pq.ParquetFile(file).read())]


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(found, expected):
    if isinstance(found, float) and expected is not None:
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_rows_in_order(found, expected):
    """Assert that the rows match in order, with a 1e-9 tolerance for floats."""
    found = found if isinstance(found, list) else collect_rows(found)
    for left, right in zip(found, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"


def assert_rows(found, expected):
    """Assert that the rows match in any order, with a 1e-9 tolerance for floats."""
    found = found if isinstance(found, list) else collect_rows(found)
    assert_rows_in_order(sorted(found, key=_sort_key), sorted(expected, key=_sort_key))


def assert_matches_sql(df, query, data_dir):
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(query)
        expected_dtypes = list(
            zip(result.columns, (SPARK_TYPES[str(dtype)] for dtype in result.types))
        )
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        found = _arrow_rows(df.toArrow())
        expected = result.fetchall()
    if Counter(found) != Counter(expected):
        assert_rows(found, expected)
