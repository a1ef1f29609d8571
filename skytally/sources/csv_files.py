"""Read and write flight, carrier and airport CSV files.

Parsing is permissive: a malformed field becomes null and its row is kept. Missing fields are
null, extra fields are ignored, and blank lines are skipped. Batch reads, file streams and
archived lines all share the same column expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    explode,
    expr,
    lit,
    transform,
    translate,
    trim,
)
from pyspark.sql.types import StructField, StructType

from skytally import schemas
from skytally.operators.joins import broadcast_if_small
from skytally.sources.text_files import read_lines, flag_first_lines

_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
# Stricter than Spark's cast, which also accepts NaN and 1d.
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Fast path: lines without these characters (nearly all flights) are simply split on commas.
_SPECIAL_CHAR_PATTERN = r'[\x00-\x20"\x7f]'
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class CsvLayout:
    """Schema and parsing options for a CSV format with a header line."""

    schema: StructType
    # When a null token is set, a quoted empty field is read as an empty string.
    null_token: str = ""
    # Files concatenated from several exports repeat the header between records.
    repeats_header: bool = False

    @property
    def header(self) -> str:
        return ",".join(self.schema.names)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read records from a file, or recursively from a directory."""
        return self.records(read_lines(spark.read, path))

    def parse(self, archive: DataFrame) -> DataFrame:
        """Parse archived lines into records, treating ``line_no`` 1 as the header."""
        return self.records(flag_first_lines(archive))

    def records(self, lines: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Parse ``lines`` with an ``is_first`` flag by position, keeping ``passthrough_cols``."""
        data_lines = split_csv_fields(
            lines.filter(~col("is_first") & self._is_content())
        )
        return data_lines.selectExpr(*passthrough_cols, *self.typed_fields())

    def headers(self, first_lines: DataFrame) -> DataFrame:
        """Parse each ``line`` as a ``header`` and find the position of each schema column in it.

        ``missing`` lists schema columns absent from the header, and ``unknown`` lists header names
        absent from the schema. Matching ignores quotes and ASCII case, and uses the first
        occurrence of a duplicate name.
        """
        expected_names = [name.lower() for name in self.schema.names]
        header_names = expr(f"transform(fields, name -> {_strip_quote_marker('name')})")
        lowercase_expr = transform(
            header_names, lambda name: translate(name, _UPPER, _UPPER.lower())
        )
        normalized_names = col("folded")
        positions = col("places")
        positions_expr = transform(
            lit(expected_names),
            lambda name: array_position(normalized_names, name).cast("int"),
        )
        return (
            split_csv_fields(first_lines)
            .withColumn("folded", _evaluate_once(lowercase_expr))
            .withColumn("places", _evaluate_once(positions_expr))
            .withColumn(
                "missing",
                F.filter(lit(self.schema.names), lambda _, i: positions[i] == 0),
            )
            .withColumn(
                "unknown",
                F.filter(
                    header_names, lambda _, i: ~normalized_names[i].isin(expected_names)
                ),
            )
            .withColumnRenamed("line", "header")
            .drop("fields", "folded")
        )

    def records_by_name(
        self, lines: DataFrame, headers: DataFrame, *passthrough_cols: str
    ) -> DataFrame:
        """Parse ``lines`` by column name, using the :meth:`headers` row for each ``file``.

        ``passthrough_cols`` are carried over from that row. Files whose header matches no schema
        column yield no records. No ``is_first`` flag is needed, as lines equal to the header
        are dropped.
        """
        valid_headers = headers.filter(array_max("places") > 0).select(
            "file", "header", "places", *passthrough_cols
        )
        joined_lines = lines.filter(self._is_content()).join(
            broadcast_if_small(valid_headers), "file"
        )
        ordered_fields = expr("transform(places, place -> get(fields, place - 1))")
        return (
            split_csv_fields(joined_lines.filter("line <> header"))
            .select(*passthrough_cols, _evaluate_once(ordered_fields).alias("fields"))
            .selectExpr(*passthrough_cols, *self.typed_fields())
        )

    def typed_fields(self) -> list[str]:
        """Return SQL expressions that cast the ``fields`` array to schema columns by position."""
        return [
            f"{self._typed(f'get(fields, {index})', column)} AS {column.name}"
            for index, column in enumerate(self.schema)
        ]

    def is_stated(self, field: Column) -> Column:
        """True for a field that is neither empty nor the null token."""
        return ~field.isin("", '"', self.null_token)

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new directory of CSV files with headers, readable by :meth:`read`.

        A string equal to the null token is indistinguishable from null in this format.
        """
        df.select(*self.schema.names).write.csv(
            path,
            header=True,
            nullValue=self.null_token,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def _is_content(self) -> Column:
        line = col("line")
        return (
            ~is_blank(line) & (line != self.header)
            if self.repeats_header
            else ~is_blank(line)
        )

    def _typed(self, field: str, column: StructField) -> str:
        data_type = column.dataType.simpleString()
        has_value = f"{field} NOT IN ('', '{self.null_token}')"
        if data_type == "int":
            return f"if({has_value}, try_cast({field} AS int), NULL)"
        if data_type == "double":
            return f"if({field} RLIKE r'{_DECIMAL_PATTERN}', try_cast({field} AS double), NULL)"
        # The lambda forces Spark to split the generated code into several methods. A single
        # method for all 29 columns would be too large for the JVM to JIT-compile.
        string_expr = f"if({has_value}, transform(array({field}), text -> {_strip_quote_marker('text')})[0], NULL)"
        return string_expr if self.null_token else f"nullif({string_expr}, '')"


# NA means null only in flight files. In the lookup tables it is a valid carrier code or name.
FLIGHT_CSV = CsvLayout(schemas.FLIGHTS_SCHEMA, null_token="NA", repeats_header=True)
CARRIER_CSV = CsvLayout(schemas.CARRIERS_SCHEMA)
AIRPORT_CSV = CsvLayout(schemas.AIRPORTS_SCHEMA)


def split_csv_fields(lines: DataFrame) -> DataFrame:
    """Split each line into a ``fields`` array of unquoted values, preserving quoted commas.

    Values containing whitespace or quotes, and quoted empty values, are prefixed with one quote
    as a marker. It distinguishes empty from missing and stops Spark from casting padded digits.
    """
    unquoted = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    content = f"""if(field LIKE '"%"', {unquoted}, field)"""
    quote_marker = (
        f"""if(field = '""' OR {content} RLIKE r'{_SPECIAL_CHAR_PATTERN}', '"', '')"""
    )
    raw_fields = f"regexp_extract_all(line || ',', r'{_CSV_FIELD_PATTERN}')"
    quote_aware_split = f"transform({raw_fields}, field -> {quote_marker} || {content})"
    fields = expr(
        f"if(line RLIKE r'{_SPECIAL_CHAR_PATTERN}', {quote_aware_split}, split(line, ','))"
    )
    return lines.withColumn("fields", _evaluate_once(fields))


def _evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so downstream filters and lambdas do not re-evaluate it."""
    return explode(array(value))


def _strip_quote_marker(field: str) -> str:
    return f"""substr({field}, 1 + int(startswith({field}, '"')))"""


def is_blank(line: Column) -> Column:
    """True for a line that is empty or contains only spaces."""
    return trim(line) == ""
