"""Read text files in batch or streaming mode and flag the first line of each file."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    col,
    min_by,
    monotonically_increasing_id,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import BooleanType, StructField, StructType


def read_text_recursive(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read lines into a ``value`` column from a file, or recursively from a directory."""
    return reader.option("recursiveFileLookup", True).text(path)


def with_file_path(text_df: DataFrame) -> DataFrame:
    """Return each ``line`` from :func:`read_text_recursive` with its source ``file`` path."""
    return text_df.select(
        col("_metadata.file_path").alias("file"), col("value").alias("line")
    )


def get_first_lines(text_df: DataFrame) -> DataFrame:
    """Return the first ``line`` of each ``file``. Only these lines are shuffled."""
    first_split_lines = with_file_path(
        text_df.filter(col("_metadata.file_block_start") == 0)
    )
    # Group by a hash first so tasks avoid sorting on long paths with a common prefix.
    return (
        first_split_lines.withColumn("read_order", monotonically_increasing_id())
        .groupBy(xxhash64("file"), "file")
        .agg(min_by("line", "read_order").alias("line"))
        .select("file", "line")
    )


def read_lines(
    reader: DataFrameReader | DataStreamReader, path: str, *extra_cols: Column
) -> DataFrame:
    """Read a file or directory tree, returning ``extra_cols``, ``line`` and ``is_first``.

    Spark's text reader does not number lines, and its CSV reader treats the first non-blank
    line as the header, so the flag is computed here, one Arrow batch at a time.
    """
    # An odd (hence non-zero) hash of the path in a file's first split, and 0 in later splits.
    is_first_split = col("_metadata.file_block_start") == 0
    first_split_id = when(
        is_first_split, xxhash64("_metadata.file_path").bitwiseOR(1)
    ).otherwise(0)
    text_df = read_text_recursive(reader, path)
    lines = text_df.select(
        *extra_cols, col("value").alias("line"), first_split_id.alias("opening")
    )
    return flag_first_in_group(lines, "opening")


def flag_first_in_group(df: DataFrame, group_col: str) -> DataFrame:
    """Replace ``group_col`` with ``is_first``, true for each group's first row in a partition.

    Requires no shuffle or sort. Rows with group ID 0 are never flagged.
    """

    def flag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0}
        for batch in filter(len, batches):
            group_ids, first_indices = np.unique(
                batch[group_col].to_numpy(), return_index=True
            )
            is_first = np.zeros(len(batch), bool)
            is_first[first_indices] = [
                group_id not in seen for group_id in group_ids.tolist()
            ]
            seen.update(group_ids.tolist())
            yield batch.drop_columns(group_col).append_column(
                "is_first", pa.array(is_first)
            )

    passthrough_fields = (field for field in df.schema if field.name != group_col)
    output_schema = StructType(
        [*passthrough_fields, StructField("is_first", BooleanType())]
    )
    return df.mapInArrow(flag_batches, output_schema.toNullable())


def flag_first_lines(archive: DataFrame) -> DataFrame:
    """Derive ``is_first`` from ``line_no`` so archived lines match :func:`read_lines` output."""
    return archive.withColumn("is_first", col("line_no") == 1)
