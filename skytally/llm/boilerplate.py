"""Remove boilerplate lines shared by many sites: cookie notices, share buttons, licence lines.

Raw line frequency is a poor signal, since one site may repeat its own sentence a million times.
Boilerplate is instead identified by its distinct site count. The count is estimated with one
HyperLogLog sketch per line, which stays small regardless of line frequency. Exact counts are
computed only for lines whose estimate is within the error margin of the threshold.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_remove,
    arrow_udf,
    btrim,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from skytally.llm.arrays import to_list_array, list_values, run_indices, concat_ranges
from skytally.llm.expressions import let
from skytally.llm.rows import (
    row_key,
    unused_column_name,
    clean_text,
    left_join_as_struct,
)
from skytally.operators.joins import broadcast_if_small, can_broadcast, size_in_bytes
from skytally.operators.lineage import as_table, observe_metrics

MIN_SITES = 5
SKETCH_BITS = 10

# Estimates within this many standard errors of the threshold are verified with an exact count.
_STANDARD_ERRORS = 5


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r\f\v"))


def _site_hash(site_col: str) -> Column:
    return when(col(site_col).isNotNull(), xxhash64(site_col)).alias("site")


def line_occurrences(docs: DataFrame, site_col: str = "source") -> DataFrame:
    """Return the row ``key``, ``position``, ``site`` and ``line_hash`` of each non-blank line."""
    lines_df = docs.select(
        row_key().alias("key"),
        _site_hash(site_col),
        posexplode(split(clean_text(), "\n")).alias("position", "line"),
    )
    trimmed_line = _trim_line(col("line"))
    return lines_df.filter(trimmed_line != "").select(
        "key", "position", "site", xxhash64(trimmed_line).alias("line_hash")
    )


def find_boilerplate_lines(
    occurrences_df: DataFrame,
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return the ``line_hash`` of each line found on at least ``min_sites`` distinct sites.

    ``sites`` holds the site count, and ``exact`` indicates whether it is exact or estimated.
    """
    margin = math.ceil(
        min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(1 << sketch_bits)
    )
    site_count = col("sites")
    estimates_df = as_table(
        occurrences_df.groupBy("line_hash")
        .agg(hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("sites"))
        .filter(site_count >= min_sites - margin)
    )
    is_above_margin = site_count > min_sites + margin
    borderline_df = broadcast_if_small(
        estimates_df.filter(~is_above_margin).select("line_hash")
    )
    # Materialize before aggregating so that Spark can split the join's skewed partitions.
    borderline_occurrences_df = as_table(
        occurrences_df.select("line_hash", "site").join(
            borderline_df, "line_hash", "left_semi"
        )
    )
    exact_counts_df = borderline_occurrences_df.groupBy("line_hash").agg(
        count_distinct("site").alias("sites")
    )
    return (
        exact_counts_df.filter(site_count >= min_sites)
        .withColumn("exact", lit(True))
        .unionByName(
            estimates_df.filter(is_above_margin).withColumn("exact", lit(False))
        )
    )


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    count_as: str = "removed_lines",
    keep_mirrors: bool = False,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text``, keeping every row.

    Lines are trimmed and compared by a 64-bit hash. The remaining lines keep their original
    order and content. The number of removed lines is written to the ``count_as`` column,
    replacing any existing column of that name; all other columns pass through.

    A text containing only boilerplate becomes empty, but its row is kept. With ``keep_mirrors``,
    the text is left unchanged if at least ``min_sites`` sites have a text with exactly the same
    lines in the same order, so that a later deduplication step can keep one copy.

    Blank lines are always kept, so null and empty texts are unchanged. Long texts are processed
    in full. Rows with a null site are cleaned but do not contribute to site counts. Rows with a
    null or duplicate id are cleaned normally. Empty input returns an empty DataFrame.
    """
    occurrences_df = as_table(line_occurrences(docs, site_col))
    boilerplate_df = find_boilerplate_lines(
        occurrences_df, min_sites, sketch_bits
    ).select("line_hash")
    annotated_df, positions_col = _with_boilerplate_positions(
        docs.withColumn(count_as, lit(0)), occurrences_df, boilerplate_df
    )
    positions = col(positions_col)["positions"]

    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(
            transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    cleaned_text = let(split(clean_text(), "\n"), join_remaining_lines)
    should_clean = size(positions) > 0
    temp_cols = [positions_col]
    if keep_mirrors:
        annotated_df, mirror_col = _with_mirror_flag(
            annotated_df, docs, site_col, min_sites, sketch_bits
        )
        should_clean &= col(mirror_col).isNull()
        temp_cols.append(mirror_col)
    column_updates = {
        "text": when(should_clean, cleaned_text).otherwise(col("text")),
        count_as: when(should_clean, size(positions)).otherwise(0),
    }
    return annotated_df.withColumns(column_updates).drop(*temp_cols)


def _with_mirror_flag(
    df: DataFrame, docs: DataFrame, site_col: str, min_sites: int, sketch_bits: int
) -> tuple[DataFrame, str]:
    """Flag rows whose full text appears on at least ``min_sites`` sites in ``docs``.

    Returns the DataFrame and the name of the added column, which is null for all other rows.
    """
    text_hash = xxhash64(
        array_remove(transform(split(clean_text(), "\n"), _trim_line), "")
    )
    text_hashes_df = as_table(
        docs.select(_site_hash(site_col), text_hash.alias("line_hash"))
    )
    mirrored_df = find_boilerplate_lines(text_hashes_df, min_sites, sketch_bits)
    return left_join_as_struct(
        df, text_hash, mirrored_df.select(col("line_hash").alias("key"))
    )


def _with_boilerplate_positions(
    docs: DataFrame, occurrences_df: DataFrame, boilerplate_df: DataFrame
) -> tuple[DataFrame, str]:
    """Add a struct column of boilerplate ``positions``; return the DataFrame and column name.

    A few lines may occur in most documents, so their hashes are broadcast when small enough,
    which avoids shuffling the texts. Otherwise, the positions are joined to the documents.
    """
    boilerplate_df, size_bytes = observe_metrics(
        as_table, boilerplate_df, size_in_bytes(boilerplate_df)
    )
    if can_broadcast(docs.sparkSession, size_bytes):
        positions_col = unused_column_name(docs)
        return (
            docs.withColumn(
                positions_col,
                struct(_boilerplate_positions(boilerplate_df).alias("positions")),
            ),
            positions_col,
        )
    positions_df = (
        occurrences_df.join(boilerplate_df.hint("merge"), "line_hash", "left_semi")
        .groupBy("key")
        .agg(collect_set("position").alias("positions"))
    )
    return left_join_as_struct(docs, row_key(), positions_df)


def _boilerplate_positions(boilerplate_df: DataFrame) -> Column:
    """Return the positions of the boilerplate lines in each row's text.

    ``boilerplate_df`` must be small enough to broadcast.
    """
    broadcast_hashes = boilerplate_df.sparkSession.sparkContext.broadcast(
        np.sort(boilerplate_df.toArrow()["line_hash"])
    )

    @arrow_udf("array<int>")
    def find_positions(line_hashes: pa.Array) -> pa.Array:
        hashes, sizes = list_values(line_hashes)
        is_boilerplate = broadcast_hashes.value.searchsorted(
            hashes
        ) < broadcast_hashes.value.searchsorted(hashes, "right")
        counts = np.bincount(run_indices(sizes)[is_boilerplate], minlength=len(sizes))
        return to_list_array(
            concat_ranges(0, sizes)[is_boilerplate].astype(np.int32), counts
        )

    return find_positions(
        transform(split(clean_text(), "\n"), lambda line: xxhash64(_trim_line(line)))
    )
