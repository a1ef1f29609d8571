"""Shared DataFrame helpers for text cleaning, row keys, fold assignment and sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    lit,
    log2,
    make_valid_utf8,
    struct,
    xxhash64,
)

from skytally.operators.joins import broadcast_if_small

# Limits a log-scale histogram of 64-bit counts to about a thousand rows.
_BINS_PER_DOUBLING = 16


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def clean_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD in a text column."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def row_key(id_col: str = "doc_id", content_col: str = "text") -> Column:
    """Build a composite key from the id and a content hash.

    Only duplicate rows share a key, even when ids are null or repeated.
    """
    return struct(col(id_col).alias("id"), xxhash64(content_col).alias("content"))


def assign_fold(num_folds: int) -> Column:
    """Assign a fold from 0 to ``num_folds - 1``, reproducible outside Spark from the id's CRC32."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that ``df`` does not use."""
    name = "_spare"
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def left_join_as_struct(
    df: DataFrame, key: Column, lookup: DataFrame
) -> tuple[DataFrame, str]:
    """Left join ``lookup``, which must be unique on ``key``, as a single struct column.

    Return the joined DataFrame and the struct column's collision-free name. The struct is null
    for unmatched rows. A small lookup table is broadcast to avoid shuffling the texts.
    """
    struct_col = unused_column_name(df)
    structs = broadcast_if_small(
        lookup.select(struct(*lookup.columns).alias(struct_col))
    )
    return df.join(structs, key == col(struct_col)["key"], "left"), struct_col


def bounded_sample(df: DataFrame, id_col: str, size: int) -> DataFrame:
    """Sample up to ``size`` rows with the smallest id hashes, reading only ids to select them."""
    id_hash = xxhash64(id_col)
    # Prefilter, or every task would send ``size`` rows to the single task that ranks them.
    fraction = (2 * size + 50) / max(df.count(), 1)
    candidates = df.select(id_hash.alias("draw")).filter(
        col("draw") <= (fraction - 0.5) * 2.0**64
    )
    (max_hash,) = candidates.orderBy("draw").limit(size).agg(F.max("draw")).first()
    return df.filter(id_hash <= lit(max_hash)).limit(size)


def most_frequent(counts: DataFrame, count_col: str, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``count_col``, using a histogram cutoff.

    An exact top-k sort would send ``limit`` rows from every task to a single task.
    """
    log_bin = floor(log2(count_col) * _BINS_PER_DOUBLING)
    min_bin, total_rows = None, 0
    for bin_id, bin_size in sorted(
        counts.groupBy(log_bin).count().collect(), reverse=True
    ):
        if (total_rows := total_rows + bin_size) > limit:
            break
        min_bin = bin_id
    return counts.filter(log_bin >= lit(min_bin))
