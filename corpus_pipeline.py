"""From raw documents to packed training sequences.

Each stage consumes the output of the previous stage. All stages except the last preserve their
input columns, regardless of column names. Every stage handles nulls, empty and very long texts
and duplicate rows, and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from skytally.llm.boilerplate import remove_boilerplate
from skytally.llm.contamination import drop_leaks
from skytally.llm.queries import build_packed_pieces, train_toxicity_model
from skytally.llm.rows import read_corpus_table, unused_column_name
from skytally.llm.simhash import drop_near_duplicates
from skytally.llm.toxicity import drop_toxic
from skytally.session import build_session
from skytally.sources.parquet_table import save_table
from skytally.sources.workspace import resolve_output_dir

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_ARROW_BATCH_BYTES = 4 << 20


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already configures a limit.

    Each task holds several copies of a batch outside the executor's heap. Stages are evaluated
    lazily, so the setting must remain in effect after the stage function returns.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _DEFAULT_ARROW_BATCH_BYTES)


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``.

    All documents are kept if there are no labels.
    """
    _limit_arrow_batch_size(spark)
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and update ``n_chars`` for the modified rows.

    No rows are dropped. Fully mirrored texts are left unchanged, so that the deduplication stage
    can keep one copy.
    """
    _limit_arrow_batch_size(spark)
    removed_count_col = unused_column_name(docs)
    cleaned_df = remove_boilerplate(docs, count_as=removed_count_col, keep_mirrors=True)
    n_chars = when(col(removed_count_col) > 0, length("text")).otherwise(col("n_chars"))
    return cleaned_df.withColumn("n_chars", n_chars).drop(removed_count_col)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the smallest id per group. Blank texts form one group."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def reject_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``. Blank texts are kept."""
    _limit_arrow_batch_size(spark)
    return drop_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    _limit_arrow_batch_size(spark)
    return build_packed_pieces(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", reject_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, and save each result as Parquet under the stage's name.

    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    base_dir = resolve_output_dir(spark, output_dir)
    had_batch_size = spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is not None
    try:
        for name, stage in STAGES:
            docs = save_table(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    finally:
        if not had_batch_size:
            spark.conf.unset(_ARROW_BATCH_BYTES_KEY)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="folder to save each stage's result into")
    args = parser.parse_args()
    run(build_session(), args.data, args.output)


if __name__ == "__main__":
    main()
