"""Queries that run each corpus operator on its full input table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from skytally.llm import (
    boilerplate,
    contamination,
    lattice,
    main_text,
    neighbours,
    packing,
)
from skytally.llm import sanitising, simhash, toxicity, url_rules, word_model
from skytally.llm.identifiers import STANDARD_IDENTIFIERS
from skytally.llm.rows import assign_fold, read_corpus_table, clean_text
from skytally.llm.tokenizing import tokenizer_file
from skytally.llm.url_rules import ALLOW, BLOCK, ListEntry

PACKING_TOKENIZER = "byte_bpe_50k.json"
SUBWORD_VOCABULARY = "piece_bpe_32k.model"

URL_LIST = (
    ListEntry(ALLOW, "com"),
    ListEntry(BLOCK, "example.com", "/en/"),
    ListEntry(ALLOW, "www.example.com", "/en/"),
    ListEntry(BLOCK, "net", "/es/"),
    ListEntry(BLOCK, "net", "/fr/"),
)


def _read_texts(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )


def run_boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources and count the removals per document."""
    cleaned = boilerplate.remove_boilerplate(_read_texts(spark, data_dir, "source"))
    return cleaned.select("doc_id", "text", "removed_lines")


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 1024-token sequences and return pieces with token ids and checksums."""
    sequences = packing.pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    )
    return packing.explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "sequence_cost",
        "token_ids",
    )


def run_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the cost-balanced training sequences."""
    return build_packed_pieces(_read_texts(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def run_sanitising(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts and redacted spans as ``kind:start:end``.

    ``spans`` includes revealing terms; ``base_sha256`` is a digest of the identifier spans only.
    """

    def spans_of_kind(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(kinds: list[str]) -> Column:
        spans = concat(*map(spans_of_kind, kinds))
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    kinds = [identifier.kind for identifier in STANDARD_IDENTIFIERS]
    return sanitising.sanitise(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(size(spans_of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(kinds), 256).alias("base_sha256"),
        format_spans([*kinds, sanitising.TERM_KIND]).alias("spans"),
    )


def _is_toxicity_holdout() -> Column:
    return assign_fold(5) == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the ``labels`` table, holding out one of five folds for testing."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~_is_toxicity_holdout()
    )
    return toxicity.fit_toxicity_model(_read_texts(spark, data_dir), labels)


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    model = train_toxicity_model(spark, data_dir)
    score = col("score")
    return toxicity.score_toxicity(_read_texts(spark, data_dir), model).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        score,
        (score >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def run_language_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under the subword model and a word baseline.

    Both models are trained on six of seven folds.
    """
    docs = _read_texts(spark, data_dir).withColumn("held_out", assign_fold(7) == 2)
    counts = word_model.word_counts(docs.filter(~col("held_out")))
    vocabulary = lattice.load_vocabulary(
        tokenizer_file(SUBWORD_VOCABULARY, tokenizer_dir)
    )
    scored = lattice.score_by_lattice(
        docs, lattice.adapt_vocabulary(vocabulary, counts)
    )
    return word_model.score_by_words(scored, counts).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten inner-product matches for each embedding whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", neighbours.quantise(col("embedding")).alias("vector")
    )
    return neighbours.top_inner_products(
        vectors, vectors.filter(col("vec_id") % 100 == 0)
    )


def run_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL, using ``URL_LIST`` matches as labels to mine rules for the rest."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    list_entry = url_rules.match_list_entry(clean_text("url"), URL_LIST)
    rules = url_rules.mine_rules(pages.withColumn("verdict", list_entry["verdict"]))
    return url_rules.classify_urls(pages, URL_LIST, rules).drop("url")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def run_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on pages that have semantic markup."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    model = main_text.fit_extractor(pages, main_text.semantic_main_text())
    return main_text.extract_main_text(pages, model).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def run_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and its match score."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return contamination.find_leaks(_read_texts(spark, data_dir), benchmark)
