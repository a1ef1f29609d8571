"""Classify URLs with an allow/block list, falling back to mined association rules.

A mined rule predicts a verdict with high confidence from a set of URL tokens. FP-growth finds
the frequent token sets for each verdict, which are then pruned by support, confidence and
redundancy. Rules are matched through an inverted index keyed on each rule's rarest token, so a
URL is only compared with rules that are likely to match.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    forall,
    greatest,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from skytally.llm.rows import (
    row_key,
    unused_column_name,
    clean_text,
    left_join_as_struct,
)
from skytally.operators.joins import broadcast_if_small
from skytally.operators.lineage import as_table, observe_metrics

ALLOW, BLOCK = "allow", "block"

_RULES_SCHEMA = "tokens array<string>, anchor string, verdict string, support double, confidence double"
_URL_PARTS = r"://([^/?#]*+)([^?#]*+)([^#]*+)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_CHUNK_TOKENS = 3
# Cap on FP-growth's minimum support count. Above it, transaction counts are scaled down.
_RESOLUTION = 1000


@dataclass(frozen=True)
class ListEntry:
    """A verdict for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds that a token set must meet to become a rule."""

    # Minimum fraction and number of labelled URLs that have both the tokens and the verdict.
    min_support: float = 0.005
    min_urls: int = 5
    # Minimum fraction of the matching labelled URLs that have the verdict.
    min_confidence: float = 0.9
    max_tokens: int = 3


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to the next ``/``, ``?`` or ``#``, lower-casing A-Z."""
    return translate(regexp_extract(url, _URL_PARTS, 1), _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to the next ``?`` or ``#``."""
    return regexp_extract(url, _URL_PARTS, 2)


def url_tokens(url: Column) -> Column:
    """Extract distinct alphanumeric tokens, prefixed by URL component, e.g. ``host:casino``."""

    def extract_tokens(group: int, prefix: str) -> Column:
        text = lower(regexp_extract(url, _URL_PARTS, group))
        tokens = regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)
        return transform(tokens, lambda token: concat(lit(f"{prefix}:"), token))

    return array_distinct(
        concat(
            extract_tokens(1, "host"),
            extract_tokens(2, "path"),
            extract_tokens(3, "query"),
        )
    )


def match_list_entry(url: Column, entries: Sequence[ListEntry]) -> Column:
    """Return the longest matching entry's ``rule`` and ``verdict``, or null. Ties prefer ``BLOCK``."""
    dotted_host = concat(lit("."), url_host(url))
    path = url_path(url)
    sorted_entries = sorted(
        entries, key=lambda e: (-len(e.host + e.path), e.verdict != BLOCK, e.host)
    )
    matches = (
        when(
            dotted_host.endswith(f".{entry.host}") & path.startswith(entry.path),
            struct(
                lit(entry.host + entry.path).alias("rule"),
                lit(entry.verdict).alias("verdict"),
            ),
        )
        for entry in sorted_entries
    )
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def mine_rules(
    labelled_urls: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine association rules from the distinct, non-null ``url`` and ``verdict`` pairs.

    Each rule has ``tokens``, an ``anchor`` (its rarest token), a ``verdict``, ``support`` and
    ``confidence``. Its confidence must exceed both the verdict's base rate and the confidence of
    every rule that predicts the same verdict from a proper subset of its tokens.
    """
    distinct_urls = (
        labelled_urls.select(col("url").cast("string"), "verdict").dropna().distinct()
    )
    urls, num_urls = observe_metrics(
        as_table,
        distinct_urls.select("verdict", url_tokens(col("url")).alias("has")),
        count("*"),
    )
    min_count = max(config.min_urls, math.ceil(config.min_support * num_urls))
    if num_urls < min_count:
        return labelled_urls.sparkSession.createDataFrame([], _RULES_SCHEMA).limit(0)

    frequent_tokens = broadcast_if_small(
        urls.select(explode("has").alias("token"))
        .groupBy("token")
        .agg(count("*").alias("frequency"))
        .filter(col("frequency") >= min_count)
    )
    # Dropping rare tokens lets most URLs be aggregated into shared baskets.
    baskets = as_table(
        as_table(urls.withColumn("row", monotonically_increasing_id()))
        .select("row", "verdict", explode("has").alias("token"))
        .join(frequent_tokens, "token")
        .groupBy("row", "verdict")
        .agg(sort_array(collect_list("token")).alias("has"))
        .groupBy("has", "verdict")
        .agg(count("*").alias("urls"))
    )
    candidates = (
        _frequent_itemsets(baskets, min_count, config.max_tokens)
        .withColumn("token", explode("tokens"))
        .join(frequent_tokens, "token")
        .groupBy("tokens", "claim")
        .agg(F.min(struct("frequency", "token"))["token"].alias("anchor"))
    )
    base_rate = (count("*") / num_urls).alias("share")
    base_rates = urls.groupBy(col("verdict").alias("claim")).agg(base_rate)
    support_count = col("right")
    confidence = col("right") / col("fitting")
    strong_rules = as_table(
        _join_matching_rules(baskets, candidates)
        .groupBy("tokens", "anchor", "claim")
        .agg(
            F.sum(when(col("verdict") == col("claim"), col("urls"))).alias("right"),
            F.sum("urls").alias("fitting"),
        )
        .join(broadcast_if_small(base_rates), "claim")
        .filter(support_count >= min_count)
        .filter((confidence >= config.min_confidence) & (confidence > col("share")))
        .select(
            "tokens",
            "anchor",
            col("claim").alias("verdict"),
            (support_count / num_urls).alias("support"),
            confidence.alias("confidence"),
        )
    )
    non_redundant_rules = strong_rules.join(
        _find_redundant_rules(strong_rules), ["tokens", "verdict"], "left_anti"
    )
    return non_redundant_rules.select(strong_rules.columns)


def classify_urls(
    pages: DataFrame, entries: Sequence[ListEntry], rules: DataFrame
) -> DataFrame:
    """Add the ``host``, ``path`` and ``verdict`` of each ``url`` to ``pages``.

    A matching list entry takes precedence and is reported in ``rule``. Otherwise the matching
    mined rule with the highest confidence applies, reported in ``evidence`` and ``confidence``.
    Ties prefer higher support, then ``BLOCK``. Unmatched URLs are allowed.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Long URLs are
    not truncated. Rows with a null or duplicate ``page_id`` are each classified. Existing columns
    with the output names are replaced and others are preserved. Empty input gives empty output.
    """
    url = clean_text("url")
    join_key = row_key("page_id", "url")
    unlisted_pages = pages.filter(match_list_entry(url, entries).isNull())
    best_rules = (
        _join_matching_rules(
            unlisted_pages.select(join_key.alias("key"), url_tokens(url).alias("has")),
            rules,
        )
        .groupBy("key")
        .agg(
            F.max(struct("confidence", "support", "verdict", "tokens")).alias("surest")
        )
        .select("key", "surest.*")
    )
    with_rules, rule_col = left_join_as_struct(pages, join_key, best_rules)
    entry_col = unused_column_name(with_rules)
    verdicts = (col(entry_col)["verdict"], col(rule_col)["verdict"], lit(ALLOW))
    output_columns = {
        "host": url_host(url),
        "path": url_path(url),
        "rule": col(entry_col)["rule"],
        "verdict": coalesce(*verdicts),
        "evidence": array_join(col(rule_col)["tokens"], " "),
        "confidence": col(rule_col)["confidence"],
    }
    with_entries = with_rules.withColumn(entry_col, match_list_entry(url, entries))
    return with_entries.withColumns(output_columns).drop(rule_col, entry_col)


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose ``tokens`` are all in its ``has`` array."""
    exploded = df.withColumn("anchor", explode("has"))
    has_all_tokens = forall("tokens", lambda token: array_contains("has", token))
    return exploded.join(broadcast_if_small(rules), "anchor").filter(has_all_tokens)


def _frequent_itemsets(
    baskets: DataFrame, min_count: int, max_tokens: int
) -> DataFrame:
    """Return a superset of the ``tokens`` and verdict (``claim``) pairs that reach ``min_count``.

    FP-growth enumerates every subset of a frequent basket, which is a billion for thirty tokens.
    Long baskets are therefore split into chunks and emitted once per combination of
    ``max_tokens`` chunks. This misses no itemsets, but overcounts some.
    """
    num_chunks = greatest(
        ceil(size("has") / _CHUNK_TOKENS).cast("int"), lit(max_tokens)
    )
    combinations = baskets.withColumns({"chunk": lit(-1), "items": array("verdict")})
    for remaining in range(max_tokens, 0, -1):
        chunk = F.slice("has", col("chunk") * _CHUNK_TOKENS + 1, _CHUNK_TOKENS)
        next_index = explode(sequence(col("chunk") + 1, num_chunks - remaining))
        combinations = combinations.withColumn("chunk", next_index).withColumn(
            "items", concat("items", chunk)
        )

    transactions, num_transactions = observe_metrics(
        as_table, _weighted_transactions(combinations, min_count), count("*")
    )
    if num_transactions < min(min_count, _RESOLUTION):
        return baskets.select(col("has").alias("tokens"), lit("").alias("claim")).limit(
            0
        )
    fp_growth = FPGrowth(
        minSupport=(min(min_count, _RESOLUTION) - 0.5) / num_transactions
    )
    tokens = sort_array(F.filter("items", lambda item: item.contains(":")))
    return (
        fp_growth.fit(transactions)
        .freqItemsets.select(tokens.alias("tokens"), "items")
        .filter(size("tokens").between(1, max_tokens))
        .select("tokens", explode(array_except("items", "tokens")).alias("claim"))
    )


def _weighted_transactions(combinations: DataFrame, min_count: int) -> DataFrame:
    """Emit one transaction per URL, scaled down when ``min_count`` exceeds ``_RESOLUTION``.

    FP-growth does not support weights. Rounding up can only overestimate an itemset's frequency.
    """
    num_copies = ceil(col("urls") * min(min_count, _RESOLUTION) / min_count).cast("int")
    return combinations.select(
        explode(array_repeat("items", num_copies)).alias("items")
    )


def _find_redundant_rules(rules: DataFrame) -> DataFrame:
    """Return the ``tokens`` and ``verdict`` of rules subsumed by a shorter, no less confident rule."""
    candidate_fields = struct("verdict", "confidence").alias("own")
    candidates = rules.select(col("tokens").alias("has"), candidate_fields)
    return (
        _join_matching_rules(candidates, rules)
        .filter(size("tokens") < size("has"))
        .filter(col("verdict") == col("own.verdict"))
        .filter(col("confidence") >= col("own.confidence"))
        .select(col("has").alias("tokens"), "verdict")
    )
