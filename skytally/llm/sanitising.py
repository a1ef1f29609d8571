"""Redact personal identifiers (PII) and the terms that could re-identify them.

Masking an address helps little if a rare surname remains next to it. A protected entity ``e``
carries ``-log p(e)`` bits of information, and a term ``t`` discloses ``log p(e | t) / p(e)`` of
them, their pointwise mutual information. Both are estimated from document frequencies.
A term that discloses nearly all bits of some entity is generalised, or removed if its
generalised form also discloses too much. This follows Sánchez and Batet, "C-sanitized" (2016).

Only built-in Spark functions are used; there are no Python UDFs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    greatest,
    inline,
    lit,
    log2,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from skytally.llm.expressions import let, prefix_scan
from skytally.llm.identifiers import (
    STANDARD_IDENTIFIERS,
    Identifier,
    find_matches,
    find_identifiers,
)
from skytally.llm.rows import (
    most_frequent,
    row_key,
    unused_column_name,
    clean_text,
    left_join_as_struct,
)
from skytally.operators.joins import (
    broadcast_if_small,
    apply_join_hint,
    can_broadcast,
    size_in_bytes,
)
from skytally.operators.lineage import as_table, observe_metrics

TERM_KIND = "term"
REMOVED = "[REMOVED]"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
_MAX_COMMON_TERMS = 1 << 18


def initial_letters(term: Column) -> Column:
    """Generalise a name to its first two letters, or a postcode to its region."""
    return concat(F.substring(term, 1, 2), lit("*"))


@dataclass(frozen=True)
class RedactionPolicy:
    """The identifiers to protect and the thresholds for redacting related terms."""

    identifiers: Sequence[Identifier] = STANDARD_IDENTIFIERS
    # Redact terms that disclose at least this fraction of an entity's information.
    max_disclosure: float = 0.95
    # Minimum number of distinct texts in which a term and an entity must co-occur. In a single
    # text any rare word would look revealing, and duplicates add no evidence.
    min_texts: int = 2
    # Maps a term to a generalised form, which must not itself be a valid term.
    generalise: Callable[[Column], Column] = initial_letters


def find_revealing_terms(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each ``term`` that discloses an entity, with its ``disclosure`` and ``replacement``.

    Terms that occur only inside identifiers are already masked with them, and are excluded.
    """
    frequencies = _document_frequencies(docs)
    revealing = _find_revealing_terms(docs, frequencies, policy)
    identity_mapping = revealing.withColumn("replacement", col("term"))
    texts = docs.select(lit(0).alias("doc_id"), "text")
    annotated, spans_col = _with_spans(texts, identity_mapping, frequencies, policy)
    term_spans = annotated.select(inline(spans_col)).filter(col("kind") == TERM_KIND)
    terms = term_spans.select(col("replacement").alias("term")).distinct()
    return revealing.join(terms, "term", "left_semi")


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Return ``docs`` with ``text`` redacted and a ``spans`` column listing the replacements.

    A span has a ``start`` and an exclusive ``end`` in code points of the original text, a
    ``kind`` and a ``replacement``. Spans are ordered by start. Identifiers of different kinds
    may overlap, in which case all are listed and masked. A revealing term is replaced in every
    document, including those that do not mention its entity.

    Null and empty texts are unchanged and have no spans; long ones take close to linear time.
    Each row counts as a document, even if its id is null or duplicated. An existing ``spans``
    column is overwritten, other columns pass through, and empty input gives empty output.
    """
    frequencies = _document_frequencies(docs)
    revealing = _find_revealing_terms(docs, frequencies, policy)
    annotated, spans_col = _with_spans(docs, revealing, frequencies, policy)
    redacted = when(size(spans_col) == 0, col("text")).otherwise(
        _replace_spans(clean_text(), col(spans_col))
    )
    return annotated.withColumns({"text": redacted, "spans": col(spans_col)}).drop(
        spans_col
    )


def _with_spans(
    docs: DataFrame,
    revealing: DataFrame,
    frequencies: DataFrame,
    policy: RedactionPolicy,
) -> tuple[DataFrame, str]:
    """Add a column of spans to redact, and return the DataFrame and that column's name."""
    joined, hits_col = left_join_as_struct(
        docs, row_key(), _term_hits(docs, revealing, frequencies)
    )
    spans_col = unused_column_name(joined)
    spans = let(
        clean_text(), lambda text: _find_spans(text, col(hits_col)["hits"], policy)
    )
    # Wrap in a generator so Spark does not recompute the spans at every reference.
    return joined.withColumn(spans_col, explode(array(spans))).drop(hits_col), spans_col


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TERM_PATTERN), 0)


def _term_set() -> Column:
    return array_distinct(_extract_terms(lower(clean_text())))


def _document_frequencies(docs: DataFrame) -> DataFrame:
    """Return each term (``form``) with its document frequency (``with_form``)."""
    terms = docs.select(explode(_term_set()).alias("form"))
    return as_table(terms.groupBy("form").agg(count("*").alias("with_form")))


def _entity_texts(docs: DataFrame, num_docs: int, policy: RedactionPolicy) -> DataFrame:
    """Return one row per disclosable ``entity`` and ``text_hash`` that mentions it.

    ``copies`` counts the documents with that text, and ``with_entity`` is the entity's document
    frequency. A form whose document frequency exceeds ``ceiling`` cannot reach the disclosure
    threshold, even if it occurs in every document that mentions the entity.
    """

    def hash_entity(identifier: Identifier, match: Column) -> Column:
        return xxhash64(lit(identifier.kind), identifier.canonical(match["value"]))

    entity_hashes = let(
        clean_text(),
        lambda text: find_identifiers(text, policy.identifiers, hash_entity),
    )
    mentions = as_table(
        docs.select("text", xxhash64("text").alias("text_hash"))
        .select("text_hash", explode(array_distinct(entity_hashes)).alias("entity"))
        .groupBy("entity", "text_hash")
        .agg(count("*").alias("copies"))
    )
    entity_freq = col("with_entity")
    max_form_freq = ceil(
        entity_freq * F.pow(num_docs / entity_freq, 1 - policy.max_disclosure)
    )
    entities = (
        mentions.groupBy("entity")
        .agg(
            F.sum("copies").alias("with_entity"),
            count("*").alias("texts"),
            bit_xor("text_hash").alias("text_set"),
        )
        .filter((col("texts") >= policy.min_texts) & (entity_freq < num_docs))
        # Entities in exactly the same texts (e.g. a directory) have equal disclosure, so keep one.
        .groupBy("text_set", entity_freq)
        .agg(F.min("entity").alias("entity"))
        .select("entity", entity_freq, max_form_freq.alias("ceiling"))
    )
    return mentions.join(broadcast_if_small(entities), "entity")


def _text_forms(
    docs: DataFrame, freq_limits: DataFrame, forms: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return the ``forms`` of each text in ``freq_limits`` with a frequency up to ``ceiling``."""

    def add_generalised_forms(terms: Column) -> Column:
        generalised = transform(terms, lambda term: policy.generalise(term))
        return concat(terms, array_distinct(generalised))

    text_forms = (
        docs.select("text", xxhash64("text").alias("text_hash"))
        .join(broadcast_if_small(freq_limits), "text_hash")
        .select(
            "text_hash",
            "ceiling",
            explode(let(_term_set(), add_generalised_forms)).alias("form"),
        )
    )
    too_common = col("with_form") > col("ceiling")
    forms, size_bytes = observe_metrics(as_table, forms, size_in_bytes(forms))
    if not can_broadcast(docs.sparkSession, size_bytes):
        # Prefilter the most frequent forms: they dominate the shuffle and few texts need them.
        common = most_frequent(forms, "with_form", _MAX_COMMON_TERMS).filter(
            octet_length("form") <= 32
        )
        common = broadcast(common.select(col("form").alias("common"), "with_form"))
        text_forms = text_forms.join(
            common, (col("form") == col("common")) & too_common, "left_anti"
        )
    candidates = (
        text_forms.join(apply_join_hint(forms, size_bytes), "form")
        .filter(~too_common)
        .drop("ceiling")
    )
    # Materialise before deduplicating so Spark can still split the join's skewed partitions.
    return as_table(candidates).distinct()


def _cooccurrences(
    docs: DataFrame, forms: DataFrame, num_docs: int, policy: RedactionPolicy
) -> DataFrame:
    """Count the documents (``together``) with each ``entity`` and term or generalised ``form``.

    The two may occur anywhere in a document. Only pairs that cannot be revealing are pruned.
    """
    max_form_freq = col("ceiling")
    form_freq = col("with_form")
    entities, global_max_freq = observe_metrics(
        as_table, _entity_texts(docs, num_docs, policy), F.max(max_form_freq)
    )
    freq_limits = entities.groupBy("text_hash").agg(
        F.max(max_form_freq).alias("ceiling")
    )
    candidates = forms.filter(form_freq.between(policy.min_texts, global_max_freq or 0))
    return (
        _text_forms(docs, freq_limits, candidates, policy)
        .join(broadcast_if_small(entities), "text_hash")
        .filter(form_freq <= max_form_freq)
        .groupBy("entity", "with_entity", *forms.columns)
        .agg(F.sum("copies").alias("together"), count("*").alias("texts"))
        .filter(col("texts") >= policy.min_texts)
    )


def _find_revealing_terms(
    docs: DataFrame, frequencies: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    num_docs = docs.count()
    form = col("form")
    joint_freq = col("together")
    # A generalised form occurs in at least as many documents as its most frequent term. Using
    # that lower bound as its frequency can only overestimate its disclosure.
    generalised_forms = frequencies.groupBy(policy.generalise(form).alias("form")).agg(
        F.max("with_form").alias("with_form"), lit(False).alias("is_term")
    )
    forms = frequencies.withColumn("is_term", lit(True)).unionByName(generalised_forms)

    entity_bits = log2(num_docs / col("with_entity"))
    undisclosed_bits = log2(greatest("with_form", joint_freq) / joint_freq)
    revealing_forms = as_table(
        _cooccurrences(docs, forms, num_docs, policy)
        .select(
            form,
            "is_term",
            (1 - try_divide(undisclosed_bits, entity_bits)).alias("share"),
        )
        .filter(col("share") >= policy.max_disclosure)
    )
    unsafe_forms = (
        revealing_forms.filter(~col("is_term")).select(form.alias("unsafe")).distinct()
    )
    generalised = policy.generalise(col("term"))
    replacement = coalesce(when(col("unsafe").isNull(), generalised), lit(REMOVED))
    return (
        revealing_forms.filter("is_term")
        .groupBy(form.alias("term"))
        .agg(F.max("share").alias("disclosure"))
        .join(unsafe_forms, generalised == col("unsafe"), "left")
        .select("term", "disclosure", replacement.alias("replacement"))
    )


def _term_hits(
    docs: DataFrame, revealing: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Collect the positions and replacements of revealing terms as ``hits`` per row ``key``."""
    revealing, size_bytes = observe_metrics(
        as_table, revealing, size_in_bytes(revealing)
    )
    terms = (
        docs.select(row_key().alias("key"), "text")
        .select(
            "key", posexplode(_extract_terms(clean_text())).alias("position", "term")
        )
        .withColumn("term", lower("term"))
    )
    if not can_broadcast(docs.sparkSession, size_bytes):
        # Prefilter frequent safe terms: they dominate the shuffle and account for all hot keys.
        common = most_frequent(frequencies, "with_form", _MAX_COMMON_TERMS)
        safe_terms = common.join(revealing, col("form") == col("term"), "left_anti")
        short_terms = safe_terms.filter(octet_length("form") <= 32).select(
            col("form").alias("term")
        )
        terms = terms.join(broadcast(short_terms), "term", "left_anti")
    return (
        terms.join(apply_join_hint(revealing, size_bytes), "term")
        .groupBy("key")
        .agg(collect_set(struct("position", "replacement")).alias("hits"))
    )


def _span(match: Column, kind: str, replacement: Column) -> Column:
    fields = {"start": match["start"], "end": match["end"], "kind": lit(kind)}
    fields["replacement"] = replacement
    return struct(*(value.alias(name) for name, value in fields.items()))


def _covered_offsets(spans: Column) -> Column:
    """Return the running maximum end offset before each sorted span and after the last."""
    return concat(array(lit(0)), prefix_scan(spans["end"], greatest))


def _find_spans(text: Column, hits: Column, policy: RedactionPolicy) -> Column:
    """Return sorted spans for identifiers and for revealing terms not contained in one."""

    def identifier_span(identifier: Identifier, match: Column) -> Column:
        return _span(match, identifier.kind, lit(f"[{identifier.kind.upper()}]"))

    def hits_to_spans(terms: Column) -> Column:
        return transform(
            hits,
            lambda hit: _span(terms[hit["position"]], TERM_KIND, hit["replacement"]),
        )

    def with_sort_key(span: Column) -> Column:
        sort_key = array(
            span["start"], -span["end"], (span["kind"] == TERM_KIND).cast("int")
        )
        return struct(sort_key.alias("order"), span.alias("span"))

    def drop_covered_terms(spans: Column, offsets: Column) -> Column:
        return F.filter(
            spans, lambda s, i: (s["kind"] != TERM_KIND) | (s["end"] > offsets[i])
        )

    term_spans = when(hits.isNull(), array()).otherwise(
        let(find_matches(text, _TERM_PATTERN), hits_to_spans)
    )
    all_spans = concat(
        find_identifiers(text, policy.identifiers, identifier_span), term_spans
    )
    sorted_spans = sort_array(transform(all_spans, with_sort_key))["span"]
    return let(
        sorted_spans,
        lambda spans: let(
            _covered_offsets(spans), lambda offsets: drop_covered_terms(spans, offsets)
        ),
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace the sorted ``spans``, slicing a character array to avoid rescanning the string."""

    def rebuild_text(characters: Column, offsets: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            length = greatest(end - start, lit(0))
            return array_join(F.slice(characters, start + 1, length), "")

        def render_segment(span: Column, i: Column) -> Column:
            segment = concat(substring(offsets[i], span["start"]), span["replacement"])
            return when(span["end"] > offsets[i], segment)

        suffix = substring(element_at(offsets, -1), size(characters))
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    characters = split(text, "")
    return let(
        characters,
        lambda chars: let(
            _covered_offsets(spans), lambda offsets: rebuild_text(chars, offsets)
        ),
    )
