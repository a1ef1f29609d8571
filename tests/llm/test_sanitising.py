"""PII redaction tests. All addresses, numbers and names are synthetic."""

import hashlib
import math
import re

import pytest

from skytally.llm.identifiers import listed
from skytally.llm.queries import run_sanitising
from skytally.llm.sanitising import RedactionPolicy, find_revealing_terms, sanitise
from tests.comparing import assert_rows, get_physical_plan
from tests.llm import corpus

FRAGMENTS = [
    *"a b@c .d @ . - + 1 25 256 0007 😀 é ( ) _ 1.2.3.4 4111111111111111 +4930123456".split(),
    *(" ", " ", "\n", "4111 1111-1111 1111", "x@y.z", "+1 (555) 010-0199"),
]


def passes_luhn(digits):
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def find_reference_spans(text):
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, _: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, d: 16 <= len(d) <= 19 and passes_luhn(d),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 8 <= len(digits) <= 15),
    }
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def test_identifier_spans_match_reference_regexes(spark, draw, tmp_path):
    texts = [
        "".join(draw.choices(FRAGMENTS, k=draw.randrange(25))) for _ in range(1500)
    ]
    texts += [None, "a@b.c_d@e.f+g@h.i", "999.1.2.3.4", "00000000000255.0.0.1"]
    data_dir = corpus.write_tables(
        tmp_path, documents={"doc_id": range(len(texts)), "text": texts}
    )
    result_df = run_sanitising(spark, data_dir)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))

    for row, text in zip(sorted(result_df.collect()), texts, strict=True):
        expected = find_reference_spans(text)
        assert [
            s for s in row.spans.split(",") if s and not s.startswith("term")
        ] == expected
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected)


def test_redacts_revealing_term_even_when_entity_is_absent(spark, either_join):
    cases = [
        (1, "Ask Quixley Baxter at q@example.org", "Ask [REMOVED] ba* at [EMAIL]"),
        (2, "😀 Q@example.org is quixley baxter", "😀 [EMAIL] is [REMOVED] ba*"),
        (2, "Baxter, Quixley: q@example.org", "ba*, [REMOVED]: [EMAIL]"),
        *[(None, "q@example.org (Baxter)", "[EMAIL] (ba*)")] * 2,
        (3, "Baxter is at the bank", "ba* is at the bank"),
        # Duplicate texts are not evidence that their terms are associated with the address.
        *[(4, "Zorblat 10.0.0.1", "Zorblat [IP]")] * 2,
        (5, "call +1.2.3.4 5678 9 now", "call [PHONE] now"),
        (6, None, None),
        (7, "", ""),
    ]
    cases += [
        (n, "ask: is it at the bank?", "ask: is it at the bank?") for n in range(10, 99)
    ]
    docs = spark.createDataFrame([case[:2] for case in cases], corpus.DOCUMENTS_SCHEMA)
    policy = RedactionPolicy(max_disclosure=0.9)

    rows = sanitise(corpus.with_colliding_columns(docs), policy).collect()
    assert_rows(
        [(row.doc_id, row.text) for row in rows], [(case[0], case[2]) for case in cases]
    )
    corpus.assert_colliding_columns_preserved(rows)
    spans = {row.doc_id: [span[:3] for span in row.spans] for row in rows}
    assert spans[3] == [(0, 6, "term")]
    assert spans[5] == [(5, 20, "phone"), (6, 13, "ip")]


def test_disclosure_is_mutual_information_over_information_content(spark):
    texts = [f"Lyme disease tick{' doxy' * (n < 2)} case{n}" for n in range(4)]
    texts += ["a tick", "tick box", *[f"other {n}" for n in range(58)]]
    policy = RedactionPolicy(
        [listed("diagnosis", ["lyme disease"])], max_disclosure=0.5
    )
    actual = find_revealing_terms(corpus.documents(spark, texts), policy).collect()
    assert {row.term: row.disclosure for row in actual} == pytest.approx(
        {"doxy": 1.0, "tick": math.log2((4 / 6) / (4 / 64)) / math.log2(64 / 4)}
    )


def test_finds_revealing_terms_regardless_of_whitespace(spark):
    def make_text(n, separator, visit):
        text = f"far{n} left{n} at 10.0.0.{n} at right{n} far{n} visit{visit}"
        return text.replace(" ", separator)

    separators = [" ", "\n", "\t", "    ", " \r\n"]
    texts = [
        make_text(n, sep, visit)
        for n, sep in enumerate(separators)
        for visit in range(2)
    ]
    terms_df = find_revealing_terms(corpus.documents(spark, texts)).select("term")
    prefixes = ("far", "left", "right")
    assert_rows(
        terms_df,
        [(f"{prefix}{n}",) for prefix in prefixes for n in range(len(separators))],
    )


def test_finds_revealing_terms_anywhere_in_document(spark, either_join):
    filler = "and so on " * 20
    texts = [
        f"Quixley {filler} x{n}@example.org {filler} q@example.org" for n in range(4)
    ]
    texts += [f"Baxter {filler * (n < 4)} b@example.org note{n}" for n in range(10)]
    texts += [f"{'Zorblat' * (n < 2)} zorblat@example.org memo{n}" for n in range(10)]
    texts += [f"{filler} y{n}@example.org" for n in range(60)]
    terms_df = find_revealing_terms(corpus.documents(spark, [*texts, texts[0]]))
    assert_rows(
        terms_df,
        [(name, 1.0, "[REMOVED]") for name in ("quixley", "baxter", "zorblat")],
    )


def test_pruned_search_matches_brute_force_cooccurrence_counts(spark, draw):
    def sample_hosts():
        return {
            f"10.0.{subnet}.{n}" for n in draw.sample(range(30), 2) for subnet in (0, 1)
        }

    rows = [
        (sample_hosts(), set(corpus.generate_text(draw, 40).split()))
        for _ in range(120)
    ]
    rows += rows[:20]
    expected = {}
    for host in set().union(*(hosts for hosts, _ in rows)):
        host_docs = [frozenset(words) for hosts, words in rows if host in hosts]
        for term in set().union(*host_docs):
            cooccurrences = [words for words in host_docs if term in words]
            conditional_info = math.log2(
                sum(term in words for _, words in rows) / len(cooccurrences)
            )
            disclosure = 1 - conditional_info / math.log2(len(rows) / len(host_docs))
            if len(set(cooccurrences)) > 1 and disclosure >= 0.7:
                expected[term] = max(disclosure, expected.get(term, 0))
    docs = corpus.documents(
        spark, [", ".join(sorted(hosts | words)) for hosts, words in rows]
    )
    actual = find_revealing_terms(docs, RedactionPolicy(max_disclosure=0.7)).collect()
    assert expected and {row.term: row.disclosure for row in actual} == pytest.approx(
        expected
    )


def test_handles_long_character_runs_and_many_matches(spark):
    runs = [
        "a" * 300_000 + " @",
        "7" * 300_000 + ".1",
        "1 " * 100_000,
        "+1" + " " * 300_000,
    ]
    texts = [*runs, "é 1.2.3.4; " * 10_000, "a@b" + ".c" * 100_000]
    rows = sorted(sanitise(corpus.documents(spark, texts)).collect())
    assert [row.text for row in rows] == [*runs, "é [IP]; " * 10_000, "[EMAIL]"]


def test_empty_input_returns_no_rows(spark):
    assert sanitise(corpus.documents(spark, [])).collect() == []
