"""URL rule mining and classification tests. All sites are synthetic."""

from collections import Counter
from itertools import combinations

from skytally.llm.queries import URL_LIST, run_url_verdicts
from skytally.llm.sql import LISTED_URL_RULES
from skytally.llm.url_rules import MiningConfig, classify_urls, mine_rules
from tests.comparing import assert_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    assert_matches_sql,
    with_colliding_columns,
)

LABELLED_URLS_SCHEMA = "url string, verdict string"
PAGES_SCHEMA = "page_id long, url string"


def mine_reference_rules(baskets, min_count, min_confidence):
    itemset_counts = Counter()
    rule_counts = Counter()
    verdict_counts = Counter(verdict for _, verdict in baskets)
    for tokens, verdict in baskets:
        for itemset in (
            s for size in (1, 2, 3) for s in combinations(sorted(tokens), size)
        ):
            itemset_counts[itemset] += 1
            rule_counts[itemset, verdict] += 1
    strong_rules = {
        (itemset, verdict): count / itemset_counts[itemset]
        for (itemset, verdict), count in rule_counts.items()
        if count >= min_count
        and verdict_counts[verdict] / len(baskets)
        < count / itemset_counts[itemset]
        >= min_confidence
    }
    return [
        (
            list(itemset),
            verdict,
            rule_counts[itemset, verdict] / len(baskets),
            confidence,
        )
        for (itemset, verdict), confidence in strong_rules.items()
        if not any(
            strong_rules.get((subset, verdict), 0) >= confidence
            for size in range(1, len(itemset))
            for subset in combinations(itemset, size)
        )
    ]


def test_mined_rules_match_brute_force_reference(spark, draw):
    paths = {
        tuple(draw.sample("abcdefghijklmn", draw.choice([2, 4, 6, 12])))
        for _ in range(300)
    }
    verdicts = {
        p: "block" if {"a", "h", "n"} <= set(p) or "c" in p else "allow" for p in paths
    }
    rows = [("x:///" + "/".join(path), verdict) for path, verdict in verdicts.items()]
    edge_case_rows = [*rows[:1] * 99, (None, "block"), ("x://a", None)]
    labelled_df = spark.createDataFrame(rows + edge_case_rows, LABELLED_URLS_SCHEMA)

    baskets = [
        ([f"path:{token}" for token in path], verdict)
        for path, verdict in verdicts.items()
    ]
    expected = mine_reference_rules(baskets, 8, 0.9)
    assert {len(rule[0]) for rule in expected} >= {1, 3}
    assert_rows(
        mine_rules(labelled_df, MiningConfig(min_urls=8)).drop("anchor"), expected
    )


def test_long_shared_query_string_does_not_cause_combinatorial_explosion(spark):
    query_string = "&".join(f"k{number}" for number in range(24))
    rows = [(f"https://s{n}/?{query_string}", "block") for n in range(6)]
    rows += [(f"https://t{n}/", "allow") for n in range(6)]
    rules = mine_rules(spark.createDataFrame(rows, LABELLED_URLS_SCHEMA))
    assert_rows(
        rules.select("tokens"), [([f"query:k{number}"],) for number in range(24)]
    )


def test_url_list_takes_precedence_over_mined_rules(spark, either_join):
    labels = [
        ("free", "spins", "block"),
        ("free", "maps", "allow"),
        ("tops", "spins", "allow"),
    ]
    labelled_urls = [
        (f"https://{a}.test/{b}/{n}", v) for a, b, v in labels for n in range(9)
    ]
    rules = mine_rules(spark.createDataFrame(labelled_urls, LABELLED_URLS_SCHEMA))
    long_path = "/x" * 50_000 + "/spins"
    cases = [
        (
            "https://A.Example.COM/en/1?q#f",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "x://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://free.com/spins", "free.com", "/spins", "com/", "allow"),
        ("http://net/fr/", "net", "/fr/", "net/fr/", "block"),
        ("http://example.com?u=a://net/es/", "example.com", "", None, "allow"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        ("http://get-free.org/new/spins", "get-free.org", "/new/spins", None, "block"),
        ("http://get-free.org/new", "get-free.org", "/new", None, "allow"),
        (f"http://free.org{long_path}", "free.org", long_path, None, "block"),
        *[
            (url, "", "", None, "allow")
            for url in (None, None, "", "free.net/es/spins")
        ],
    ]
    pages = spark.createDataFrame(
        [(n % 2 or None, case[0]) for n, case in enumerate(cases)], PAGES_SCHEMA
    )
    actual = classify_urls(with_colliding_columns(pages), URL_LIST, rules).collect()
    assert_rows([(r.url, r.host, r.path, r.rule, r.verdict) for r in actual], cases)
    assert {r.evidence for r in actual if r.verdict == "block"} == {
        None,
        "host:free path:spins",
    }
    assert_colliding_columns_preserved(actual)


def test_sample_matches_listed_rules_and_classifies_unlisted_urls(spark, sample_dir):
    classified_df = run_url_verdicts(spark, sample_dir)
    assert_matches_sql(classified_df, LISTED_URL_RULES, sample_dir, "pages")
    assert {row.verdict for row in classified_df.filter("rule IS NULL").collect()} == {
        "allow",
        "block",
    }


def test_defaults_to_allow_without_labels_and_handles_empty_input(spark):
    rules = mine_rules(spark.createDataFrame([], LABELLED_URLS_SCHEMA))
    assert (
        classify_urls(
            spark.createDataFrame([], PAGES_SCHEMA), URL_LIST, rules
        ).collect()
        == []
    )
    page = spark.createDataFrame([(1, "http://a.org/")], PAGES_SCHEMA)
    assert classify_urls(page, [], rules).first().verdict == "allow"
