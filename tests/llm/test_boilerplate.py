from skytally.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from skytally.llm.queries import run_boilerplate_removal
from skytally.llm.sql import TEXTS_WITHOUT_BOILERPLATE
from skytally.operators.joins import BROADCAST_BYTES_KEY
from tests.comparing import assert_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    assert_matches_sql,
    with_colliding_columns,
)

SCHEMA = "doc_id long, source string, text string"


def test_sample_output_matches_exact_count_sql(spark, sample_dir):
    cleaned = run_boilerplate_removal(spark, sample_dir)
    assert_matches_sql(cleaned, TEXTS_WITHOUT_BOILERPLATE, sample_dir, "documents")
    assert cleaned.filter("removed_lines > 0").count() > 100


def test_threshold_counts_distinct_sites_not_occurrences(spark, either_join):
    unique_lines = [f"line {n}" for n in range(20_000)]
    cases = [
        (1, "a", "Share\nmine\n\nShare", "mine\n", 2),
        (2, "b", " Share\r\ntwo sites", "two sites", 1),
        (3, "c", "Share", "", 1),
        (4, None, "two sites\nShare\n", "two sites\n", 1),
        (5, "a", None, None, 0),
        (6, "b", "", "", 0),
        (
            7,
            "c",
            "\nShare\n".join(unique_lines),
            "\n".join(unique_lines),
            len(unique_lines) - 1,
        ),
        (8, "c", " \nshare", " \nshare", 0),
        (None, "a", "Share\nunnamed", "unnamed", 1),
        (None, "a", "nameless\nShare", "nameless", 1),
        *[(9, "a", "two sites\nShare", "two sites", 1)] * 30,
    ]
    docs = with_colliding_columns(
        spark.createDataFrame([case[:3] for case in cases], SCHEMA)
    )
    cleaned = remove_boilerplate(docs, min_sites=3).collect()
    actual = [(row.doc_id, row.text, row.removed_lines) for row in cleaned]
    assert_rows(actual, [(case[0], *case[3:]) for case in cases])
    assert_colliding_columns_preserved(cleaned)


def test_keep_mirrors_preserves_mirrored_documents(spark):
    rows = [(n, f"site{n}", "An article\n\nin two lines") for n in range(5)]
    docs = spark.createDataFrame([*rows, (5, "site0", "An article\nof my own")], SCHEMA)
    assert_rows(
        remove_boilerplate(docs, keep_mirrors=True),
        [*((*row, 0) for row in rows), (5, "site0", "of my own", 1)],
    )


def test_documents_that_only_share_lines_are_not_mirrors(spark, either_join):
    mirrors = [(n, f"site{n}", "An article\nShare" + " \n" * n) for n in range(5)]
    non_mirrors = [
        (5, "site0", "Share\nAn article"),
        *[(n, f"site{n % 4}", "Share") for n in range(9)],
    ]
    cleaned = remove_boilerplate(
        spark.createDataFrame(mirrors + non_mirrors, SCHEMA), keep_mirrors=True
    )
    expected_non_mirrors = [
        (n, site, "", len(text.splitlines())) for n, site, text in non_mirrors
    ]
    assert_rows(cleaned, [*((*row, 0) for row in mirrors), *expected_non_mirrors])


def test_small_boilerplate_set_is_removed_without_a_join(spark, configure):
    # The broadcast limit fits the single boilerplate line, but not its position in every document.
    configure(BROADCAST_BYTES_KEY, "1000")
    rows = [(n, f"site{n % 9}", f"article {n}\nShare") for n in range(500)]
    cleaned = remove_boilerplate(spark.createDataFrame(rows, SCHEMA))
    assert_rows(cleaned, [(n, site, f"article {n}", 1) for n, site, _ in rows])
    plan = cleaned._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Join" not in plan


def test_sketch_falls_back_to_exact_counts_near_threshold(spark):
    site_counts = [10, *range(290, 311), 5000]
    occurrences = spark.createDataFrame(
        [(n,) for n in site_counts], "line_hash long"
    ).selectExpr(
        "line_hash",
        "explode(sequence(line_hash * 10000, line_hash * 10001 - 1)) AS site",
    )
    actual = find_boilerplate_lines(
        occurrences.union(occurrences), min_sites=300, sketch_bits=7
    ).collect()
    assert sorted((row.line_hash, row.sites) for row in actual if row.exact) == [
        (n, n) for n in range(300, 311)
    ]
    assert [row.line_hash for row in actual if not row.exact] == [5000]


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(spark.createDataFrame([], SCHEMA)).collect() == []
