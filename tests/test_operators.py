"""Test the generic operators against naive Python reference implementations."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit, repeat

from skytally.operators.joins import (
    BROADCAST_BYTES_KEY,
    broadcast_if_small,
    split_by_candidate_keys,
    split_by_frequency,
)
from skytally.operators.moments import compute_exact_moments
from skytally.operators.pairs import count_pairs
from skytally.operators.sequences import (
    BLOCK_SETTING,
    accumulate_with_carry,
    with_previous_values,
)
from skytally.operators.windows import SlidingSum, with_sliding_sums
from tests.comparing import assert_rows, get_physical_plan


@pytest.fixture
def draw():
    return random.Random(7)


def test_sliding_sums_span_blocks_and_gaps(spark, draw):
    positions = range(-400, 400)
    rows = [
        (key, pos, draw.randrange(9))
        for key in "ab"
        for pos in draw.sample(positions, 300)
    ]
    frames = {"around": (-3, 3), "before": (-7, -2), "after": (1, 1)}

    def window_sum(key, pos, start, end):
        values = [
            value
            for k, other_pos, value in rows
            if k == key and start <= other_pos - pos <= end
        ]
        return sum(values) if values else None

    sum_specs = {name: SlidingSum("value", *bounds) for name, bounds in frames.items()}
    totals_df = spark.createDataFrame(rows, "key string, at int, value int")
    assert_rows(
        with_sliding_sums(totals_df, ["key"], col("at"), **sum_specs),
        [
            (*row, *(window_sum(*row[:2], *bounds) for bounds in frames.values()))
            for row in rows
        ],
    )


@pytest.mark.parametrize("span", [0, 9, 10, 90, 130])
def test_pair_counts_match_brute_force(spark, draw, span):
    events = [("lonely", True, 0, 0)]
    for _ in range(700):
        planned = draw.randrange(-200, 200)
        actual = (
            None if draw.random() < 0.1 else planned + draw.choice([0, 0, 5, -40, 90])
        )
        event = (draw.choice("ab"), draw.random() < 0.5, planned, actual)
        events += [event] * draw.choice([1, 1, 3])

    pair_counts = Counter()
    in_order_counts = Counter()
    for key, _, planned, actual in (event for event in events if event[1]):
        for other_key, is_opener, other_planned, other_actual in events:
            if (
                other_key == key
                and not is_opener
                and 0 <= other_planned - planned <= span
            ):
                pair_counts[key] += 1
                in_order_counts[key] += (
                    None not in (actual, other_actual) and other_actual >= actual
                )

    df = spark.createDataFrame(
        events, "key string, is_opener boolean, planned int, actual int"
    )
    assert_rows(
        count_pairs(df, ["key"], span),
        [(k, pair_counts[k], in_order_counts[k]) for k in pair_counts],
    )


def test_count_pairs_scales_without_enumerating_pairs(spark):
    events_df = spark.range(2_000_000).selectExpr(
        "'hub' AS key",
        "id % 2 = 0 AS is_opener",
        "id % 2 AS planned",
        "id % 4 AS actual",
    )
    assert_rows(count_pairs(events_df, ["key"], 90), [("hub", 10**12, 75 * 10**10)])


@pytest.mark.parametrize("block_rows", ["2", "7", "1000"])
def test_previous_row_is_found_across_blocks_and_tasks(
    spark, configure, draw, block_rows
):
    configure(BLOCK_SETTING, block_rows)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (draw.choice("aaaabc"), draw.randrange(25), draw.choice([None, *range(6)]))
        for _ in range(400)
    ]
    sorted_rows = sorted(set(rows), key=lambda row: (*row[:2], row[2] is None, row[2]))
    expected = [
        (*row, prev_row[1:] if prev_row and prev_row[0] == row[0] else None)
        for prev_row, row in zip([None, *sorted_rows], sorted_rows)
    ]
    df = spark.createDataFrame(rows, "key string, slot int, value int")
    result_df = with_previous_values(df.distinct(), ["key"], ["slot", "value"])
    assert Counter(map(tuple, result_df.drop("place").collect())) == Counter(expected)


def test_accumulate_with_carry_solves_recurrences_across_blocks(spark, configure, draw):
    configure(BLOCK_SETTING, "16")
    keys = ["short"] * 3 + ["long"] * 700 + ["single"] + ["last"] * 17
    rows = [
        (
            key,
            index,
            draw.choice([0.0, *[1.01, 0.99] * 200]) * (key in keys[:index]),
            draw.random(),
        )
        for index, key in enumerate(keys)
    ]
    expected = []
    for _, sequence in groupby(rows, key=lambda row: row[0]):
        acc = 0.0
        for *key_and_index, carry, amount in sequence:
            acc = amount + carry * acc
            expected.append((*key_and_index, acc))

    schema = "key string, place long, carry double, amount double"
    result_df = accumulate_with_carry(
        spark.createDataFrame(rows, schema), ["key"], ["amount"]
    )
    assert_rows(result_df, expected)


def test_moments_are_exact_at_int32_bounds(spark, draw):
    extremes = [-(2**31), 2**31 - 1, -1, 0, 12345]
    rows = [(draw.choice(extremes), draw.choice(extremes)) for _ in range(500)]
    moments = compute_exact_moments(
        spark.createDataFrame(rows, "x int, y int"), ["x", "y"]
    ).first()

    assert moments["count"] == len(rows)
    assert moments["sums"] == [sum(column) for column in zip(*rows)]
    assert moments["products"] == [
        [sum(r[i] * r[j] for r in rows) for j in (0, 1)] for i in (0, 1)
    ]


def test_rows_are_split_by_key_frequency(spark):
    df = spark.createDataFrame(
        [("a",), ("b",), ("b",), ("c",), ("c",), ("c",)], "key string"
    )
    for threshold, frequent_count in [(1, 5), (2, 3), (3, 0)]:
        counts = [
            split_df.count() for split_df in split_by_frequency(df, ["key"], threshold)
        ]
        assert counts == [6 - frequent_count, frequent_count]


def test_broadcast_if_small_respects_byte_limit(spark, configure):
    configure(BROADCAST_BYTES_KEY, "10000")

    def get_join_plan(text_length):
        summary_df = spark.range(10).withColumn("text", repeat(lit("x"), text_length))
        return get_physical_plan(
            spark.range(10**9).join(broadcast_if_small(summary_df), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "Broadcast" not in get_join_plan(2000)


@pytest.mark.parametrize(
    ("limit", "most"), [("0", 4002), ("48", 4002), ("100000", 500)]
)
def test_split_by_candidate_keys_preserves_rows_and_matches(
    spark, configure, limit, most
):
    configure(BROADCAST_BYTES_KEY, limit)
    values = [None, *range(2000)] * 2
    df = spark.createDataFrame([(value,) for value in values], "id int")
    splits = split_by_candidate_keys(df, spark.range(0, 2000, 10))
    candidates, non_candidates = (
        [value for (value,) in split_df.collect()] for split_df in splits
    )
    assert Counter(candidates + non_candidates) == Counter(values)
    assert set(non_candidates).isdisjoint(range(0, 2000, 10))
    assert len(candidates) <= most
