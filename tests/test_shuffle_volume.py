"""Test that jobs touching few flights avoid a full shuffle, even with too many keys to broadcast."""

import pytest

from skytally.plans.aircraft.propagation import run_delay_root_causes
from skytally.plans.upkeep.history import run_flight_history
from skytally.plans.upkeep.revisions import (
    run_merge_flight_revisions,
    run_preview_revisions,
)
from skytally.plans.upkeep.update import run_update_and_report
from tests.comparing import assert_rows
from tests.shuffling import FLIGHT_COUNT, write_large_dataset, measure_shuffle_ratio


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_large_dataset(spark, tmp_path_factory.mktemp("many"))


@pytest.fixture
def measured(spark, configure, folder):
    return lambda job: measure_shuffle_ratio(spark, configure, job, folder)


def test_update_avoids_shuffling_most_flights(measured):
    totals_df, shuffle_ratio = measured(run_update_and_report)
    assert_rows(totals_df.select("table_rows"), [(FLIGHT_COUNT - 600,)] * 12)
    assert shuffle_ratio < 0.5


def test_root_causes_shuffle_only_data_needed_to_trace_delays(measured):
    causes_df, shuffle_ratio = measured(run_delay_root_causes)
    other_causes = [
        ("AA", cause, 0, 0.0) for cause in ("weather", "nas", "security", "unexplained")
    ]
    assert_rows(causes_df, [("AA", "carrier", 36_000, 24_000.0), *other_causes])
    assert shuffle_ratio < 0.3


def test_merge_shuffles_only_revised_flights_and_false_positives(measured):
    merged_df, shuffle_ratio = measured(run_merge_flight_revisions)
    assert_rows(
        merged_df.selectExpr("count(*)", "count(revision_id)"),
        [(FLIGHT_COUNT - 600, 600)],
    )
    assert shuffle_ratio < 0.2
    assert (
        len(merged_df.inputFiles()) <= 2 * merged_df.select("Month").distinct().count()
    )


def test_preview_shuffles_only_revised_flights(measured):
    effects_df, shuffle_ratio = measured(run_preview_revisions)
    assert_rows(
        effects_df, [("AA", "confirmed", 600, 600), ("AA", "withdrawn", 600, 600)]
    )
    assert shuffle_ratio < 0.2


def test_history_shuffles_only_revised_flights(measured):
    history_df, shuffle_ratio = measured(run_flight_history)
    counts_df = history_df.selectExpr(
        "count(*)", "count(valid_to)", "count_if(withdrawn)"
    )
    assert_rows(counts_df, [(FLIGHT_COUNT + 600, 1200, 600)])
    assert shuffle_ratio < 0.2
