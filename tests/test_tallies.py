"""Test that laps are aggregated within each athlete's partition of results, without shuffling lap rows."""

from lapwise.operators import athletes, laps
from lapwise.operators.tallies import tally_laps, tally_published, tally_skated
from lapwise.sources.tables import Inputs
from tests.support.compare import assert_same_rows
from tests.support.costs import shuffled_by_writes
from tests.support.tables import make_heats


def test_lap_aggregation_shuffles_results_but_not_laps(spark, tables):
    inputs = Inputs(spark, tables(**make_heats(10)))
    with shuffled_by_writes(spark) as shuffled_row_counts:
        actual = tally_laps(inputs.results, inputs.splits)
    assert shuffled_row_counts == [90 + 60, 60]
    for actual_df, expected_df in zip(
        actual, tally_skated(laps.skated_laps(inputs.results, inputs.splits))
    ):
        assert_same_rows(actual_df, expected_df)


def test_published_laps_are_aggregated_without_a_shuffle(spark, rough_dir):
    inputs = Inputs(spark, rough_dir)
    published_dfs = [
        inputs.by_race(operator).localCheckpoint()
        for operator in (laps.combine, laps.laptimes)
    ]
    with shuffled_by_writes(spark) as shuffled_row_counts:
        actual = tally_published(*published_dfs)
    assert sum(shuffled_row_counts) == 0
    expected = tally_laps(inputs.results, inputs.splits)
    assert_same_rows(
        athletes.profiles(inputs.results, actual),
        athletes.profiles(inputs.results, expected),
    )
