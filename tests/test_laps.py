"""Tests for joining results to splits, using inputs small enough to verify by hand."""

import pytest

from lapwise.domain import LAP_MEASURES
from lapwise.operators import laps, splits
from tests.support.compare import assert_same_rows, values
from tests.support.tables import make_df, result, split

RESULTS = [
    result(1),
    result(2, start_pos=2),
    result(3, start_pos=13),
    result(4, start_pos=None),
    result(5, event="500m"),
    result(6, race=2),
    result(7, race=3),
    result(8, gender=None),
    result(9, race=4),
]
SPLITS = [
    split(1, 1, ("2", "13.1", "13.1"), ("1", "7.8")),
    split(3, 2, ("9", "99.9"), ("9", "99.9")),
    split(2, 2, ("1", "9.5"), ("0", "7.81")),
    split(4, 4, ("1", "9.4"), ("2", "1:02.3")),
    split(5, 1, ("3", "8.1"), event="500m"),
    split(6, 2, ("1", "9.0"), event="500m"),
    split(7, 1, ("1", "9.0"), race=2),
    split(8, 1, ("1", "9.0"), race=2),
    split(9, 1, ("1", "9.0"), gender=None),
    split(10, 2, ("1", "9.0"), gender=None),
    split(11, 45, ("1", "9.0"), race=4),
    split(12, 46, ("1", "9.0"), race=4),
]


@pytest.fixture
def stores(spark):
    return make_df(spark, "race_results", RESULTS), make_df(
        spark, "race_splits", SPLITS
    )


def test_laptimes(stores):
    assert values(laps.laptimes(*stores), "result_id", "lap", *LAP_MEASURES) == [
        (1, 1, 13.1, 1, 2, -1),  # lap 1 uses start_pos as its start position
        (1, 2, 9.5, 2, 1, 1),  # deduplication keeps the lowest split_id
        (1, 4, 9.4, None, 1, None),  # lap 3 is missing
        (
            2,
            2,
            7.81,
            1,
            None,
            None,
        ),  # lap 1 is dropped as implausibly fast but still provides the start position
        (5, 2, 9.0, 3, 1, 2),  # the opening half lap is excluded
        (
            9,
            45,
            9.0,
            None,
            1,
            None,
        ),  # lap 46 counts toward the race's minimum lap count but produces no row
    ]


def test_combined_table_keeps_every_result(stores):
    columns = [
        "result_id",
        "laps_of_split_data",
        "lap_1_position",
        "lap_1_elapsedtime",
        "lap_45_laptime",
    ]
    assert values(laps.combine(*stores), *columns) == [
        (1, 3, 2, "13.1", None),
        (2, 3, 1, None, None),
        (3, 3, None, None, None),
        (4, 3, None, None, None),
        (5, 2, 3, None, None),
        (6, 1, None, None, None),  # a duplicate lap is counted once
        (7, 0, None, None, None),
        (8, None, None, None, None),
        (9, 2, None, None, 9.0),
    ]


def test_long_wide_and_nested_formats_are_consistent(stores):
    laps_df = laps.skated_laps(*stores)
    assert_same_rows(laps.explode_laps(laps.with_laps(*stores)), laps_df)
    assert_same_rows(
        laps.laptimes_from_combined(laps.combine(*stores)),
        laps.filter_plausible_laps(laps_df),
    )
    columns = ["result_id", "laptime", "lap_end_position"]
    assert values(
        laps.first_laps(*stores).dropna(subset="laptime"), *columns
    ) == values(laps_df.filter("lap = 1"), *columns)
    series = dict(values(laps.lap_series(*stores), "result_id", "position_series"))
    assert series[1] == [2, 1, None, 1] + [None] * 5
    assert series[3] == series[4] == series[9] == [None] * 9
    assert series[5] == [3, 1, None, None, None]
    assert series.keys() == {1, 2, 3, 4, 5, 9}


def test_splits_with_null_key_are_not_deduplicated(spark):
    split_rows = [
        split(1, 1, ("", None)),
        split(2, 1, ("1", "9")),
        *(split(n, 1, ("1", "9"), race=None) for n in (3, 4)),
    ]
    assert values(
        splits.unpivot_splits(make_df(spark, "race_splits", split_rows)), "split_id"
    ) == [(1,), (3,), (4,)]


def test_find_split_faults(spark):
    split_rows = [
        split(1, 1, ("1", "59.90", "59.92"), ("1.0", "0", "0.000"), ("[3]", "", "9")),
        split(
            2, 2, ("0", "9.100", "1:09.041"), ("0", "9.0", "70"), ("3", "9.5d", "20")
        ),
        split(3, 4, ("1", "9.0", "99")),
        split(4, 1, ("1", "9.0", "9.5"), gender=None),
        split(5, 2, ("1", "9.0", "99"), gender=None),
    ]
    assert values(
        splits.find_split_faults(make_df(spark, "race_splits", split_rows)),
        "split_id",
        "start_pos",
        "fault",
    ) == [
        (1, 1, "shared_position"),
        (1, 2, "shared_position"),
        (1, 3, "bad_laptime"),
        (1, 3, "bad_position"),
        (2, 1, "time_mismatch"),
        (2, 3, "bad_laptime"),
        (4, 1, "time_mismatch"),
    ]


def test_invalid_laptimes_are_recovered_from_elapsed_times(spark):
    split_rows = [
        split(1, 1, ("1", "", "13.5"), ("2", "13.6", "13.6"), ("3", "0", "0")),
        split(2, 2, ("1", "3.1", "1:03.5"), ("2", "9.0", "30"), ("3", "0", "23")),
    ]
    recovered_df = splits.recovered_laptimes(
        make_df(spark, "race_splits", split_rows)
    ).drop("split_id", "lap_text")
    assert values(recovered_df) == [(1, 1, "missing", 13.5), (1, 2, "implausible", 50)]


def test_incidents_are_detected_relative_to_other_skaters_on_same_lap(spark):
    times_by_lap = {
        1: ["9.0", "9.1", "12.1"],
        2: ["15", "15", "17.9"],
        3: [None, "9.0", "30"],
    }
    split_rows = [
        split(lap, lap, *(("1", time) for time in lane_times))
        for lap, lane_times in times_by_lap.items()
    ]
    results_df = make_df(
        spark, "race_results", [result(lane, start_pos=lane) for lane in (1, 2, 3)]
    )
    incidents_df = splits.detect_incidents(
        results_df, make_df(spark, "race_splits", split_rows)
    )
    assert values(incidents_df, "result_id", "lap", "seconds_lost") == [(3, 1, 3.0)]


def test_coverage_statuses(spark):
    laps_by_race = {1: [1, 2, 2], 2: [1, 3], 3: [0, 2], 4: [1, 1], 6: [1, 2]}
    split_rows = [
        split(0, lap, race=race)
        for race, lap_numbers in laps_by_race.items()
        for lap in lap_numbers
    ]
    results_df = make_df(
        spark, "race_results", [result(race, race=race) for race in range(1, 6)]
    )
    statuses = values(
        splits.compute_split_coverage(
            results_df, make_df(spark, "race_splits", split_rows)
        ),
        "race",
        "status",
    )
    assert [status for _, status in statuses] == [
        "complete",
        "gaps",
        "gaps",
        "single_lap",
        "no_splits",
        "no_results",
    ]
