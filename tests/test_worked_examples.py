"""Test jobs against hand-computed results on a small dataset with ties, nulls and duplicates."""

from statistics import mean, stdev

import pytest
from pytest import approx

from lapwise.jobs import JOBS
from lapwise.operators import finishes
from tests.support.compare import values
from tests.support.tables import JULY, make_df, result, split, write_tables

SPRINT = {"event": "500m"}
LATER_SEASON_SPRINT = {"event": "500m", "season": "2020-2021"}

# Ada passes Bea on lap 3 and wins, and her result row is duplicated. Two seasons later, Bea takes the lead on lap 2
# from a skater with a null name, after which the splits end. Cy's race has a null gender, so it joins to no splits.
RESULTS = [
    result(1, "Bea", 1, place="2", qual="Q", athlete_id="7", **SPRINT),
    result(2, "Ada", 2, place="1", qual="Q", **SPRINT),
    result(3, "Ada", 2, place="1", qual="Q", scraped_at=JULY, **SPRINT),
    result(4, None, 1, place="2", athlete_id="9", **LATER_SEASON_SPRINT),
    result(5, "Bea", 2, place="1.0", athlete_id="8", **LATER_SEASON_SPRINT),
    result(6, "Cy", None, place="PEN", athlete_id="8", gender=None),
]
SPLITS = [
    split(1, 1, ("1", "7.0"), ("2", "7.1"), **SPRINT),
    split(2, 2, ("1", "9.0"), ("2", "9.0"), **SPRINT),
    split(3, 3, ("2", "9.4"), ("1", "8.8"), **SPRINT),
    split(4, 4, ("2", "9.2"), ("1", "9.0"), **SPRINT),
    split(5, 5, ("2", "7.8"), ("1", "9.2"), **SPRINT),
    split(6, 3, ("1", "8.0"), ("2", "8.0"), **SPRINT),
    split(7, 1, ("1", "6.9"), ("2", "7.2"), **LATER_SEASON_SPRINT),
    split(8, 2, (None, "9.6"), ("1", "8.6"), **LATER_SEASON_SPRINT),
]
REQUESTS = [
    *[
        {
            "request_id": 1,
            "name": "Ada",
            "event": "500m",
            "start_pos": 2,
            "position_change": 1,
        }
    ]
    * 2,
    {
        "request_id": 2,
        "name": "Ada",
        "event": "500m",
        "start_pos": 2,
        "position_change": 7,
    },
    {"request_id": 3, "name": "Cy", "event": "500m"},
    {"request_id": 4, "name": "Nobody"},
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    tmp_dir = tmp_path_factory.mktemp("worked")
    extra_tables = {
        "profile_requests": REQUESTS,
        "featured_athletes": [{"name": name} for name in ("Bea", "Cy", "ada")],
    }
    return write_tables(
        tmp_dir, race_results=RESULTS, race_splits=SPLITS, **extra_tables
    )


def test_trend_charts_have_ten_bins_and_count_duplicate_results(spark, data_dir):
    bins = values(
        JOBS["athlete_trend_report"](spark, data_dir),
        "name",
        "chart",
        "subgroup",
        "bin",
        "bin_start",
        "n",
    )
    assert [row[1:] for row in bins if row[0] == "Ada" and row[-1]] == [
        ("advancing", 0, 6, 1.0, 2),
        ("first_lap", 0, 6, 2.0, 2),
        *[
            ("pass_lap", 0, 1, 2.0, 2),
            ("pass_lap", 0, 7, 3.8, 2),
            ("pass_lap", 0, 10, 4.7, 2),
        ],
        ("pass_lap", 1, 6, 3.0, 2),
        ("start_lane", 2, 6, 2.0, 2),
        ("start_time", 0, 6, 7.1, 2),
    ]
    assert sum(row[0] == "Ada" for row in bins) == 6 * 10 and not any(
        row[0] == "Cy" for row in bins
    )


def test_interval_features_treat_null_position_as_minus_one(spark, tables):
    splits = [
        split(lap, lap, (position,))
        for lap, position in enumerate(["3", "2", None, "2", "2"], 1)
    ]
    actual = values(
        JOBS["interval_features"](
            spark, tables(race_results=[result(1, place="2")], race_splits=splits)
        )
    )
    by_interval = {(start, end): features for _, start, end, *features in actual}
    assert (
        len(by_interval) == 45
        and by_interval[4, 5] == [2, 0, 0]
        and by_interval[2, 3] == [0.5, 1.5, -3]
    )
    assert by_interval[0, 2] == approx([2, (2 / 3) ** 0.5, 0.5])


def test_stddev_and_threshold_filters_flag_different_laps(spark, tables):
    results = [result(n, start_pos=1) for n in range(20)] + [result(20, start_pos=2)]
    splits = [split(1, 1, ("1", "9.0"), ("2", "30.0")), split(2, 2, (), ("1", "7.8"))]
    data_dir = tables(race_results=results, race_splits=splits)
    actual = JOBS["laptime_deviation_filter"](spark, data_dir).filter("result_id >= 19")
    expected_mean, expected_stddev = (
        approx(statistic([9.0] * 20 + [30.0])) for statistic in (mean, stdev)
    )
    assert values(actual) == [
        (19, 1, 9.0, expected_mean, expected_stddev, True, True),
        (20, 1, 30.0, expected_mean, expected_stddev, False, True),
        (20, 2, 7.8, 7.8, None, True, False),
    ]


def test_season_bests_exclude_implausible_superseded_and_duplicate_times(spark):
    def make_result(
        result_id: int, time: str, race: int, place: str = "1", **columns
    ) -> dict:
        return result(
            result_id, event="1500m", place=place, results=time, race=race, **columns
        )

    rows = [
        make_result(1, "2:30.0", 1),
        make_result(2, "2:30.0", 1),
        make_result(3, "43.87", 2),
        make_result(4, "2:10.0", 3),
    ]
    rows += [
        make_result(5, "", 3, "PEN", scraped_at=JULY),
        make_result(6, "1500.0", 1, season="2019-2020"),
    ]
    rows += [
        make_result(7, "0 days, 0:02:28.500", 1, season="2020-2021"),
        make_result(8, "148.5", 2, season="2020-2021"),
    ]
    assert values(
        finishes.compute_season_bests(make_df(spark, "race_results", rows)).drop(
            "name", "event"
        )
    ) == [
        ("2018-2019", 1, 1, 150.0, 150.0, None),
        ("2019-2020", 0, 1, None, 150.0, 0.0),
        ("2020-2021", 2, 0, 148.5, 148.5, 1.5),
    ]


def test_finish_times_are_validated_against_last_recorded_lap_for_every_event(spark):
    races = [
        ("3000m", "999.0", {1: "9.0", 27: "4:03.0"}),
        ("5000mRelay", "400.0", {1: "9.0", 45: "400.0", 50: "443.0"}),
        ("500m", "51.0", {5: "43.0", 6: "51.1"}),
        ("1000m", "90.0", {1: "14.0", 4: "42.0"}),
        ("1500m", "150.0", {14: "20.0"}),
    ]
    results = [
        result(n, event=event, place="1", results=time)
        for n, (event, time, _) in enumerate(races)
    ]
    splits = [
        split(lap, lap, ("1", "9.0", time), event=event)
        for event, _, laps in races
        for lap, time in laps.items()
    ]
    splits.append(split(99, 6, ("1", "9.0", "60.0"), event="500m"))
    actual = finishes.contradicted_finishes(
        make_df(spark, "race_results", results), make_df(spark, "race_splits", splits)
    )
    assert values(actual, "result_id", "last_lap", "gap", "finding") == [
        (0, 27, 756.0, "contradiction"),
        (1, 50, -43.0, "contradiction"),
        (3, 4, 48.0, "splits_cut_short"),
    ]
