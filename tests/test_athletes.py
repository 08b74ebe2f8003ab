"""Tests for athlete metrics and dashboard rules, using inputs small enough to verify by hand."""

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from lapwise.cli import main
from lapwise.jobs import JOBS
from lapwise.operators import athletes
from lapwise.plans import dashboard
from lapwise.schemas import LAPTIMES
from tests.support.compare import assert_same_rows, to_records, run_sql, values
from tests.support.tables import JULY, read_rows, result, split


def make_lap(
    result_id, lap_number, laptime, start_position, end_position, name="Ada", **columns
):
    measures = {
        "lap": lap_number,
        "laptime": laptime,
        "lap_start_position": start_position,
        "lap_end_position": end_position,
    }
    return result(result_id, name, **{"event": "1500m", **measures, **columns})


def laptimes(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows, to_arrow_schema(LAPTIMES)))


def test_top_speed_uses_fastest_25_laps_and_treats_null_position_as_following(spark):
    rows = [make_lap(n, 2, 9.0, 1, 1) for n in range(24)] + [
        make_lap(n, 2, 10.0, 1, 1) for n in (24, 25, 26)
    ]
    rows += [
        make_lap(30, 2, 9.001, 2, 2),
        make_lap(31, 2, 9.002, 2, None),
        make_lap(32, 2, 8.0, 1, 1, name=None),
    ]
    assert values(athletes.top_speeds(laptimes(spark, rows))) == [("Ada", 9.04, 9.002)]


def test_early_pace(spark):
    rows = [
        make_lap(1, 2, 14.0, 3, 1),  # a pass with no previous lap
        make_lap(1, 3, 13.005, 1, 1),
        make_lap(2, 2, 15.0, 2, 2, race=2),
        make_lap(
            3, 2, 99.0, 4, 4, race=2
        ),  # second result for the same race; not used as the previous lap
        make_lap(3, 3, 12.5, 4, 1, race=2),
        make_lap(4, 2, 15.0, 2, 2, race=3),
        make_lap(4, 4, 12.0, 2, 1, race=3),  # lap 3 is missing
        make_lap(5, 4, 15.0, 2, 2, name="Bea"),
        make_lap(5, 5, 12.0, 2, 1, name="Bea"),  # past the early-lap cutoff
    ]
    assert values(athletes.compute_early_pace(laptimes(spark, rows))) == [
        ("Ada", 3, 1, 2.5, 13.0),
        ("Bea", 0, 0, 0.0, None),
    ]


def test_start_time_at_iqr_bound_is_not_an_outlier(spark):
    start_times = {"Ada": [6.8, 6.9, 7.0, 7.1, 7.4], "Bea": [6.8, 6.9, 7.0, 7.1, 7.401]}
    rows = [
        make_lap(0, 1, time, 1, 1, name, event="500m")
        for name, times in start_times.items()
        for time in times
    ]
    actual = values(
        athletes.compute_robust_start_speeds(laptimes(spark, rows)),
        "name",
        "outliers",
        "q1",
        "q3",
        "robust_mean",
    )
    assert actual == [("Ada", 0, 6.9, 7.1, 7.04), ("Bea", 1, 6.9, 7.1, 6.95)]


def test_requests_fall_back_to_defaults_for_unavailable_options(spark, tables):
    request_params = [
        (None, "Ada", "1000m", 2, -1),
        ("light", "Ada", "500m", 3, 5),
        ("full", "Bea", None, None, None),
        ("light", "Bea", "All", 1, 1),
        ("Light", "Ada", "All", 1, 1),
        ("full", "Team", "All", 1, 1),
        ("full", None, "All", 1, 1),
    ]
    columns = ("dataset", "name", "event", "start_pos", "position_change")
    requests = [
        {"request_id": n, "requested_at": JULY, **dict(zip(columns, row))}
        for n, row in enumerate(request_params)
    ]
    results = [
        result(1, "Ada", 2),
        result(2, "Bea", None),
        result(3, "Team", event="3000mRelay"),
        result(4, None),
    ]
    data_dir = tables(
        race_results=results,
        race_splits=[split(1, 1, (), ("3", "9.0")), split(2, 2)],
        profile_requests=requests + requests[:1],
        featured_athletes=[{"name": "Ada"}],
    )
    resolved_df = dashboard.resolve_profile_requests(spark, data_dir)
    assert values(resolved_df, "request_id", "found", *columns[2:]) == [
        (0, True, "1000m", 2, -1),
        (1, True, "All", 1, 1),
        (2, True, "All", 1, 1),
        *((request_id, False, None, None, None) for request_id in (3, 4, 5, 6)),
    ]


@pytest.mark.parametrize("job", ["athlete_profile", "first_lap_position_hist"])
def test_single_athlete_run_matches_filtered_full_run(spark, rough_dir, job):
    all_rows = to_records(run_sql(job, rough_dir))
    name = min(row["name"] for row in all_rows)
    assert_same_rows(
        JOBS[job](spark, rough_dir, name=name),
        [row for row in all_rows if row["name"] == name],
    )


def test_published_profiles_match_profiles_from_raw_tables(
    spark, rough_dir, tables, out_dir, tmp_path
):
    raw_tables = {
        table: read_rows(rough_dir, table)
        for table in ("race_results", "race_splits", "featured_athletes")
    }
    names = {row["name"] for row in raw_tables["race_results"]}
    requests = [
        {"name": name, **selection}
        for name in names
        for selection in dashboard.STANDARD_SELECTIONS
    ]
    data_dir = tables(
        **raw_tables,
        profile_requests=[
            {"request_id": n, **request} for n, request in enumerate(requests)
        ],
    )
    expected = []
    for dataset in ("full", "light"):
        profiles = run_sql(
            "answer_profile_requests",
            data_dir,
            {"profile_requests": f"dataset = '{dataset}'"},
        )
        expected += [
            {"dataset": dataset, **row}
            for row in to_records(profiles.drop(["requests"]))
        ]
    assert_same_rows(
        dashboard.serve_published_profiles(spark, data_dir, out_dir), expected
    )

    name = expected[-1]["name"]
    save_path = str(tmp_path / "one")
    main(
        [
            "published_profiles",
            out_dir,
            "--dataset",
            "light",
            "--name",
            name,
            "--start-pos",
            "99",
            "--save",
            save_path,
        ]
    )
    athlete_rows = [
        row for row in expected if (row["dataset"], row["name"]) == ("light", name)
    ]
    assert_same_rows(spark.read.parquet(save_path), athlete_rows)
