"""Tests of histograms, quantiles and nearest-neighbour search against NumPy and known results."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from lapwise.operators.histograms import discrete_histogram, histogram
from lapwise.operators.neighbours import nearest_neighbours
from lapwise.operators.quantiles import DEFAULT_QUANTILES, exact_quantiles, value_counts
from lapwise.plans import field, rivals
from tests.support.compare import to_records, run_sql, values


def make_grouped_df(spark, groups: dict):
    rows = [
        {"group": group, "value": value}
        for group, samples in groups.items()
        for value in samples
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            rows, pa.schema({"group": pa.string(), "value": pa.float64()})
        )
    )


def counts_by_group(bins_df) -> dict:
    return (
        bins_df.toPandas().sort_values("bin").groupby("group").n.apply(list).to_dict()
    )


def test_automatic_bins(spark):
    groups = {
        "none": [None],
        "equal": [7.5, 7.5],
        "on an edge": [6.1, 6.2, 6.4],
        "no spread between quartiles": [1, 1, 1, 1, 1, 1, 1, 5],
        "a whole number of widths": [0, 1, 1, 1, 2, 2, 2, 6],
    }
    bins_df = histogram(make_grouped_df(spark, groups), ["group"])
    assert counts_by_group(bins_df) == {
        "equal": [2],
        "on an edge": [1, 1, 1],
        "no spread between quartiles": [7, 0, 0, 1],
        "a whole number of widths": [1, 3, 3, 0, 0, 1],
    }
    assert values(bins_df.where("group = 'equal'"), "bin_start", "bin_end") == [
        (7.0, 8.0)
    ]


def test_ten_bins_match_numpy(spark):
    rng = np.random.default_rng(1)
    groups = {"normal": rng.normal(7, 1, 500).round(6).tolist(), "one": [3.0]}
    expected = {
        group: np.histogram(samples, 10)[0].tolist()
        for group, samples in groups.items()
    }
    assert (
        counts_by_group(histogram(make_grouped_df(spark, groups), ["group"], 10))
        == expected
    )


def test_discrete_histogram_includes_empty_bins(spark):
    bins_df = discrete_histogram(
        make_grouped_df(spark, {"a": [1, 1, 1, 4, None]}), ["group"]
    )
    assert values(bins_df, "bin", "bin_start", "probability") == [
        (1, 0.5, 0.75),
        (2, 1.5, 0),
        (3, 2.5, 0),
        (4, 3.5, 0.25),
    ]


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(2)
    groups = {
        "continuous": rng.normal(0, 50, 5000).tolist(),
        "one band": (9 + rng.random(300) / 1e6).tolist(),
        "repeats": rng.integers(1, 4, 101).tolist(),
        "far apart": [-1e300, 1.0],
        None: [2.5],
    }
    quantiles_df = exact_quantiles(
        value_counts(make_grouped_df(spark, groups), ["group"]),
        ["group"],
        DEFAULT_QUANTILES,
    )
    assert {
        group: (total, quantiles) for group, total, *quantiles in values(quantiles_df)
    } == {
        group: (
            len(samples),
            pytest.approx(
                np.quantile(samples, list(DEFAULT_QUANTILES.values())), rel=1e-12
            ),
        )
        for group, samples in groups.items()
    }


def test_ten_million_bins_are_distributed_across_partitions(spark):
    bins_df = discrete_histogram(
        make_grouped_df(spark, {"a": [1, 10_000_000]}), ["group"]
    )
    partition_stats = (
        bins_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("bins"), F.sum("bin").alias("sum"))
        .toPandas()
    )
    assert (partition_stats.bins.sum(), partition_stats["sum"].sum()) == (
        10_000_000,
        5_000_000 * 10_000_001,
    )
    assert partition_stats.bins.max() < 3_000_000


def test_too_many_bins_error_includes_group_name(spark):
    with pytest.raises(Exception, match="Too many bins.*Ada"):
        histogram(
            make_grouped_df(spark, {"Ada": [-1e9, 7.0, 7.01, 7.02, 7.03, 7.04]}),
            ["group"],
        ).collect()


def test_approximate_neighbours_have_high_recall(spark):
    rng = np.random.default_rng(5)
    points = np.vstack([rng.random((2000, 4)), np.zeros((9, 4)), np.ones((4, 4))])
    groups = ["w"] * 2009 + [None] * 3 + ["m"]
    points_df = spark.createDataFrame(
        pa.table(
            {"name": range(len(points)), "gender": groups, "point": points.tolist()}
        )
    )
    actual = nearest_neighbours(
        points_df, "gender", 4, 5, exact=False, stretch=50
    ).toPandas()
    actual = actual.sort_values(["name", "neighbour_rank"])
    assert (
        actual.groupby("name").neighbour_rank.apply(list).tolist()
        == [[1, 2, 3, 4, 5]] * 2009 + [[1, 2]] * 3
    )
    assert np.allclose(
        actual.distance,
        np.linalg.norm(points[actual.name] - points[actual.neighbour], axis=1),
    )
    kth_distances = np.array(
        [np.sort(np.linalg.norm(points[:2009] - point, axis=1))[5] for point in points]
    )
    assert (actual.distance <= kth_distances[actual.name] + 1e-9).mean() > 0.98


def test_exact_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(6)
    dense_cluster = 0.5 + rng.random((300, 4)) * 1e-6
    lattice = rng.integers(0, 3, (300, 4)) / 2
    points = np.vstack(
        [
            rng.random((400, 4)),
            dense_cluster,
            lattice,
            np.zeros((500, 4)),
            np.ones((3, 4)),
        ]
    )
    groups = ["w"] * 1500 + [None] * 2 + ["m"]
    points_df = spark.createDataFrame(
        pa.table(
            {"name": range(len(points)), "gender": groups, "point": points.tolist()}
        )
    )
    distances = np.linalg.norm(points[:1500, None] - points[:1500], axis=2) + np.diag(
        [np.inf] * 1500
    )
    nearest_indices = distances.argsort(axis=1, kind="stable")[:, :5]
    expected = [
        (name, rank + 1, neighbour)
        for (name, rank), neighbour in np.ndenumerate(nearest_indices)
    ]
    neighbours_df = nearest_neighbours(points_df, "gender", 4, 5, curves=1, reach=5)
    assert values(neighbours_df, "name", "neighbour_rank", "neighbour") == [
        *expected,
        (1500, 1, 1501),
        (1501, 1, 1500),
    ]


def test_similar_athletes_are_nearest_neighbours_by_share_faster(spark, small_dir):
    shares = run_sql("athlete_vs_field", small_dir).to_pandas()
    shares = shares.pivot(
        index=["gender", "name"], columns="metric", values="share_faster"
    )
    expected = [
        (name, rank, pytest.approx(distance))
        for _, field_shares in shares.dropna().groupby("gender", dropna=False)
        for (_, name), athlete_shares in field_shares.iterrows()
        for rank, distance in enumerate(
            np.sort(np.linalg.norm(field_shares - athlete_shares, axis=1))[1:6], 1
        )
    ]
    actual = values(
        rivals.similar_athletes(spark, small_dir), "name", "neighbour_rank", "distance"
    )
    assert actual and actual == sorted(expected, key=lambda row: row[:2])


def test_approximate_laptime_quantiles_are_within_one_percent_rank_error(
    spark, medium_dir
):
    groups = {}
    for lap in to_records(
        run_sql("extract_laptimes", medium_dir).select(
            ["event", "gender", "lap", "laptime"]
        )
    ):
        groups.setdefault((lap["event"], lap["gender"], lap["lap"]), []).append(
            lap["laptime"]
        )
    actual = to_records(field.approx_laptime_quantiles(spark, medium_dir))
    assert len(actual) == len(groups)
    for row in actual:
        times = np.array(groups[row["event"], row["gender"], row["lap"]])
        assert row["laps"] == len(times)
        for name, fraction in DEFAULT_QUANTILES.items():
            assert (times < row[name]).sum() <= (fraction + 0.01) * len(times) + 1
            assert (times <= row[name]).sum() >= (fraction - 0.01) * len(times) - 1
