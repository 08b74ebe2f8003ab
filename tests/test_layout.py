"""Tests that storage layout reduces scan and shuffle costs without changing query results."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from lapwise.cli import main
from lapwise.jobs import JOBS
from lapwise.operators import bloom, laps
from lapwise.plans import athletes, dashboard, datasets, layout
from lapwise.sources.clustering import BY_ROUND, PAGE_ROWS, build_pushdown_filter
from lapwise.sources.tables import Inputs
from lapwise.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, run_sql, values
from tests.support.costs import (
    listed_folders,
    physical_plan,
    count_scanned_rows,
    shuffled_by_writes,
)
from tests.support.faults import stopping_at
from tests.support.tables import make_df, make_heats, read_rows, result, split


@pytest.fixture(scope="module")
def published(spark, medium_dir, tmp_path_factory) -> str:
    """Publish the medium tables with as many directories and files as a larger dataset would have."""
    session = spark.newSession()
    warehouse_dir = str(tmp_path_factory.mktemp("published"))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    with patch(
        "lapwise.sources.name_buckets.BUCKET_ROWS",
        len(read_rows(medium_dir, "race_results")) // 3,
    ):
        datasets.publish_datasets(
            Inputs(session, medium_dir), Warehouse(session, warehouse_dir)
        )
    return warehouse_dir


@pytest.mark.parametrize("job", [dashboard.published_races, dashboard.published_laps])
def test_athlete_lookup_scans_small_fraction_of_published_rows(spark, published, job):
    all_athletes_df = job(spark, published)
    counts = values(all_athletes_df.groupBy("name").count(), "count", "name")
    total = sum(count for count, _ in counts)
    assert (
        len(listed_folders(all_athletes_df)) == 4
        and len(all_athletes_df.inputFiles()) >= 16
    )
    for count, name in counts[len(counts) // 4 :: len(counts) // 3]:
        athlete_df = job(spark, published, name=name)
        assert len(listed_folders(athlete_df)) == 1
        assert count <= count_scanned_rows(athlete_df) <= min(count + 2000, total / 5)
        assert len(athlete_df.collect()) == count
        # This name is within every file's min/max range, so only Bloom filters can rule it out.
        assert count_scanned_rows(job(spark, published, name=f"{name}?")) == 0


def test_athlete_profile_is_served_from_snapshots_only(spark, medium_dir, published):
    selection = dashboard.STANDARD_SELECTIONS[0]
    name = read_rows(medium_dir, "featured_athletes")[0]["name"]
    for csv_path in Path(published, "full", "combined").rglob("*.csv"):
        csv_path.write_text("corrupted on purpose")
    athlete_filter = {"race_results": "name = '{}'".format(name.replace("'", "''"))}
    reference_rows = run_sql(
        "serve_published_profiles", medium_dir, athlete_filter
    ).to_pylist()
    expected = [row for row in reference_rows if row["dataset"] == "full"]
    assert len(expected) > 5
    assert_same_rows(
        dashboard.published_profiles(spark, published, name=name, **selection), expected
    )


def test_multi_athlete_lookup_prunes_pages_and_returns_matching_profiles(
    spark, medium_dir, published, tmp_path
):
    all_profiles = sorted(
        run_sql("athlete_profile", medium_dir).to_pylist(), key=lambda row: row["name"]
    )
    selected_profiles = all_profiles[:: len(all_profiles) // 2][:2]
    names = [row["name"] for row in selected_profiles] * 2 + ["Nobody"]
    filtered_df, full_df = (
        datasets.load_dataset(Warehouse(spark, published), "full", name_filter).laptimes
        for name_filter in (names, None)
    )
    assert (
        len(listed_folders(filtered_df)) <= 3
        and filtered_df.count() <= count_scanned_rows(filtered_df) < full_df.count() / 5
    )
    main(
        [
            "compare_athletes",
            published,
            "--names",
            *names,
            "--save",
            str(tmp_path / "heat"),
        ]
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "heat")), selected_profiles)
    assert (
        datasets.load_dataset(
            Warehouse(spark, published), "full", []
        ).laptimes.collect()
        == []
    )


def test_featured_athlete_lookup_in_light_dataset_reads_only_parquet(
    spark, medium_dir, published
):
    name = read_rows(medium_dir, "featured_athletes")[0]["name"]
    for job in (dashboard.published_races, dashboard.published_laps):
        light_df = job(spark, published, "light", name)
        assert {Path(file).suffix for file in light_df.inputFiles()} == {
            ".parquet"
        } and not light_df.isEmpty()
        assert_same_rows(light_df, job(spark, published, "full", name))


def test_lookup_finds_edge_case_names_across_commits_of_different_sizes(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr("lapwise.sources.name_buckets.BUCKET_ROWS", 2)
    names = ["", "a/b=c{*}", "Žör\N{ICE SKATE}" * 2000, "Ada", "ada"]
    store = Warehouse(spark, out_dir).races_snapshot("full")
    assert store.read("Ada").collect() == []
    for rows in (
        [],
        [result(9, "Ada")],
        [result(n, name) for n, name in enumerate([*names, None])],
    ):
        store.append(make_df(spark, "race_results", rows))
    assert [values(store.read(name), "result_id") for name in names] == [
        [(0,)],
        [(1,)],
        [(2,)],
        [(3,), (9,)],
        [(4,)],
    ]
    assert (
        store.read().count() == 7
        and store.read("Nobody").schema == store.read().schema == store.schema
    )


def test_skewed_name_is_written_by_multiple_tasks(spark, out_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20KB")
    name_expr = "if(id % 9 = 0, string(id), 'Ada') AS name"
    skewed_df = session.range(60_000, numPartitions=8).selectExpr(
        "id AS result_id", name_expr
    )
    stored_df = Warehouse(session, out_dir).races_snapshot("full").replace(skewed_df)
    assert (
        max(values(stored_df.groupBy(F.input_file_name()).count(), "count"))[0] < 15_000
    )


def test_pushdown_filter_skips_other_rounds_of_large_competition(
    spark, out_dir, monkeypatch
):
    league_df = spark.range(60_000).selectExpr(
        "id AS result_id",
        "if(id % 3 = 0, string(id), 'League') AS competition",
        "concat('Leg', id % 500) AS round",
    )
    stored_df = (
        Warehouse(spark, out_dir)
        .live_log("league", league_df.schema.toNullable(), BY_ROUND)
        .append(league_df)
    )
    round_df = stored_df.filter(
        build_pushdown_filter(BY_ROUND, league_df.filter("result_id = 1"))
    )
    assert round_df.count() == 80 and count_scanned_rows(round_df) <= 2 * PAGE_ROWS

    # With too many rounds to push down, the filter falls back to competitions.
    monkeypatch.setattr("lapwise.sources.clustering.MAX_PUSHED_VALUES", 3)
    assert (
        stored_df.filter(
            build_pushdown_filter(BY_ROUND, league_df.filter("result_id IN (1, 2, 4)"))
        ).count()
        == 40_000
    )
    assert (
        stored_df.filter(build_pushdown_filter(BY_ROUND, league_df.limit(0))).count()
        == 0
    )


def test_bucketed_join_avoids_shuffle_across_sessions(spark, rough_dir, out_dir):
    assert "Exchange" not in physical_plan(
        layout.bucketed_laptimes(spark, rough_dir, out_dir, buckets=3)
    )
    assert spark.catalog.listTables() == []

    new_session = spark.newSession()
    combined_df = datasets.combine_results_with_splits(new_session, out_dir)
    assert (
        "Exchange" not in physical_plan(combined_df)
        and len(combined_df.inputFiles()) == 6
    )
    assert_same_rows(combined_df, run_sql("combine_results_with_splits", rough_dir))
    for operator in (laps.first_laps, laps.last_laps, laps.lap_series, laps.lap_cells):
        assert "Exchange" not in physical_plan(
            joined_df := Inputs(new_session, out_dir).by_race(operator)
        )
        assert_same_rows(joined_df, Inputs(new_session, rough_dir).by_race(operator))
    assert_same_rows(
        athletes.athlete_profile(new_session, out_dir),
        run_sql("athlete_profile", rough_dir),
    )


def test_only_skewed_races_are_shuffled_and_results_are_unchanged(
    spark, rough_dir, out_dir, monkeypatch
):
    monkeypatch.setattr(laps, "MAX_RACE_ROWS", 22)
    layout.bucketed_laptimes(spark, rough_dir, out_dir, buckets=3)
    union_plan = (
        datasets.combine_results_with_splits(spark, out_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .initialPlan()
    )
    bucketed_plan, skewed_plan = (
        union_plan.children().apply(side).toString() for side in (0, 1)
    )
    assert (
        "Bucketed: true" in bucketed_plan
        and "Exchange" not in bucketed_plan
        and "Exchange" in skewed_plan
    )
    for job in (
        "combine_results_with_splits",
        "athlete_profile",
        "start_lane_advantage",
        "finish_time_audit",
    ):
        assert_same_rows(JOBS[job](spark, out_dir), run_sql(job, rough_dir))

    name = read_rows(rough_dir, "featured_athletes")[0]["name"]
    expected = [
        row
        for row in run_sql("fastest_laps_top25", rough_dir).to_pylist()
        if row["name"] == name
    ]
    assert_same_rows(athletes.fastest_laps_top25(spark, out_dir, name), expected)


def test_appending_batch_to_buckets_avoids_rewrite_and_join_shuffle(
    spark, rough_dir, tables, out_dir
):
    # Nearly every race has rows in both segments.
    inputs = Inputs(spark, rough_dir)
    buckets = Warehouse(spark, out_dir).race_buckets
    buckets.replace(
        inputs.results.filter("result_id % 2 = 0"),
        inputs.splits.filter("split_id % 2 = 0"),
        buckets=3,
    )
    existing_files = set(buckets.joined(laps.laptimes).inputFiles())
    batch_dir = tables(
        race_results=[
            row for row in read_rows(rough_dir, "race_results") if row["result_id"] % 2
        ],
        race_splits=[
            row for row in read_rows(rough_dir, "race_splits") if row["split_id"] % 2
        ],
    )
    with stopping_at("layout"):
        layout.add_to_buckets(spark, batch_dir, out_dir, "later")
    for _ in range(2):
        affected_df = layout.add_to_buckets(spark, batch_dir, out_dir, "later")

    stored_inputs = Inputs(spark, out_dir)
    joined_df = laps.laptimes(stored_inputs.results, stored_inputs.splits).drop(
        "scraped_at"
    )
    assert "Exchange" not in physical_plan(joined_df) and existing_files < set(
        joined_df.inputFiles()
    )
    assert_same_rows(joined_df, run_sql("extract_laptimes", rough_dir))
    assert_same_rows(
        *(df.filter("result_id % 2 = 1") for df in (affected_df, joined_df))
    )
    assert_same_rows(
        athletes.athlete_profile(spark, out_dir), run_sql("athlete_profile", rough_dir)
    )


def test_race_skewed_by_appends_moves_entirely_out_of_buckets(
    spark, out_dir, monkeypatch
):
    def make_batch(result_ids: range, lap: int) -> list:
        results = [result(n, race=1 if n else 2) for n in result_ids]
        return [
            make_df(spark, "race_results", results),
            make_df(spark, "race_splits", [split(lap, lap, ("1", "9.0"))]),
        ]

    monkeypatch.setattr(laps, "MAX_RACE_ROWS", 5)
    buckets = Warehouse(spark, out_dir).race_buckets
    buckets.replace(*make_batch(range(3), lap=1), buckets=2)
    buckets.append(*make_batch(range(3, 8), lap=2), "crowding")
    assert buckets.expired() == []
    buckets.append(*make_batch(range(8, 9), lap=3), "further")
    assert len(buckets.expired()) == 1
    assert values(
        buckets.read("race_results").filter(~F.input_file_name().contains("/crowded_")),
        "result_id",
    ) == [(0,)]
    actual = values(buckets.joined(laps.laptimes), "result_id", "lap")
    assert actual == [
        (result_id, lap) for result_id in range(1, 9) for lap in (1, 2, 3)
    ]


def test_empty_tables_can_be_bucketed_and_old_versions_expire(spark, tables, out_dir):
    inputs = Inputs(spark, tables())
    buckets = Warehouse(spark, out_dir).race_buckets
    with pytest.raises(FileNotFoundError):
        buckets.read("race_results")
    for _ in range(3):
        buckets.replace(inputs.results, inputs.splits, buckets=2)
    assert buckets.joined(laps.laptimes).collect() == [] and len(buckets.expired()) == 1


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    num_words = bloom.required_word_count(16_000)
    partial_filters = [
        bloom.build_bloom_filter(spark.range(start, start + 8000), ["id"], num_words)
        for start in (0, 8000)
    ]
    matched_df = bloom.probe_bloom_filter(
        spark.range(116_000),
        bloom.united(partial_filters[0].union(partial_filters[1])),
        ["id"],
        num_words,
    )
    false_positives, true_positives = (
        count
        for _, count in values(
            matched_df.groupBy((F.col("id") < 16_000).alias("is_own")).count()
        )
    )
    assert true_positives == 16_000 and false_positives < 500


def test_round_index_catches_up_after_appends_failures_and_replacements(
    spark, out_dir, monkeypatch
):
    def make_rounds_df(*round_ids: int):
        return make_df(
            spark,
            "race_results",
            [
                result(n, competition=f"Cup {n % 7}", round=f"Heat{n}")
                for n in round_ids
            ],
        )

    def get_indexed_ids() -> list[int]:
        return [
            n
            for (n,) in values(
                index.entries_for(make_rounds_df(*range(300))), "result_id"
            )
        ]

    # An overloaded Bloom filter yields many false positives, which the index entries must then rule out.
    monkeypatch.setattr(bloom, "KEYS_PER_WORD", 50)
    index = Warehouse(spark, out_dir).round_index
    index.store.replace(make_rounds_df(*range(40)))
    index.catch_up()
    index.store.append(make_rounds_df(40, 41))
    with stopping_at("filter"):
        index.catch_up()
    with pytest.raises(RuntimeError, match="behind"):
        get_indexed_ids()
    index.catch_up()
    assert get_indexed_ids() == list(range(42))

    index.store.append(make_rounds_df(*range(42, 120)))
    index.catch_up()
    assert get_indexed_ids() == list(range(120))
    index.store.replace(make_rounds_df(7, 200))
    index.catch_up()
    assert get_indexed_ids() == [7, 200]


def test_cli_lists_expired_folders_without_deleting_them(spark, out_dir, tmp_path):
    warehouse = Warehouse(spark, out_dir)
    for _ in range(3):
        for table in (warehouse.laptimes, warehouse.laptimes_snapshot("full")):
            table.replace(spark.range(1).selectExpr("id AS result_id"))
    main(["expired_folders", out_dir, "--save", str(tmp_path / "list")])
    expired = values(spark.read.parquet(str(tmp_path / "list")))
    assert [path.split(out_dir)[1] for path, size in expired if size] == [
        "/full/laptimes_snapshot/00000001-replace",
        "/laptimes/00000001-replace",
    ]
    assert all(Path(path.removeprefix("file:")).exists() for path, _ in expired)


def test_saved_forests_retain_one_previous_version(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    for version in "abc":
        Path(out_dir, f"models/forests-{version}").mkdir(parents=True)
        warehouse.saved_forests.replace(
            spark.sql(f"SELECT 'models/forests-{version}' AS folder")
        )
    expired = [path.split("/models/")[1] for path in warehouse.expired()]
    assert expired == ["forests-a", "place_forests/00000001-replace"]


def test_publish_shuffles_elapsed_times_only_for_join(spark, tables, out_dir):
    inputs = Inputs(spark, tables(**make_heats(2, elapsed="0" * 10_000)))
    with shuffled_by_writes(spark, "dataSize") as shuffle_bytes:
        datasets.publish_datasets(inputs, Warehouse(spark, out_dir))
    assert sum(shuffle_bytes) < 1.1 * 2 * 9 * 6 * 10_000
