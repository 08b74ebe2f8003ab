"""Check that corrections fully retract superseded data, regardless of how the scrapes are batched."""

from datetime import datetime
from functools import partial

import pytest

from lapwise.cli import main
from lapwise.operators import ledger, merging
from lapwise.plans.corrections import (
    _read_balances_after_batches,
    apply_scrapes,
    athlete_ledger,
    changed_figures,
    corrected_profiles,
    reconcile_ledger,
)
from lapwise.sources.tables import Inputs
from lapwise.sources.warehouse import Warehouse
from lapwise.streaming.profiles import stream_corrected_profiles
from tests.support.compare import assert_same_rows, values
from tests.support.costs import (
    listed_folders,
    count_scanned_rows,
    get_shuffle_metric,
    shuffled_by_writes,
    without_broadcasts,
)
from tests.support.faults import stopping_at
from tests.support.tables import JULY, make_df, make_heats, result, split, write_tables


@pytest.fixture
def warehouse(spark, out_dir):
    return Warehouse(spark, out_dir)


def test_jury_correction_retracts_laps_places_and_athletes(
    spark, warehouse, out_dir, tmp_path, monkeypatch
):
    # Ada leads 26 laps: the first in 8 seconds, the last in 14 and all others in 9.
    times = ["8.0", *["9.0"] * 24, "14.0"]
    april_splits = [
        split(lap, lap, ("1", time), ("2", "10.0")) for lap, time in enumerate(times, 1)
    ]
    results = [
        result(1, "Ada", place="1", qual="Q"),
        result(2, "Bea", 2, place="2", qual="Q"),
    ]
    apply_scrapes(
        warehouse,
        make_df(spark, "race_results", results),
        make_df(spark, "race_splits", april_splits),
        "april",
    )

    # The jury removes Bea and the first lap. The same batch includes a late-arriving scrape older than all others.
    july_splits = [
        {**row, "split_id": 100 + row["lap"], "scraped_at": JULY}
        for row in april_splits[1:]
    ]
    results = [
        result(3, "Ada", place="2", qual="q", scraped_at=JULY),
        result(4, "Cy", scraped_at=datetime(2021, 1, 1)),
    ]
    batch_dir = write_tables(
        tmp_path / "july", race_results=results, race_splits=july_splits
    )
    changes_path = str(tmp_path / "changes")
    main(
        [
            "apply_corrections",
            batch_dir,
            "--out-dir",
            out_dir,
            "--delivery",
            "july",
            "--save",
            changes_path,
        ]
    )
    assert values(spark.read.parquet(changes_path).filter("name != 'Ada'")) == [
        ("Bea", 0, 1 + 1 + 26 + 26)
    ]

    profiles_df = corrected_profiles(
        spark, out_dir, event="1000m", start_pos=2, position_change=0
    )
    assert values(
        profiles_df.filter("value > 0"),
        "name",
        "start_pos",
        "metric",
        "bin_start",
        "value",
    )[:3] == [
        ("Ada", 1, "advancing_place_hist", 1.5, 1.0),
        ("Ada", 1, "fastest_leading", None, 9.2),
        ("Ada", 1, "likely_lap_to_pass", 3.0, 4.0),
    ]
    assert values(athlete_ledger(warehouse).read().select("name").distinct()) == [
        ("Ada",)
    ]

    # Cover both predicate pushdown on athlete names and the fallback used when there are too many names.
    for max_pushed_values in (2, 1):
        monkeypatch.setattr(
            "lapwise.plans.corrections.MAX_PUSHED_VALUES", max_pushed_values
        )
        assert values(
            changed_figures(spark, out_dir).filter("metric LIKE 'fastest%'")
        ) == [
            ("Ada", "fastest_leading", 8.96, 9.2),
            ("Bea", "fastest_following", 10.0, None),
        ]


def test_arbitrary_and_interrupted_batches_match_full_recompute(
    spark, rough_dir, warehouse, monkeypatch
):
    monkeypatch.setattr("lapwise.sources.store.WRITES_PER_COMPACTION", 2)
    inputs = Inputs(spark, rough_dir)

    def apply_batch(index: int) -> None:
        batch = inputs.results.filter(f"result_id % 3 = {index}"), inputs.splits.filter(
            f"split_id % 3 = {index}"
        )
        apply_scrapes(warehouse, *batch, f"third-{index}")

    apply_batch(0)
    with stopping_at("valid_splits"):
        apply_batch(1)
    with pytest.raises(RuntimeError, match="third-1 was stopped"):
        apply_batch(2)
    with pytest.raises(RuntimeError, match="third-1 was stopped"):
        reconcile_ledger(spark, warehouse.path)
    for index in (1, 2, 0):
        apply_batch(index)

    latest_dfs = merging.latest_scrapes(inputs.results), merging.latest_scrapes(
        inputs.splits, "split_id"
    )
    assert_same_rows(
        athlete_ledger(warehouse).read(), ledger.balance(ledger.entries(*latest_dfs))
    )


def test_single_athlete_lookup_prunes_ledger_partitions(
    spark, medium_dir, warehouse, out_dir, monkeypatch
):
    monkeypatch.setattr("lapwise.sources.name_buckets.BUCKET_ROWS", 20_000)
    inputs = Inputs(spark, medium_dir)
    ledger_table = athlete_ledger(warehouse)
    stored_df = ledger_table.append(ledger.entries(inputs.results, inputs.splits))
    name = values(
        stored_df.filter("tally = 'early'").groupBy("name").count(), "count", "name"
    )[0][1]
    assert (
        len(listed_folders(ledger_table.read(name)))
        == 1
        < len(listed_folders(stored_df))
    )
    assert count_scanned_rows(ledger_table.read(name)) < stored_df.count() / 20
    assert values(
        corrected_profiles(spark, out_dir, name).select("name").distinct()
    ) == [(name,)]


def test_reconcile_appends_adjustments_after_rule_change(
    spark, warehouse, out_dir, monkeypatch
):
    split_rows = [
        split(lap, lap, ("1", time)) for lap, time in enumerate(["7.9", "9.0"], 1)
    ]
    apply_scrapes(
        warehouse,
        make_df(spark, "race_results", [result(1)]),
        make_df(spark, "race_splits", split_rows),
        "april",
    )
    monkeypatch.setattr("lapwise.operators.laps.IMPLAUSIBLE_LAPTIME", 8.0)
    adjustments_df = reconcile_ledger(spark, out_dir)
    assert values(adjustments_df, "tally", "laptime", "n") == [
        ("moves", None, -1),
        ("speeds", 7.9, -1),
    ]
    assert (
        reconcile_ledger(spark, out_dir).collect() == []
        and len(athlete_ledger(warehouse).commits()) == 2
    )


def test_batch_shuffles_fewer_rows_than_lap_count(spark, tables, out_dir):
    session = without_broadcasts(spark)
    inputs = Inputs(session, tables(**make_heats(10, laps=20)))
    with shuffled_by_writes(session) as shuffle_row_counts:
        apply_scrapes(
            Warehouse(session, out_dir), inputs.results, inputs.splits, "april"
        )
    assert sum(shuffle_row_counts) < 10 * 20 * 6


def test_selective_race_cleanup_removes_all_duplicates_and_stale_scrapes(
    spark, rough_dir
):
    inputs = Inputs(without_broadcasts(spark), rough_dir)
    for df, key_column in ((inputs.results, "start_pos"), (inputs.splits, "lap")):
        keep_latest = partial(merging.latest_scrapes, id_column=df.columns[0])
        cleaned_df = merging.apply_race_cleanup(df, keep_latest, key_column)
        assert get_shuffle_metric(cleaned_df) == 0
        assert_same_rows(cleaned_df, keep_latest(df))


def test_skew_handling_preserves_ledger_entries(spark, rough_dir, monkeypatch):
    inputs = Inputs(spark, rough_dir)
    expected = ledger.entries(inputs.results, inputs.splits).toArrow()
    monkeypatch.setattr("lapwise.operators.tallies.RESULTS_PER_TASK", 100)
    assert_same_rows(ledger.entries(inputs.results, inputs.splits), expected)


def test_multi_batch_balances_shuffle_each_entry_once(spark, warehouse):
    ledger_table = athlete_ledger(warehouse)
    batches = {"april": (100, 1), "may": (10, -1), "june": (20, 1)}
    for batch, (num_laps, n) in batches.items():
        entry_exprs = (
            "'Ada' AS name",
            "'speeds' AS tally",
            "9D + id AS laptime",
            f"{n}L AS n",
        )
        ledger_table.append(spark.range(num_laps).selectExpr(*entry_exprs), batch)
    with shuffled_by_writes(spark) as shuffle_row_counts:
        balances = _read_balances_after_batches(ledger_table, ["may", "june"])
    assert shuffle_row_counts == [130]
    for batch, balance_df in balances.items():
        assert_same_rows(balance_df.to(ledger.LEDGER_SCHEMA), ledger_table.as_of(batch))


def test_stream_appends_ledger_entries_without_shuffling_laps(
    spark, tables, out_dir, monkeypatch
):
    monkeypatch.setattr(
        "lapwise.streaming.profiles.corrected_profiles",
        lambda session, path: session.range(0),
    )
    with shuffled_by_writes(spark) as shuffle_row_counts:
        stream_corrected_profiles(spark, tables(**make_heats(10, laps=20)), out_dir)
    speed_entries_df = (
        athlete_ledger(Warehouse(spark, out_dir)).read().filter("tally = 'speeds'")
    )
    assert sum(shuffle_row_counts) < speed_entries_df.count() == 10 * 20 * 6
