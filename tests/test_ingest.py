"""Check that jobs which modify stored tables add the expected rows and are idempotent when rerun or resumed."""

import shutil
from collections import Counter
from datetime import datetime

import pytest

from lapwise.domain import LANE_COLUMNS, LAP_MEASURES, RACE_KEY, ROUND_KEY
from lapwise.plans import datasets
from lapwise.schemas import INPUT_TABLES, RESULTS
from lapwise.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, pick, to_records, run_sql, values
from tests.support.faults import stopping_at
from tests.support.plain_site import ReferenceSite
from tests.support.tables import (
    JULY,
    make_df,
    read_rows,
    result,
    round_key,
    split,
    stored_rounds,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir(rough_dir, tmp_path_factory):
    """Write the dirty input tables with one of the crawled rounds already stored."""
    rows = {table: read_rows(rough_dir, table) for table in INPUT_TABLES}
    crawled_page = next(
        page for page in ReferenceSite(rough_dir).reached("split") if page["gender"]
    )
    rows["race_results"].append(result(10**6, **pick(crawled_page, *ROUND_KEY)))
    return write_tables(tmp_path_factory.mktemp("ingest"), **rows)


@pytest.fixture(scope="module")
def new_rows(data_dir):
    """Return the result and split rows that ingesting the pages should add."""
    site = ReferenceSite(data_dir)
    stored_keys = stored_rounds(data_dir)
    new_pages = [page for page in site.reached() if round_key(page) not in stored_keys]
    round_pages, split_pages = (
        [page for page in new_pages if page["kind"] == kind]
        for kind in ("round", "split")
    )
    assert 0 < len(split_pages) < len(site.reached("split"))
    results = [
        {**pick(page, *ROUND_KEY), **row}
        for page in round_pages
        for row in site.athlete_lines(page)
    ]
    lap_rows = [
        {**split(0, lap, *cells), **page}
        for page in split_pages
        for lap, cells in site.lap_lines(page)
    ]
    splits = [
        {
            column: row.get(column)
            for column in ("page_id", *RACE_KEY, "lap", *LANE_COLUMNS)
        }
        for row in lap_rows
    ]
    return results, splits


def test_refresh_resumes_after_failure_and_is_idempotent(
    spark, data_dir, new_rows, out_dir, tables
):
    results = read_rows(data_dir, "race_results")
    results += [
        {**row, "result_id": 10**7 + offset} for offset, row in enumerate(new_rows[0])
    ]
    splits = read_rows(data_dir, "race_splits") + [
        {**row, "split_id": 10**7 + row["page_id"]} for row in new_rows[1]
    ]
    laptimes = to_records(
        run_sql("extract_laptimes", tables(race_results=results, race_splits=splits))
    )
    featured_names = {row["name"] for row in read_rows(data_dir, "featured_athletes")}
    expected_tables = {
        "results": results,
        "splits": splits,
        "combined": results,
        "laptimes": laptimes,
    }
    for name in ("combined", "laptimes"):
        expected_tables[f"light_{name}"] = [
            row for row in expected_tables[name] if row["name"] in featured_names
        ]
    expected = []
    for name, rows in expected_tables.items():
        athlete_counts = Counter(
            season
            for season, athlete in {(row["season"], row.get("name")) for row in rows}
            if athlete
        )
        for season, count in Counter(row["season"] for row in rows).items():
            expected.append(
                (
                    name,
                    season,
                    count,
                    None if name == "splits" else athlete_counts[season],
                )
            )

    warehouse = Warehouse(spark, out_dir)
    warehouse.splits.replace(
        make_df(spark, "race_splits", read_rows(data_dir, "race_splits"))
    )
    with stopping_at("splits"):
        datasets.refresh_all_datasets(spark, data_dir, out_dir)
    assert warehouse.results.read().count() == len(results)
    versioned_tables = (warehouse.laptimes, warehouse.laptimes_snapshot("full"))
    for table in versioned_tables:
        table.replace(spark.range(3).selectExpr("id AS result_id"))
    for previous_count in (3, len(laptimes)):
        assert values(
            datasets.refresh_all_datasets(spark, data_dir, out_dir)
        ) == sorted(expected)
        assert [table.previous().count() for table in versioned_tables] == [
            previous_count,
            previous_count,
        ]


def test_incremental_laptimes_report_and_apply_inserts_updates_and_deletes(
    spark, tables, out_dir
):
    data_dir = tables(
        race_results=[
            result(1),
            result(2, race=2),
            result(3, race=3),
            result(4, race=4, scraped_at=JULY),
        ],
        race_splits=[
            *(
                split(10 * race + lap, lap, ("1", "9.0"), race=race)
                for race in (1, 2, 3, 4)
                for lap in (1, 3)
            ),
            split(90, 2, ("2", "9.5"), scraped_at=JULY),
            split(1, 3, ("1", "0.000"), race=2, scraped_at=JULY),
        ],
    )
    changes_df = datasets.incremental_laptimes(spark, data_dir, out_dir)
    assert values(changes_df, "result_id", "lap", "change_type", *LAP_MEASURES) == [
        (1, 2, "insert", 9.5, 1, 2, -1),
        (1, 3, "update", 9.0, 2, 1, 1),
        (2, 3, "delete", 9.0, None, 1, None),
        (4, 1, "insert", 9.0, 1, 1, 0),
        (4, 3, "insert", 9.0, None, 1, None),
    ]
    table = Warehouse(spark, out_dir).laptimes
    cutoff_filters = dict.fromkeys(
        ["race_results", "race_splits"], "scraped_at < '2021-06-01'"
    )
    assert datasets.incremental_laptimes(spark, data_dir, out_dir).isEmpty()
    assert_same_rows(
        table.previous(), run_sql("extract_laptimes", data_dir, where=cutoff_filters)
    )
    assert_same_rows(table.read(), run_sql("extract_laptimes", data_dir))


def test_incremental_laptimes_match_diff_of_two_full_runs(spark, rough_dir):
    since = datetime(2021, 5, 1)
    cutoff_filters = dict.fromkeys(
        ["race_results", "race_splits"], f"scraped_at < '{since}'"
    )
    before, after = (
        {
            (lap["result_id"], lap["lap"]): pick(lap, "result_id", "lap", *LAP_MEASURES)
            for lap in to_records(snapshot)
        }
        for snapshot in (
            run_sql("extract_laptimes", rough_dir, cutoff_filters),
            run_sql("extract_laptimes", rough_dir),
        )
    )
    assert before and before.keys() < after.keys()
    changed_keys = [key for key in after if after[key] != before.get(key)]
    expected = [
        {**after[key], "change_type": "update" if key in before else "insert"}
        for key in changed_keys
    ]
    assert_same_rows(
        datasets.incremental_laptimes(spark, rough_dir, since=since), expected
    )


def test_spark_conf_selects_dataset(spark, tables, out_dir):
    data_dir = tables(
        race_results=[result(1, "Ada"), result(2, "Bea")],
        race_splits=[split(lap, lap, ("1", "9.0")) for lap in (1, 2)],
        featured_athletes=[{"name": "Ada"}],
    )
    warehouse = Warehouse(spark, out_dir)
    with pytest.raises(FileNotFoundError):
        datasets.load_dataset(warehouse)
    datasets.load_dashboard_data(spark, data_dir, out_dir)

    full = datasets.load_dataset(warehouse)
    spark.conf.set(datasets.DATASET_SETTING, "light")
    try:
        light = datasets.load_dataset(warehouse)
    finally:
        spark.conf.unset(datasets.DATASET_SETTING)
    assert (full.combined.count(), full.laptimes.count(), full.laptimes_source) == (
        2,
        4,
        "snapshot",
    )
    assert (light.combined.count(), light.laptimes.count(), light.laptimes_source) == (
        1,
        2,
        "csv",
    )
    with pytest.raises(ValueError):
        datasets.load_dataset(warehouse, "Light")

    combined_only_warehouse = Warehouse(spark)
    combined_only_warehouse.combined_csv("full").replace(full.combined)
    assert_same_rows(
        datasets.load_dataset(combined_only_warehouse).laptimes, full.laptimes
    )
