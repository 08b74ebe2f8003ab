"""Test that streaming jobs match batch output regardless of how input is split into files or where a run fails."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lapwise.schemas import INPUT_TABLES
from lapwise.sources.store import WRITES_PER_COMPACTION
from lapwise.sources.warehouse import Warehouse
from lapwise.streaming import crawl, exports, laps, profiles
from tests.support.compare import assert_same_rows, run_sql, values
from tests.support.costs import file_traffic
from tests.support.faults import stopping_at
from tests.support.plain_site import ReferenceSite
from tests.support.plain_text import ReferenceExports
from tests.support.tables import JULY, make_export, make_page, read_rows, result


def shuffle_and_split(rows: list[dict], num_splits: int = 3) -> list[list[dict]]:
    rows = random.Random(5).sample(rows, len(rows))
    return [rows[start::num_splits] for start in range(num_splits)]


@pytest.fixture
def deliver(spark, rough_dir, tables, out_dir, monkeypatch):
    """Return a runner that executes a streaming job with one injected failure.

    The runner processes the first file of each stream, writes the remaining files, fails the job at a table write
    and then restarts it. The compaction threshold is lowered so that the third micro-batch triggers compaction.
    """
    monkeypatch.setattr("lapwise.sources.store.WRITES_PER_COMPACTION", 2)

    def run_with_restart(job, injected_failure, **streams: list[list[dict]]):
        static_tables = {
            table: read_rows(rough_dir, table)
            for table in INPUT_TABLES
            if table not in streams
        }
        first_batch, *later_batches = (
            dict(zip(streams, files)) for files in zip(*streams.values())
        )
        data_dir = tables(**static_tables, **first_batch)
        job(spark, data_dir, out_dir)
        for batch in later_batches:
            tables(**batch)
        with injected_failure:
            job(spark, data_dir, out_dir, files_per_batch=1)
        return job(spark, data_dir, out_dir, files_per_batch=1), data_dir

    return run_with_restart


def test_crawl_progress(deliver, rough_dir):
    pages = shuffle_and_split(read_rows(rough_dir, "site_pages"))
    actual, _ = deliver(
        crawl.stream_crawl_progress,
        stopping_at("crawl_progress", after_write=True),
        site_pages=pages,
    )
    assert_same_rows(actual, run_sql("stream_crawl_progress", rough_dir))


def test_corrected_profiles(deliver, rough_dir):
    streams = {
        table: shuffle_and_split(read_rows(rough_dir, table), 2)
        for table in ("race_results", "race_splits")
    }
    actual, _ = deliver(
        profiles.stream_corrected_profiles, stopping_at("valid_splits"), **streams
    )
    assert_same_rows(actual, run_sql("stream_corrected_profiles", rough_dir))


def test_round_register(deliver, rough_dir):
    results = shuffle_and_split(read_rows(rough_dir, "race_results"))
    actual, _ = deliver(
        crawl.stream_new_rounds, stopping_at("round_register"), race_results=results
    )
    assert_same_rows(actual, run_sql("stream_new_rounds", rough_dir))


def test_stream_resumes_after_compaction_with_bounded_directory_count(
    spark, tables, out_dir
):
    def write_batches(batches: range) -> str:
        for batch in batches:
            data_dir = tables(
                race_results=[
                    result(batch, competition=f"Cup {batch // 2}", race=batch)
                ]
            )
        return data_dir

    crawl.stream_new_rounds(
        spark, write_batches(range(WRITES_PER_COMPACTION)), out_dir, files_per_batch=1
    )
    data_dir = write_batches(range(WRITES_PER_COMPACTION, 20))
    with stopping_at("round_register", after_write=True):
        crawl.stream_new_rounds(spark, data_dir, out_dir, files_per_batch=1)
    assert max(Path(out_dir, "live", "round_register").iterdir()).name.endswith(
        "compact1"
    )

    actual = crawl.stream_new_rounds(spark, data_dir, out_dir, files_per_batch=1)
    assert_same_rows(actual, run_sql("stream_new_rounds", data_dir))
    assert (
        len({Path(file).parent for file in actual.inputFiles()})
        <= WRITES_PER_COMPACTION
    )


def make_synthetic_races(spark, table: str, start_id: int, num_races: int):
    """Generate `table` rows for two-lap races, 100 per competition, each with a unique athlete and page."""
    races_df = spark.range(start_id, start_id + num_races, numPartitions=1).selectExpr(
        *(f"id AS {column}" for column in ("result_id", "page_id", "file_id")),
        *(
            f"md5(string(id)) AS {column}"
            for column in ("round", "name", "url", "file_name")
        ),
        "concat('Cup ', id DIV 100) AS competition",
        "string(8 + pmod(hash(id), 100000) / 10000) AS start_pos_1_lap_time",
        f"explode(sequence(1, {2 if table == 'race_splits' else 1})) AS lap",
    )
    defaults = result(0) | make_page(
        0, "results" if table == "export_files" else "round", "", ""
    )
    defaults = {
        column: F.lit(value)
        for column, value in defaults.items()
        if column not in races_df.columns
    }
    return races_df.withColumns(
        defaults | {"split_id": F.expr("2 * result_id + lap")}
    ).to(INPUT_TABLES[table])


@pytest.mark.parametrize(
    ("job", "streamed"),
    [
        (crawl.stream_new_rounds, ["race_results"]),
        (crawl.stream_round_pages, ["site_pages"]),
        (exports.stream_export_files, ["export_files"]),
        (laps.stream_laptimes, ["race_results", "race_splits"]),
        (laps.stream_fastest_laps, ["race_results", "race_splits"]),
    ],
)
def test_micro_batch_io_stays_nearly_constant_when_history_grows_tenfold(
    spark, tables, out_dir, job, streamed
):
    data_dir, start_id, io_per_run = tables(), 0, []
    for num_races in (10_000, 1_000, 100_000, 1_000):
        for table in streamed:
            make_synthetic_races(spark, table, start_id, num_races).write.parquet(
                f"{data_dir}/{table}.parquet", "append"
            )
        with file_traffic(spark) as io_metrics:
            job(spark, data_dir, out_dir)
        start_id += num_races
        io_per_run.append(io_metrics)
    _, early_io, bulk_load_io, late_io = io_per_run
    assert late_io.written < 1.2 * early_io.written
    # Only reads of Parquet footers and Bloom filters grow with the history.
    assert late_io.read - early_io.read < 0.1 * bulk_load_io.written


def test_round_pages(deliver, rough_dir):
    pages = shuffle_and_split(read_rows(rough_dir, "site_pages"))
    html = ReferenceSite(rough_dir).pages("round")[0]["html"]
    # A newer fetch clears the page's rows, then an older fetch of the same page arrives out of order.
    for batch, (minute, text) in enumerate([(1, html), (3, "<p>withdrawn"), (2, html)]):
        pages[batch].append(
            make_page(
                900 + batch,
                "round",
                "emptied",
                text,
                fetched_at=JULY.replace(minute=minute),
            )
        )
    actual, data_dir = deliver(
        crawl.stream_round_pages,
        stopping_at("round_pages", after_write=True),
        site_pages=pages,
    )
    site = ReferenceSite(data_dir)
    assert_same_rows(
        actual,
        [
            {"url": p["url"], **row}
            for p in site.pages("round")
            for row in site.athlete_lines(p)
        ],
    )


def test_export_files(spark, deliver, rough_dir, out_dir):
    files = shuffle_and_split(read_rows(rough_dir, "export_files"))
    text = "season,competition,event,gender,round,race\n1999,Cup,500m,w,Heats,1\ncut"
    # The original file (lowest file_id) arrives after its duplicates and has no valid rows.
    for batch, (file_id, csv_text) in enumerate(
        [(902, text), (903, text), (901, None)]
    ):
        files[batch].append(make_export(file_id, csv_text, file_name="late.csv"))
    actual, data_dir = deliver(
        exports.stream_export_files, stopping_at("load_report"), export_files=files
    )

    reference = ReferenceExports(data_dir)
    ids_by_name = {}
    for file in (file for file in reference.files if file["kind"] == "results"):
        ids_by_name.setdefault(file["file_name"], []).append(file["file_id"])
    loaded_ids = {min(ids) for ids in ids_by_name.values()}
    valid, rejected = (
        [row for row in rows if row["file_id"] in loaded_ids]
        for rows in (reference.results(), reference.rejected())
    )
    assert values(actual) == sorted(
        (
            name,
            min(ids),
            len(ids),
            *(
                sum(row["file_id"] == min(ids) for row in rows)
                for rows in (valid, rejected)
            ),
        )
        for name, ids in ids_by_name.items()
    )
    expected_tables = [
        ("exported_results", exports.LOADED_LINES, valid),
        ("quarantine", exports.BAD_LINES, rejected),
    ]
    for table, schema, rows in expected_tables:
        stored_df = (
            Warehouse(spark, out_dir)
            .keyed_table(f"live/{table}", schema, "file_name")
            .read()
        )
        assert_same_rows(stored_df.drop("file_name"), rows)


def test_laptimes(deliver, rough_dir):
    streams = {
        table: shuffle_and_split(read_rows(rough_dir, table))
        for table in ("race_results", "race_splits")
    }
    actual, _ = deliver(laps.stream_laptimes, stopping_at("laptimes"), **streams)
    assert_same_rows(actual, run_sql("stream_laptimes", rough_dir))


@pytest.mark.parametrize("after_write", [False, True])
def test_fastest_laps(deliver, rough_dir, after_write):
    splits = sorted(
        read_rows(rough_dir, "race_splits"), key=lambda row: row["split_id"]
    )
    batches = [splits[:1], splits[1:700], splits[700:]]
    actual, _ = deliver(
        laps.stream_fastest_laps,
        stopping_at("top_speeds", after_write),
        race_splits=batches,
    )
    assert_same_rows(actual, run_sql("stream_fastest_laps", rough_dir))
