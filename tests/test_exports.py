"""Compare the export jobs with Python's CSV reader on real files and on malformed synthetic ones."""

from collections import Counter

import pytest

from lapwise.domain import LAP_COLUMNS
from lapwise.plans import exports
from lapwise.schemas import INPUT_TABLES
from lapwise.sources.exports import RESULT_COLUMNS, read_folder, read_lines
from lapwise.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, run_sql, values
from tests.support.plain_site import ReferenceSite
from tests.support.plain_text import BYTE_ORDER_MARK, ReferenceExports
from tests.support.tables import make_export, make_df, read_rows, write_tables

HEADER = (
    'season,competition,event,gender,round,race,Name,Extra,"Results",Name,Start Pos.'
)
EDGE_CASE_LINES = [
    HEADER,
    '1999,"Cup ""A"", east","1,000m",w,Heats,1.0,ignored,x,"0 days, 0:01:31.2", Ada ,2.0',
    "",
    HEADER,
    '1999,"Cup,500m,w,Heats,1,a,b,c,d,1',
    "1999,Cup,500m,w,Heats,1,a,b,c,d",
    "1999,Cup,500m,w,Heats,1,a,b,c,d,1,",
    '1999,"NA",500m,w,Heats,1,a,b,c,d,1',
    "1999,Cup,500m,w,Heats,1.5,a,b,c,d,1",
    '1999,Cup,777m(2),N/A,Heats,2,,,na,"",x',
]


@pytest.fixture(scope="module")
def data_dir(rough_dir, tmp_path_factory):
    rows = {table: read_rows(rough_dir, table) for table in INPUT_TABLES}
    rows["export_files"] += [
        make_export(900001, BYTE_ORDER_MARK + "\r\n".join(EDGE_CASE_LINES)),
        make_export(900002, "\n".join(EDGE_CASE_LINES) + "\n"),
        make_export(900003, None),
        make_export(900004, "", "splits"),
        make_export(900005, HEADER),
        make_export(900006, "Name\nAda", "notes"),
    ]
    return write_tables(tmp_path_factory.mktemp("exports"), **rows)


@pytest.fixture(scope="module")
def plain(data_dir):
    return ReferenceExports(data_dir)


def test_quarantines_malformed_lines(spark, data_dir, plain):
    quarantined_df = exports.quarantine_export_lines(spark, data_dir)
    assert_same_rows(quarantined_df, plain.rejected())
    reasons = [
        "repeated_header",
        "open_quote",
        "field_count",
        "field_count",
        "bad_key",
        "bad_key",
    ]
    assert values(
        quarantined_df.filter("file_id = 900001"), "line_no", "reason"
    ) == list(enumerate(reasons, 4))


def test_clean_results_overwrites_previous_output(spark, data_dir, plain, out_dir):
    for _ in range(2):
        cleaned_df = exports.clean_exported_results(spark, data_dir, out_dir)
    assert_same_rows(cleaned_df, plain.results())
    assert_same_rows(
        Warehouse(spark, out_dir).quarantine("results").read(),
        plain.rejected("results"),
    )
    edge_case_df = cleaned_df.filter("file_id = 900001")
    assert values(
        edge_case_df, "line_no", "competition", "event", "name", "results", "start_pos"
    ) == [
        (2, 'Cup "A", east', "1000m", " Ada ", "91.200", 2),
        (10, "Cup", "777m(2)", None, "na", None),
    ]


def test_clean_splits_matches_reference(spark, data_dir, plain):
    assert_same_rows(exports.clean_exported_splits(spark, data_dir), plain.splits())


def test_combined_exports_match_combined_table_sql(spark, data_dir, plain, tables):
    reference_dir = tables(
        race_results=[
            {**row, "result_id": 10**6 * row["file_id"] + row["line_no"]}
            for row in plain.results()
        ],
        race_splits=[
            {**row, "split_id": 10**6 * row["file_id"] + row["line_no"]}
            for row in plain.splits()
        ],
    )
    columns = ["name", "laps_of_split_data", *LAP_COLUMNS]
    combined_df = exports.combine_exported_results(spark, data_dir)
    assert_same_rows(
        combined_df.selectExpr("1000000 * file_id + line_no AS result_id", *columns),
        run_sql("combine_results_with_splits", reference_dir).select(
            ["result_id", *columns]
        ),
    )


def test_counts_unknown_event_titles_by_source(spark, data_dir, plain):
    site = ReferenceSite(data_dir)
    title_counts = Counter(
        ("pages", link["raw_title"])
        for page in site.pages("competition")
        for link in site.followed(page)
    )
    title_counts.update(
        ("exports", fields["event"]) for fields, _ in plain.accepted("results")
    )
    title_counts.update(
        ("store", row["event"]) for row in read_rows(data_dir, "race_results")
    )
    expected = sorted(
        (source, title, n)
        for (source, title), n in title_counts.items()
        if title not in plain.aliases
    )
    assert values(exports.unknown_event_titles(spark, data_dir)) == expected


def test_read_folder_matches_read_lines_with_small_partitions(spark, tmp_path):
    csv_texts = {
        "old/7": BYTE_ORDER_MARK + "\r\n".join(EDGE_CASE_LINES),
        "12": f"{HEADER}\n\n{HEADER}\n",
        "9": "",
    }
    (tmp_path / "old").mkdir()
    (tmp_path / "readme.txt").write_text("not an export", "utf-8")
    for name, text in csv_texts.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    files_df = make_df(
        spark,
        "export_files",
        [
            make_export(int(name.split("/")[-1]), text)
            for name, text in csv_texts.items()
        ],
    )

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 150)
    expected = read_lines(files_df.select("file_id", "csv_text"), RESULT_COLUMNS)
    assert_same_rows(read_folder(session, str(tmp_path), RESULT_COLUMNS), expected)


def test_clean_folder_cleans_combines_and_profiles_exports(
    spark, small_dir, tmp_path, out_dir
):
    (tmp_path / "csv files" / "results").mkdir(parents=True)
    for name in ("a b", "é"):
        (tmp_path / "csv files" / "results" / f"{name}.csv").write_text(
            "\n".join(EDGE_CASE_LINES[:2]), "utf-8"
        )
    profile_df = exports.clean_folder(
        spark, str(tmp_path / "csv files"), small_dir, out_dir
    )
    column_stats = {
        row[0]: row[1:]
        for row in values(
            profile_df, "column_name", "row_count", "missing", "distinct_values"
        )
    }
    assert (len(column_stats), column_stats["name"], column_stats["lap_1_laptime"]) == (
        152,
        (2, 0, 1),
        (2, 2, 0),
    )
