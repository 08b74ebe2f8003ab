"""Jobs that validate and clean legacy data: exported CSV files, event titles and times."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.domain import LAP_COLUMNS
from lapwise.functions.times import duration_seconds, tidy_time
from lapwise.operators import athletes, crawl, laps, profiling
from lapwise.operators.spelling import MAX_DISTANCE, find_nearest_spellings
from lapwise.operators.titles import count_unknown_titles
from lapwise.schemas import schema_of
from lapwise.sources import exports
from lapwise.sources.store import CSV
from lapwise.sources.tables import Inputs
from lapwise.sources.warehouse import Warehouse
from lapwise.sources.workspace import cached, run_concurrently

COMBINED_EXPORTS = schema_of(
    *exports.CLEANED_RESULTS.names, "laps_of_split_data", *LAP_COLUMNS
)

# Maps each export kind to its input columns, cleaning function and output schema.
_EXPORT_KINDS = {
    "results": (exports.RESULT_COLUMNS, exports.clean_results, exports.CLEANED_RESULTS),
    "splits": (exports.SPLIT_COLUMNS, exports.clean_splits, exports.CLEANED_SPLITS),
}


def _clean(
    inputs: Inputs, warehouse: Warehouse, kind: str, folder: str | None = None
) -> DataFrame:
    """Clean the files of one export kind, reading from ``folder`` if given and from the export table otherwise."""
    columns, clean_fn, schema = _EXPORT_KINDS[kind]
    if folder:
        all_lines = exports.read_folder(inputs.spark, f"{folder}/{kind}", columns)
    else:
        all_lines = exports.read_lines(
            inputs.exports(kind).select("file_id", "csv_text"), columns
        )
    with cached(all_lines) as lines:
        warehouse.quarantine(kind).replace(exports.rejected(lines))
        return warehouse.table(f"cleaned/{kind}", schema, CSV).replace(
            clean_fn(lines, inputs.aliases)
        )


def _clean_and_combine(
    inputs: Inputs, warehouse: Warehouse, folder: str | None = None
) -> DataFrame:
    results, splits = run_concurrently(
        inputs.spark,
        [partial(_clean, inputs, warehouse, kind, folder) for kind in _EXPORT_KINDS],
    )
    combined = laps.combine(
        results.selectExpr("*", "xxhash64(file_id, line_no) AS result_id"),
        splits.selectExpr("*", "file_id AS split_id"),
    )
    return warehouse.table("cleaned/combined", COMBINED_EXPORTS, CSV).replace(combined)


def clean_exported_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean all results files into one CSV table and quarantine malformed lines."""
    return _clean(Inputs(spark, data_dir), Warehouse(spark, out_dir), "results")


def clean_exported_splits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean all splits files into one CSV table with numbered laps and quarantine malformed lines."""
    return _clean(Inputs(spark, data_dir), Warehouse(spark, out_dir), "splits")


def combine_exported_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the results and splits files and join them into the combined table, written as a third CSV table.

    Laps that appear in several files are deduplicated by keeping the line from the earliest file.
    """
    return _clean_and_combine(Inputs(spark, data_dir), Warehouse(spark, out_dir))


def clean_folder(
    spark: SparkSession, folder: str, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and combine a folder of CSV files into three CSV tables, and return the combined table's data profile.

    Files are read from the ``results`` and ``splits`` subfolders; ``data_dir`` only needs to contain the event aliases.
    """
    combined = _clean_and_combine(
        Inputs(spark, data_dir), Warehouse(spark, out_dir), folder
    )
    return profiling.summary(combined.drop("file_id", "line_no"))


def quarantine_export_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the invalid lines of all export files, with their rejection reasons."""
    lines = exports.read_lines(Inputs(spark, data_dir).exports())
    return Warehouse(spark, out_dir).quarantine("all").replace(exports.rejected(lines))


def unknown_event_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the event titles in pages, exports and results that are missing from the alias table."""
    inputs = Inputs(spark, data_dir)
    titles_by_source = {
        "pages": crawl.extract_event_titles(
            crawl.parse_page_links(inputs.pages, ["competition"])
        ),
        "exports": exports.accepted(exports.read_lines(inputs.exports("results"))),
        "store": inputs.results.selectExpr("event AS raw_title"),
    }
    return count_unknown_titles(titles_by_source, inputs.aliases)


def suggest_spellings(
    spark: SparkSession, data_dir: str, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Fuzzy-match unknown event titles and unmatched requested athlete names to the nearest known spelling."""
    inputs = Inputs(spark, data_dir)
    known_names = athletes.filter_individual_races(inputs.results).selectExpr(
        "'athlete' AS kind", "name AS text"
    )
    requested_names = inputs.requests.selectExpr("'athlete' AS kind", "name AS text")
    unknown_names = requested_names.distinct().join(
        known_names.distinct(), "text", "left_anti"
    )
    unknown_titles = unknown_event_titles(spark, data_dir).selectExpr(
        "'event' AS kind", "title AS text"
    )
    known_titles = inputs.aliases.selectExpr("'event' AS kind", "raw_title AS text")
    return find_nearest_spellings(
        unknown_titles.unionByName(unknown_names),
        known_titles.unionByName(known_names),
        max_distance,
    )


def parse_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finish time with its value in seconds and its normalized text, where it parses as a duration."""
    finish_time = F.col("results")
    return Inputs(spark, data_dir).results.select(
        "result_id",
        finish_time,
        duration_seconds(finish_time).alias("duration_seconds"),
        tidy_time(finish_time).alias("tidy_text"),
    )
