"""Explicit schemas for the input tables and published datasets. Schemas are never inferred on read."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lapwise.domain import (
    LANE_COLUMNS,
    LAP_COLUMNS,
    LAP_MEASURES,
    LAP_TIME,
    MAX_LAPS,
    POSITION,
    RACE_KEY,
    RESULT_FIELDS,
    lap_column,
)

_LAPS = range(1, MAX_LAPS + 1)
_ID_COLUMNS = ["result_id", "split_id", "page_id", "file_id", "request_id"]
_COUNT_COLUMNS = [
    "pages",
    "laps",
    "occurrences",
    "deliveries",
    "loaded_lines",
    "bad_lines",
    "n",
]

_COLUMNS_BY_TYPE = {
    LongType(): [*_ID_COLUMNS, *_COUNT_COLUMNS],
    IntegerType(): [
        "instance_of_event_in_competition",
        "race",
        "start_pos",
        "lap",
        "laps_of_split_data",
        "lap_start_position",
        "lap_end_position",
        "position_change",
        "line_no",
        "http_status",
        *(lap_column(lap, POSITION) for lap in _LAPS),
    ],
    DoubleType(): [
        "laptime",
        "gain",
        "led_time",
        *(lap_column(lap, LAP_TIME) for lap in _LAPS),
    ],
    TimestampNTZType(): ["scraped_at", "fetched_at", "written_at", "requested_at"],
}
_TYPES = {
    column: data_type
    for data_type, columns in _COLUMNS_BY_TYPE.items()
    for column in columns
}


def schema_of(*columns: str) -> StructType:
    """Build a schema from column names. A column has the same type in every table and defaults to string."""
    return StructType(
        [StructField(column, _TYPES.get(column, StringType())) for column in columns]
    )


RESULTS = schema_of("result_id", *RACE_KEY, *RESULT_FIELDS, "scraped_at")
SPLITS = schema_of("split_id", *RACE_KEY, "lap", *LANE_COLUMNS, "scraped_at")

INPUT_TABLES = {
    "race_results": RESULTS,
    "race_splits": SPLITS,
    "site_pages": schema_of(
        "page_id", "url", "parent_url", "kind", "fetched_at", "http_status", "html"
    ),
    "export_files": schema_of("file_id", "file_name", "kind", "written_at", "csv_text"),
    "profile_requests": schema_of(
        "request_id",
        "requested_at",
        "dataset",
        "name",
        "event",
        "start_pos",
        "position_change",
    ),
    "event_aliases": schema_of("raw_title", "event"),
    "featured_athletes": schema_of("name"),
}

# The stores record the source page or file line of each appended row, so that it is ingested only once.
RESULTS_STORE = schema_of(*RESULTS.names, "page_id", "file_id", "line_no")
SPLITS_STORE = schema_of(*SPLITS.names, "page_id")

COMBINED = schema_of(
    "result_id", *RACE_KEY, *RESULT_FIELDS, "laps_of_split_data", *LAP_COLUMNS
)
RACES = schema_of(
    "result_id",
    *RACE_KEY,
    *RESULT_FIELDS,
    lap_column(1, POSITION),
    lap_column(1, LAP_TIME)
)
LAPTIMES = schema_of("result_id", *RACE_KEY, *RESULT_FIELDS, "lap", *LAP_MEASURES)
QUARANTINE = schema_of("file_id", "line_no", "reason", "line")
ARCHIVE = schema_of("kind", "file_name", "page_id", "html", "pages")
UNKNOWN_TITLES = schema_of("source", "title", "occurrences")
SPLIT_ERRORS = schema_of("split_id", "start_pos", "fault", "lap")
