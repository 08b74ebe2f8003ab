"""Read CSV files with differing headers into one schema, preserving line numbers.

Spark's CSV source applies one header to all files and does not expose line numbers. These files need per-file
headers because column order varies, and line numbers because a split's lap is determined only by line order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.domain import (
    ELAPSED_TIME,
    LANE_COLUMNS,
    LANES,
    LAP_TIME,
    POSITION,
    RACE_KEY,
    RESULT_HEADERS,
    lane_column,
)
from lapwise.functions.numbers import whole_number
from lapwise.functions.text import to_sql_literals
from lapwise.functions.times import tidy_time
from lapwise.operators import ordering
from lapwise.operators.relational import (
    broadcast_if_small,
    empty_dataframe,
    union_all,
    with_columns_once,
)
from lapwise.operators.titles import with_standard_event
from lapwise.schemas import schema_of
from lapwise.sources.files import input_files, glob_paths
from lapwise.sources.workspace import materialize

# A field that exactly matches one of these tokens is read as null.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")

# Mappings from output column to CSV header. The key columns are present in every file type.
KEY_COLUMNS = {
    "season": "season",
    "competition": "competition",
    "raw_title": "event",
    "gender": "gender",
    "round": "round",
    "race": "race",
}
RESULT_COLUMNS = {
    field: header for field, header in RESULT_HEADERS.items() if field != "relay_team"
}
SPLIT_COLUMNS = {
    lane_column(lane, measure): f"START_POS_{lane} {header}"
    for lane in LANES
    for measure, header in {
        POSITION: "POSITION",
        LAP_TIME: "LAP TIME",
        ELAPSED_TIME: "ELAPSED TIME",
    }.items()
}

CLEANED_RESULTS = schema_of("file_id", "line_no", *RACE_KEY, *RESULT_COLUMNS)
CLEANED_SPLITS = schema_of("file_id", "line_no", *RACE_KEY, "lap", *SPLIT_COLUMNS)

FIELD_AFTER_COMMA = r',((?:[^,"]++|"[^"]*+"?)*+)'

_REJECT_REASON_SQL = """CASE
    WHEN line IS NULL THEN 'empty_file'
    WHEN line = header THEN 'repeated_header'
    WHEN (octet_length(line) - octet_length(replace(line, '"'))) % 2 = 1 THEN 'open_quote'
    WHEN size(fields) != width THEN 'field_count'
    WHEN season IS NULL OR competition IS NULL OR raw_title IS NULL OR round IS NULL OR race IS NULL THEN 'bad_key'
END"""


def _fields(line: Column) -> Column:
    """Split a CSV line on commas outside quotes, and unquote the quoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(FIELD_AFTER_COMMA), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def _with_header_layout(df: DataFrame, columns: Mapping[str, str] | None) -> DataFrame:
    """Add the field count (``width``) of each ``header`` and the indexes (``slots``) of key columns and ``columns``.

    A duplicated header resolves to its last occurrence, and a missing header to an out-of-range index. The layout is
    computed once per file.
    """
    header_literals = to_sql_literals({**KEY_COLUMNS, **(columns or {})}.values())
    slots_expr = f"transform(array({header_literals}), name -> size(names) - int(array_position(reverse(names), name)))"
    df = with_columns_once(df, names=_fields(F.col("header")))
    return with_columns_once(df, slots=F.expr(slots_expr)).selectExpr(
        "* EXCEPT (names)", "size(names) AS width"
    )


def read_lines(
    files_df: DataFrame, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per non-empty data line, with the key columns and ``columns`` resolved by header name.

    ``reason`` is null for valid lines and holds the rejection reason otherwise. The raw text is kept in ``line``
    only for rejected lines. An empty file yields one rejected row with ``line_no`` 0.
    """
    strip_bom_expr = r"regexp_replace(nullif(csv_text, ''), r'\A\x{FEFF}', '')"
    line_arrays_df = with_columns_once(
        files_df, lines=F.split(F.expr(strip_bom_expr), r"\r?\n")
    ).drop("csv_text")
    with_layout_df = _with_header_layout(
        line_arrays_df.withColumn("header", F.get("lines", 0)), columns
    )
    lines = with_layout_df.selectExpr(
        "* EXCEPT (lines)", "posexplode_outer(lines) AS (line_index, line)"
    )
    return _parse_lines(
        lines, [column for column in files_df.columns if column != "csv_text"], columns
    )


def _with_file_ids(paths_df: DataFrame) -> DataFrame:
    """Add ``file_id`` from the file names if all are distinct numbers; otherwise number the files in path order."""
    parsed_ids_df = paths_df.withColumn(
        "file_id", F.regexp_extract("path", r"/([0-9]{1,18})\.csv$", 1).try_cast("long")
    )
    if parsed_ids_df.selectExpr("count(DISTINCT file_id) = count(*)").first()[0]:
        return parsed_ids_df
    return ordering.with_row_number(paths_df, ["path"]).selectExpr(
        "path", "row_no + 1 AS file_id"
    )


def read_folder(
    spark: SparkSession, folder: str, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Recursively read a folder's CSV files into the ``read_lines`` format. A missing folder yields no rows.

    Files of any size are read in parallel blocks. A line's number is its position within its block plus the number
    of lines in the file's preceding blocks.
    """
    if not glob_paths(spark, folder):
        return read_lines(
            empty_dataframe(spark, schema_of("file_id", "csv_text")), columns
        )
    scan_df = spark.read.text(
        folder, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    files_df = _with_file_ids(
        materialize(
            input_files(scan_df).select(_normalize_path("path").alias("path")),
            "csv-files",
        )
    )
    raw_lines_df = scan_df.select(
        _normalize_path("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    raw_lines_df = materialize(
        raw_lines_df.join(
            broadcast_if_small(files_df, F.length("path") + 32), "path"
        ).drop("path"),
        "csv-lines",
    )

    offset_expr = (
        "sum(n) OVER (PARTITION BY file_id ORDER BY block) - n - first AS shift"
    )
    blocks_df = raw_lines_df.groupBy("file_id", "block").agg(
        F.expr("count(*) AS n"), F.expr("min(serial) AS first")
    )
    blocks_df = materialize(
        blocks_df.selectExpr("file_id", "block", offset_expr), "csv-blocks"
    )
    numbered_df = raw_lines_df.join(blocks_df, ["file_id", "block"]).withColumn(
        "line_index", F.expr("int(serial + shift)")
    )
    headers_df = numbered_df.filter("line_index = 0").selectExpr(
        "file_id", "line AS header"
    )
    layouts_df = materialize(
        _with_header_layout(
            files_df.drop("path").join(headers_df, "file_id", "left"), columns
        ),
        "csv-layouts",
    )
    lines = union_all(
        [numbered_df.join(layouts_df, "file_id"), layouts_df.filter("header IS NULL")]
    )
    return _parse_lines(lines, ["file_id"], columns)


def _normalize_path(column: str) -> Column:
    return F.regexp_replace(column, "^([^:/]+):/+", "$1:/")


def _parse_lines(
    lines: DataFrame,
    passthrough_columns: Sequence[str],
    columns: Mapping[str, str] | None,
) -> DataFrame:
    column_mapping = {**KEY_COLUMNS, **(columns or {})}
    value_expr = f"if(get(fields, slot) IN ({to_sql_literals(MISSING_TOKENS)}), NULL, get(fields, slot))"
    lines = lines.filter("line IS NULL OR (line_index > 0 AND line != '')")
    lines = with_columns_once(lines, fields=_fields(F.col("line")))
    lines = (
        with_columns_once(
            lines, picked=F.expr(f"transform(slots, slot -> {value_expr})")
        )
        .selectExpr(
            "*",
            *(
                f"picked[{index}] AS {column}"
                for index, column in enumerate(column_mapping)
            ),
        )
        .withColumn("race", whole_number(F.col("race")))
    )
    return with_columns_once(lines, reason=F.expr(_REJECT_REASON_SQL)).selectExpr(
        *passthrough_columns,
        "coalesce(line_index + 1, 0) AS line_no",
        "reason",
        "if(reason IS NULL, NULL, line) AS line",
        *column_mapping,
    )


def accepted(lines: DataFrame) -> DataFrame:
    """Return the valid rows of a ``read_lines`` result."""
    return lines.filter("reason IS NULL").drop("reason", "line")


def rejected(lines: DataFrame) -> DataFrame:
    """Return the rows of a ``read_lines`` result that should be quarantined."""
    return lines.filter("reason IS NOT NULL")


def clean_results(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the valid lines of results files, with standardized events, integer lanes and normalized times."""
    return with_standard_event(accepted(lines), aliases).withColumns(
        {
            "start_pos": whole_number(F.col("start_pos")),
            "results": tidy_time(F.col("results")),
        }
    )


def clean_splits(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the valid lines of splits files, with standardized events, normalized times and ``lap`` from line order."""
    time_columns = [column for column in LANE_COLUMNS if not column.endswith(POSITION)]
    lap_expr = f"row_number() OVER (PARTITION BY file_id, {', '.join(RACE_KEY)} ORDER BY line_no) AS lap"
    numbered_df = with_standard_event(accepted(lines), aliases).selectExpr(
        "*", lap_expr
    )
    return with_columns_once(
        numbered_df, tidied=F.transform(F.array(*time_columns), tidy_time)
    ).selectExpr(
        f"* EXCEPT (tidied, {', '.join(time_columns)})",
        *(f"tidied[{index}] AS {column}" for index, column in enumerate(time_columns)),
    )
