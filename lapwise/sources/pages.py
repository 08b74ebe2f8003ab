"""Read fetched pages: select the latest fetch of each URL and parse its tables into records."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.domain import SPLIT_METRICS, LANES, MAX_LANES, RESULT_HEADERS, lane_column
from lapwise.functions.numbers import whole_number
from lapwise.functions.text import (
    bind,
    empty_to_null,
    to_sql_literals,
    remove_white_space,
    strip_characters,
)
from lapwise.functions.times import tidy_time
from lapwise.functions.urls import extract_query_param
from lapwise.operators.relational import union_all, with_columns_once
from lapwise.session import limit_arrow_batches
from lapwise.sources.tables import spread

SUCCESSFUL_FETCH = "http_status <=> 200 AND html IS NOT NULL"

_FETCH_COLUMNS = ("page_id", "url", "parent_url", "kind", "fetched_at")
# Up to this many URLs are pushed down as a scan filter, so that Parquet can skip the rest.
_MAX_PUSHED_ADDRESSES = 1000

# Pages have no athlete id column; the id is a query parameter of the link in the name cell.
PAGE_HEADERS = {
    field: header for field, header in RESULT_HEADERS.items() if field != "athlete_id"
}


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch for each URL."""
    recency_rank = "row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS age"
    return fetches.selectExpr("*", recency_rank).filter("age = 1").drop("age")


def parse_fetches(pages: DataFrame, parser: Callable[[Column], Column]) -> DataFrame:
    """Return the successful fetches, replacing their HTML with a ``content`` column produced by ``parser``."""
    limit_arrow_batches(pages.sparkSession)
    fetches = spread(
        pages.filter(SUCCESSFUL_FETCH).select(*_FETCH_COLUMNS, "html"), "page_id"
    )
    return fetches.select(*_FETCH_COLUMNS, parser(F.col("html")).alias("content"))


def get_fetch_metadata(pages: DataFrame) -> DataFrame:
    """Return the successful fetches without their HTML."""
    return pages.filter(SUCCESSFUL_FETCH).select(*_FETCH_COLUMNS)


def _find_competing_fetches(pages: DataFrame, is_requested: Column) -> DataFrame:
    """Find unrequested fetches of URLs that also have requested ones. Such URLs are rare and found without reading HTML."""
    mixed_urls_df = (
        pages.filter("http_status = 200")
        .groupBy("url")
        .agg((F.bool_or(is_requested) & ~F.bool_and(is_requested)).alias("mixed"))
        .filter("mixed")
    )
    pushdown_urls = [row.url for row in mixed_urls_df.take(_MAX_PUSHED_ADDRESSES + 1)]
    if len(pushdown_urls) <= _MAX_PUSHED_ADDRESSES:
        return pages.filter(~is_requested & F.col("url").isin(pushdown_urls))
    return (
        pages.filter(~is_requested)
        .withColumn("html", F.expr("left(html, 0)"))
        .join(mixed_urls_df, "url", "left_semi")
    )


def current_pages(
    pages: DataFrame,
    parser: Callable[[Column], Column],
    kinds: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest successful fetch of each URL, if it is one of ``kinds``, parsed into ``content``.

    Only those kinds are scanned, and pages are parsed in the scan stage, so the deduplication doesn't shuffle
    any HTML. A fetch of another kind can still supersede them, so calling this function eagerly runs a small
    job to find such URLs.
    """
    if kinds is None:
        return get_latest_fetches(parse_fetches(pages, parser))
    is_requested = F.col("kind").isin(*kinds)
    fetches = [
        parse_fetches(pages.filter(is_requested), parser),
        get_fetch_metadata(_find_competing_fetches(pages, is_requested)),
    ]
    return get_latest_fetches(union_all(fetches)).filter(is_requested)


def _parse_result_field(field: str) -> Column:
    cell = F.expr(
        f"get(cells, int(array_position(headers, '{PAGE_HEADERS.get(field, 'Name')}')) - 1)"
    )
    if field == "athlete_id":
        return extract_query_param(cell["href"], "ath")
    if field == "results":
        return tidy_time(empty_to_null(cell["text"]))
    text = remove_white_space(cell["link_text" if field == "name" else "text"])
    return bind(text, whole_number if field == "start_pos" else empty_to_null)


def _align_headers_and_cells(
    round_pages: DataFrame, keep_empty: bool = False
) -> DataFrame:
    """Return one row per athlete line, with ``headers`` and ``cells`` arrays of equal length."""
    page_columns = [column for column in round_pages.columns if column != "content"]
    lines = round_pages.selectExpr(
        *page_columns, "posexplode_outer(content) AS (table_index, race_table)"
    ).selectExpr(
        *page_columns,
        "table_index",
        "race_table.headers",
        "posexplode_outer(race_table.lines) AS (line_index, cells)",
    )
    if not keep_empty:
        lines = lines.filter("line_index IS NOT NULL")
    # Truncate extra headers or cells. Reverse both arrays so that duplicate headers resolve to the last occurrence.
    return lines.selectExpr(
        *page_columns,
        "table_index + 1 AS race",
        "line_index + 1 AS line_no",
        "reverse(slice(headers, 1, array_size(cells))) AS headers",
        "reverse(slice(cells, 1, array_size(headers))) AS cells",
    )


def athlete_lines(round_pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per athlete line from pages whose ``content`` is ``markup.race_tables``.

    Keeps the other page columns and adds ``race``, ``line_no`` and the result fields. Cells are looked up
    by header, so columns may be reordered or missing. With ``keep_empty``, a page or table without
    lines produces a row with a null ``line_no``.
    """
    fields = (_parse_result_field(field).alias(field) for field in RESULT_HEADERS)
    return (
        _align_headers_and_cells(round_pages, keep_empty)
        .select("*", *fields)
        .drop("headers", "cells")
    )


def extra_fields(round_pages: DataFrame) -> DataFrame:
    """Return one row per athlete line and unknown ``header``, with the ``value`` that ``athlete_lines`` omits."""
    return (
        _align_headers_and_cells(round_pages)
        .selectExpr("*", "posexplode(headers) AS (slot, header)")
        .filter(
            f"header NOT IN ({to_sql_literals(PAGE_HEADERS.values())}) AND array_position(headers, header) = slot + 1"
        )
        .filter(remove_white_space(F.col("header")) != "")
        .withColumn(
            "value", empty_to_null(remove_white_space(F.expr("cells[slot].text")))
        )
        .drop("headers", "cells", "slot")
    )


def table_layouts(round_pages: DataFrame) -> DataFrame:
    """Count the race tables and pages for each distinct header layout, ignoring blank headers."""
    known_headers = to_sql_literals(PAGE_HEADERS.values())
    return (
        round_pages.selectExpr("page_id", "explode(content) AS headers")
        .withColumn(
            "headers",
            F.filter("headers", lambda header: remove_white_space(header) != ""),
        )
        .groupBy(F.expr("array_join(headers, '|') AS layout"))
        .agg(
            F.expr("count(*) AS race_tables"),
            F.expr("count(DISTINCT page_id) AS pages"),
            F.expr(
                f"bool_or(array_contains(headers, '{PAGE_HEADERS['relay_team']}')) AS is_relay"
            ),
            F.expr(
                f"max(size(filter(headers, header -> header NOT IN ({known_headers})))) AS unknown_headers"
            ),
        )
    )


def _parse_split_cell(cell: Column) -> Column:
    """Parse a cell formatted as '[position] elapsed (lap)' into a struct of three strings."""
    times = F.split(
        strip_characters(remove_white_space(cell["other_text"]), ")"), r"\("
    )
    return bind(
        times,
        lambda parts: F.struct(
            empty_to_null(strip_characters(cell["span_text"], "[]")).alias("position"),
            empty_to_null(F.get(parts, 1)).alias("lap_time"),
            empty_to_null(F.get(parts, 0)).alias("elapsed_time"),
        ),
    )


def _explode_lap_lines(split_pages: DataFrame) -> DataFrame:
    page_columns = [column for column in split_pages.columns if column != "content"]
    starter_count = f"greatest(0, least(content.columns - 1, {MAX_LANES})) AS starters"
    lines = split_pages.selectExpr(
        *page_columns, starter_count, "posexplode(content.lines) AS (line_index, line)"
    )
    lines = with_columns_once(
        lines, cells=F.transform(F.expr("slice(line, 2, starters)"), _parse_split_cell)
    )
    return lines.selectExpr(*page_columns, "line_index + 1 AS lap", "cells")


def split_cells(split_pages: DataFrame) -> DataFrame:
    """Return one row per lap and starter from pages whose ``content`` is ``markup.lap_grid``."""
    lines = _explode_lap_lines(split_pages)
    return lines.selectExpr(
        "* EXCEPT (cells)", "posexplode(cells) AS (lane_index, cell)"
    ).selectExpr(
        "* EXCEPT (lane_index, cell)",
        "lane_index + 1 AS start_pos",
        "cell.position AS position_text",
        "cell.lap_time AS lap_text",
        "cell.elapsed_time AS elapsed_text",
    )


def split_lines(split_pages: DataFrame) -> DataFrame:
    """Return the ``split_cells`` data in the splits table's wide format: one row per lap, three columns per lane."""
    return _explode_lap_lines(split_pages).selectExpr(
        "* EXCEPT (cells)",
        *(
            f"get(cells, {lane - 1}).{metric} AS {lane_column(lane, metric)}"
            for lane in LANES
            for metric in SPLIT_METRICS
        ),
    )
