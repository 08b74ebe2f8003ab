"""Streaming jobs that track a running crawl: its progress, the scraped rounds and the results parsed from its pages."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.domain import RESULT_FIELDS, ROUND_KEY
from lapwise.operators.relational import union_all
from lapwise.schemas import schema_of
from lapwise.sources import markup, pages
from lapwise.sources.tables import Inputs
from lapwise.sources.warehouse import Warehouse
from lapwise.streaming.runner import catch_up

PAGE_LINES = schema_of(
    "url", "fetched_at", "page_id", "race", "line_no", *RESULT_FIELDS
)


def _maintain_running_totals(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    key: Sequence[str],
    **agg_funcs: Callable[[str], Column],
) -> DataFrame:
    """Maintain a table of running sums, minima or maxima per ``key``, and return it.

    Each micro-batch appends its partial aggregates without reading the table; they are merged by key on compaction or
    read. This avoids streaming state, which no watermark could evict because arbitrarily late rows must be included.
    """
    agg_exprs = [
        agg_func(column).alias(column) for column, agg_func in agg_funcs.items()
    ]
    table = warehouse.live_totals(
        name, stream_df.schema.toNullable(), lambda df: df.groupBy(*key).agg(*agg_exprs)
    )
    catch_up(stream_df, table.append, warehouse, name)
    return table.read()


def stream_crawl_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate fetches, failures and bytes per hour and page kind."""
    stream_df = Inputs(spark, data_dir).stream("site_pages", files_per_batch)
    metrics_df = stream_df.selectExpr(
        # Unlike date_trunc, this does not convert through the session time zone.
        "cast(date(fetched_at) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(fetched_at)) AS hour_start",
        "kind",
        "1L AS fetches",
        f"if({pages.SUCCESSFUL_FETCH}, 0L, 1L) AS failures",
        "coalesce(octet_length(html), 0L) AS html_bytes",
    )
    agg_funcs = dict.fromkeys(["fetches", "failures", "html_bytes"], F.sum)
    return _maintain_running_totals(
        metrics_df,
        Warehouse(spark, out_dir),
        "crawl_progress",
        ["hour_start", "kind"],
        **agg_funcs,
    )


def stream_new_rounds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the registry of scraped rounds, with the first and last scrape time of each."""
    stream_df = Inputs(spark, data_dir).stream("race_results", files_per_batch)
    round_scrapes_df = stream_df.selectExpr(
        *ROUND_KEY,
        "scraped_at AS first_scraped_at",
        "scraped_at AS last_scraped_at",
        "1L AS result_rows",
        "race AS last_race",
    )
    agg_funcs = {
        "first_scraped_at": F.min,
        "last_scraped_at": F.max,
        "result_rows": F.sum,
        "last_race": F.max,
    }
    return _maintain_running_totals(
        round_scrapes_df,
        Warehouse(spark, out_dir),
        "round_register",
        ROUND_KEY,
        **agg_funcs,
    )


def _filter_latest_fetches(lines: DataFrame) -> DataFrame:
    rank_expr = (
        "rank() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS age"
    )
    return lines.selectExpr("*", rank_expr).filter("age = 1")


def stream_round_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the athlete rows from the latest successful fetch of each URL.

    A URL with no athlete rows keeps a placeholder row, so that an older fetch arriving late is still
    recognized as stale.
    """
    warehouse = Warehouse(spark, out_dir)
    table = warehouse.live_totals("round_pages", PAGE_LINES, _filter_latest_fetches)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        round_pages_df = pages.parse_fetches(
            batch_df.filter("kind = 'round'"), markup.race_tables
        )
        other_pages_df = pages.get_fetch_metadata(batch_df.filter("kind != 'round'"))
        fetches_df = union_all([round_pages_df, other_pages_df]).select(
            "url", "fetched_at", "page_id", "content"
        )
        table.append(pages.athlete_lines(fetches_df, keep_empty=True), tag)

    catch_up(
        Inputs(spark, data_dir).stream("site_pages", files_per_batch),
        process_batch,
        warehouse,
        "round_pages",
    )
    return table.read().filter("line_no IS NOT NULL").drop("fetched_at")
