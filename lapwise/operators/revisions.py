"""Change detection between scraped round pages and the stored results for those rounds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.domain import RACE_KEY, ROUND_KEY
from lapwise.functions.exact import to_ticks
from lapwise.functions.times import parse_finish_seconds
from lapwise.operators.athletes import filter_named
from lapwise.operators.merging import latest_scrapes, get_round_keys
from lapwise.operators.relational import lookup_join
from lapwise.sources.pages import athlete_lines
from lapwise.sources.workspace import materialize

COMPARED_FIELDS = ("place", "start_pos", "results", "qual")

_ATHLETE_KEY = [*RACE_KEY, "name", "page_id"]


def _get_first_listings(
    lines: DataFrame, order_col: str, struct_name: str
) -> DataFrame:
    """Return the first line's compared fields as a struct per race and athlete, with times parsed to ticks."""
    first_listing = F.min(F.struct(order_col, *COMPARED_FIELDS)).alias(struct_name)
    return (
        filter_named(lines)
        .withColumn("results", to_ticks(parse_finish_seconds(F.col("results"))))
        .groupBy(*_ATHLETE_KEY)
        .agg(first_listing)
    )


def diff_rounds(
    rounds: DataFrame, page_tables: DataFrame, results: DataFrame
) -> DataFrame:
    """Return one row per race and athlete that is 'only_on_page', 'only_stored' or 'changed'.

    ``rounds`` holds each page's round key, and ``page_tables`` its ``fetched_at`` and its race tables as ``content``.
    The latest page of each stored round is compared with the latest scrapes of its races. A value that is empty on
    the page does not count as a change.
    """
    fetched_rounds = rounds.join(page_tables.select("page_id", "fetched_at"), "page_id")
    latest_pages = (
        lookup_join(fetched_rounds, get_round_keys(results), ROUND_KEY, "left_semi")
        .groupBy(*ROUND_KEY)
        .agg(F.expr("max_by(page_id, struct(fetched_at, page_id)) AS page_id"))
    )
    latest_pages = materialize(latest_pages, "freshest-pages")
    page_listings = _get_first_listings(
        athlete_lines(latest_pages.join(page_tables, "page_id")), "line_no", "page"
    )
    stored_listings = _get_first_listings(
        latest_scrapes(lookup_join(results, latest_pages, ROUND_KEY)),
        "result_id",
        "stored",
    )

    changed_fields_sql = ", ".join(
        f"if(page.{field} IS NOT NULL AND page.{field} IS DISTINCT FROM stored.{field}, '{field}', NULL)"
        for field in COMPARED_FIELDS
    )
    return (
        page_listings.join(stored_listings, _ATHLETE_KEY, "full")
        .selectExpr(
            *RACE_KEY,
            "name",
            "if(stored IS NULL, 'only_on_page', if(page IS NULL, 'only_stored', 'changed')) AS change_type",
            f"if(stored IS NULL, array(), array_compact(array({changed_fields_sql}))) AS changed_fields",
            "page_id",
            "page.line_no",
            "stored.result_id",
        )
        .filter("change_type != 'changed' OR size(changed_fields) > 0")
    )
