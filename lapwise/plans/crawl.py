"""Jobs that extract links, tables and the site hierarchy from fetched pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapwise.domain import PAGE_KINDS
from lapwise.operators import crawl, graphs, merging, revisions
from lapwise.operators.titles import with_standard_event
from lapwise.sources import markup, pages
from lapwise.sources.tables import Inputs
from lapwise.sources.warehouse import Warehouse
from lapwise.sources.workspace import materialize


def traverse_site(
    inputs: Inputs,
    kinds: Sequence[str] | None = None,
    table_page_kinds: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized output of ``crawl.site_pages`` and the pages reachable through its links."""
    parsed_pages = materialize(
        crawl.site_pages(inputs.pages, kinds, table_page_kinds), "linked-pages"
    )
    return parsed_pages, crawl.find_reachable_pages(parsed_pages, inputs.aliases)


def _extract_child_links(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return crawl.child_links(
        crawl.parse_page_links(Inputs(spark, data_dir).pages, [kind])
    )


def season_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the seasons listed on each home page, with their URLs."""
    return _extract_child_links(spark, data_dir, "home").selectExpr(
        "page_id", "link_no", "target AS season_id", "text AS title", "season", "url"
    )


def competition_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the competitions listed on each season page, with their URLs."""
    return _extract_child_links(spark, data_dir, "season").selectExpr(
        "page_id", "link_no", "target AS competition_id", "competition", "url"
    )


def event_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the events on each competition page, with standardized titles and a flag for those containing races."""
    links = with_standard_event(
        _extract_child_links(spark, data_dir, "competition"),
        Inputs(spark, data_dir).aliases,
    )
    event_columns = ["event", "instance_of_event_in_competition", "gender"]
    return links.select(
        "page_id", "link_no", "url", "raw_title", "treatable", "known", *event_columns
    )


def round_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the links to heats, semifinals and finals from the side menu of each event page."""
    return _extract_child_links(spark, data_dir, "event").select(
        "page_id", "link_no", "url", "round", "round_ref"
    )


def split_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the links to each race's lap splits from the round pages."""
    return _extract_child_links(spark, data_dir, "round").select(
        "page_id", "link_no", "url", "race"
    )


def page_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reachable page with the season, competition, event, round and race it belongs to."""
    _, reachable_pages = traverse_site(Inputs(spark, data_dir))
    return reachable_pages


def parse_round_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the current round pages into one record per athlete and race."""
    round_pages = pages.current_pages(
        Inputs(spark, data_dir).pages, markup.race_tables, ["round"]
    )
    return pages.athlete_lines(round_pages.select("page_id", "content"))


def extra_result_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract result table values under unknown headers, so that columns added by the site are not lost."""
    round_pages = pages.current_pages(
        Inputs(spark, data_dir).pages, markup.race_tables, ["round"]
    )
    return pages.extra_fields(round_pages.select("page_id", "content"))


def parse_split_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the current split pages into one record per lap and starter."""
    split_pages = pages.current_pages(
        Inputs(spark, data_dir).pages, markup.lap_grid, ["split"]
    )
    return pages.split_cells(split_pages.select("page_id", "content"))


def result_table_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header layouts of result tables to detect schema drift: added, dropped or reordered columns."""
    fetches = Inputs(spark, data_dir).pages
    return pages.table_layouts(
        pages.current_pages(
            fetches, lambda html: markup.race_tables(html).headers, ["round"]
        )
    )


def rounds_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rounds for the next crawl: those listed on event pages but missing from the results."""
    inputs = Inputs(spark, data_dir)
    ancestor_kinds = PAGE_KINDS[: PAGE_KINDS.index("round")]
    return merging.filter_new_rounds(
        crawl.extract_listed_rounds(*traverse_site(inputs, ancestor_kinds)),
        inputs.results,
    )


def skipped_round_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the changes missed by skipping stored rounds: added or withdrawn athletes and corrected results."""
    inputs = Inputs(spark, data_dir)
    parsed_pages, reachable_pages = traverse_site(
        inputs, crawl.PARENT_PAGE_KINDS, ["round"]
    )
    race_tables = parsed_pages.selectExpr(
        "page_id", "fetched_at", "race_tables AS content"
    )
    return revisions.diff_rounds(
        reachable_pages.filter("kind = 'round'"), race_tables, inputs.results
    )


def broken_crawl_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find linked URLs without a successful fetch, which a restarted crawl must retry."""
    inputs = Inputs(spark, data_dir)
    return crawl.broken_links(inputs.pages, *traverse_site(inputs))


def page_link_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each current page's link depth from a home page; null if it is unreachable."""
    parsed_pages = materialize(
        crawl.parse_page_links(Inputs(spark, data_dir).pages), "linked-pages"
    )
    targets = parsed_pages.selectExpr("url", "page_id AS target")
    edges = (
        crawl.all_links(parsed_pages)
        .selectExpr("page_id AS source", "url")
        .join(targets, "url")
    )
    depths = graphs.depths(
        edges, parsed_pages.filter("kind = 'home'").selectExpr("page_id AS node")
    )
    return parsed_pages.select("page_id", "url", "kind").join(
        depths.withColumnRenamed("node", "page_id"), "page_id", "left"
    )


def archive_raw_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the HTML of round and split pages into the archive under readable names, and list its contents."""
    inputs = Inputs(spark, data_dir)
    _, reachable_pages = traverse_site(inputs)
    archive = Warehouse(spark, out_dir).archive
    archive.upsert(crawl.build_archive_entries(inputs.pages, reachable_pages))
    return archive.read().selectExpr(
        "kind",
        "file_name",
        "page_id",
        "pages",
        "bigint(octet_length(html)) AS html_bytes",
    )
