"""Reconstruct the page hierarchy of a results site from fetched pages, with one join per level.

A home page links to seasons, a season page to competitions, a competition page to events, an event page to
rounds, and a round page to the lap splits of its races. Each link supplies another part of the race key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.domain import PAGE_KINDS, RACE_KEY, ROUND_KEY
from lapwise.functions.events import is_treatable
from lapwise.functions.numbers import whole_number
from lapwise.functions.text import bind, remove_white_space
from lapwise.functions.urls import (
    extract_host,
    origin,
    resolve_url,
    extract_query_param,
)
from lapwise.operators.relational import (
    broadcast_if_small,
    lookup_join,
    union_all,
    with_columns_once,
)
from lapwise.operators.titles import with_standard_event
from lapwise.sources import markup
from lapwise.sources.pages import SUCCESSFUL_FETCH, current_pages
from lapwise.sources.workspace import materialize

# SQL predicates that match links to child pages, by parent page kind.
_CHILD_LINK_PREDICATES = {
    "home": "link.tag = 'option' AND array_contains(link.menus, 'sea') AND link.text != ''",
    "season": "link.tag = 'option' AND array_contains(link.menus, 'evt') AND link.text != '' AND link.grouped",
    "competition": "link.tag = 'a' AND array_contains(link.menus, 'navilevel1') AND link.text != ''",
    "event": "link.tag = 'a' AND array_contains(link.menus, 'navilevel3') AND link.text != ''",
    "round": "link.tag = 'a' AND array_contains(link.menus, 'tabletitle') AND contains(link.target, own_site)",
}
_IS_CHILD_LINK = (
    "CASE kind "
    + " ".join(
        f"WHEN '{kind}' THEN {predicate}"
        for kind, predicate in _CHILD_LINK_PREDICATES.items()
    )
    + " END"
)

# The race key columns that each page kind derives from its inbound link.
_KEY_COLUMNS_BY_KIND = {
    "season": ["season"],
    "competition": ["competition"],
    "event": ["event", "instance_of_event_in_competition", "gender"],
    "round": ["round"],
    "split": ["race"],
}
_CHILD_KIND = (
    "CASE kind "
    + " ".join(
        f"WHEN '{parent}' THEN '{child}'"
        for parent, child in zip(PAGE_KINDS, _KEY_COLUMNS_BY_KIND)
    )
    + " END"
)

PARENT_PAGE_KINDS = tuple(_CHILD_LINK_PREDICATES)
_TABLE_COLUMN_BY_KIND = {"round": "race_tables", "split": "lap_grid"}


def parse_page_links(pages: DataFrame, kinds: Sequence[str] | None = None) -> DataFrame:
    """Return the current pages, optionally filtered to ``kinds``, with their parsed links as ``content``."""
    return current_pages(pages, markup.links, kinds)


def site_pages(
    pages: DataFrame,
    kinds: Sequence[str] | None = None,
    table_kinds: Sequence[str] = (),
) -> DataFrame:
    """Parse links like ``parse_page_links`` for site traversal, parsing each page at most once.

    Also extracts ``race_tables`` from round pages and ``lap_grid`` from split pages if their kind is in ``table_kinds``.
    """
    kind = F.col("kind")
    extract_conditions = {
        "links": kind.isin(*PARENT_PAGE_KINDS),
        **{
            _TABLE_COLUMN_BY_KIND[table_kind]: kind == table_kind
            for table_kind in table_kinds
        },
    }

    def parse_html(html: Column) -> Column:
        return markup.extract_contents(
            F.when(kind.isin(*PARENT_PAGE_KINDS, *table_kinds), html).otherwise(""),
            **extract_conditions,
        )

    parsed = current_pages(pages, parse_html, kinds).selectExpr(
        "* EXCEPT (content)", "content.*"
    )
    return parsed.withColumnRenamed("links", "content")


def _filter_links(parsed_pages: DataFrame, predicate: str) -> DataFrame:
    """Return one row per link matching ``predicate``, numbered within its page, with its resolved ``url``."""
    links = (
        parsed_pages.withColumn(
            "own_site", F.concat(F.lit("http://"), extract_host(F.col("url")))
        )
        .selectExpr(
            "page_id",
            "url AS page_url",
            "kind",
            f"posexplode(filter(content, link -> {predicate})) AS (i, link)",
        )
        .selectExpr(
            "page_id",
            "page_url",
            "kind",
            "i + 1 AS link_no",
            "link.tag",
            "link.target",
            "link.text",
        )
    )
    page_url = F.col("page_url")
    target = F.col("target")
    url = (
        F.when(F.expr("tag = 'a'"), resolve_url(page_url, target))
        .when(F.expr("kind = 'home'"), F.concat(page_url, F.lit("/?sea="), target))
        .otherwise(F.concat(origin(page_url), F.lit("/Results.aspx?evt="), target))
    )
    return with_columns_once(links, url=url)


def child_links(parsed_pages: DataFrame) -> DataFrame:
    """Return the links to child pages, with the child's attributes parsed from the link text and URL.

    Every attribute is computed for every link, but is only meaningful for links from the matching page kind.
    """
    text, url = F.col("text"), F.col("url")
    title = remove_white_space(text)
    return _filter_links(parsed_pages, _IS_CHILD_LINK).withColumns(
        {
            "season": F.substring_index(text, " ", 1),
            "competition": text,
            "raw_title": title,
            "treatable": is_treatable(title),
            "gender": extract_query_param(url, "gen"),
            "round": title,
            "round_ref": extract_query_param(url, "ref"),
            "race": bind(extract_query_param(url, "rac"), whole_number),
        }
    )


def all_links(parsed_pages: DataFrame) -> DataFrame:
    """Return all anchor links anywhere on each page, plus the dropdown options that lead to child pages."""
    return _filter_links(parsed_pages, f"link.tag = 'a' OR {_IS_CHILD_LINK}")


def followed_links(parsed_pages: DataFrame) -> DataFrame:
    """Return the child links that a crawl follows, with the ``expected_kind`` of each target page."""
    followed_links = child_links(parsed_pages).filter(
        "kind != 'competition' OR treatable"
    )
    return followed_links.withColumn("expected_kind", F.expr(_CHILD_KIND))


def extract_event_titles(parsed_pages: DataFrame) -> DataFrame:
    """Return the ``raw_title`` of each link to a supported (``treatable``) event."""
    return (
        child_links(parsed_pages.filter("kind = 'competition'"))
        .filter("treatable")
        .select("raw_title")
    )


def find_reachable_pages(parsed_pages: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the pages reachable from the home pages, each with the race key columns known at its level.

    A page is reachable if its parent page is reachable and links to it; the first such link is used.
    ``parsed_pages`` is read several times and should be materialized.
    """
    edge_key = ["parent_url", "url", "kind"]
    first_links = (
        with_standard_event(followed_links(parsed_pages), aliases)
        .groupBy(
            F.expr("page_url AS parent_url"), "url", F.expr("expected_kind AS kind")
        )
        .agg(F.expr(f"min_by(struct({', '.join(RACE_KEY)}), link_no) AS told"))
    )
    edges = materialize(
        lookup_join(parsed_pages.select("page_id", *edge_key), first_links, edge_key),
        "page-steps",
    )

    levels = [parsed_pages.filter("kind = 'home'").select("page_id", "url", "kind")]
    for kind, key_cols in _KEY_COLUMNS_BY_KIND.items():
        parents = levels[-1].selectExpr(
            "url AS parent_url", "* EXCEPT (page_id, url, kind)"
        )
        children = edges.filter(f"kind = '{kind}'").selectExpr(
            "page_id", *edge_key, *(f"told.{column}" for column in key_cols)
        )
        levels.append(children.join(parents, "parent_url").drop("parent_url"))
    return union_all(levels).select("page_id", "url", "kind", *RACE_KEY)


def extract_listed_rounds(
    parsed_pages: DataFrame, reachable_pages: DataFrame
) -> DataFrame:
    """Return one row per reachable event page and round URL that it lists, with the round key."""
    rounds = (
        child_links(parsed_pages.filter("kind = 'event'"))
        .groupBy("page_id", "url")
        .agg(F.expr("min_by(round, link_no) AS round"))
    )
    events = reachable_pages.filter("kind = 'event'").drop("url", "round")
    return rounds.join(events, "page_id").select("page_id", "url", *ROUND_KEY)


def broken_links(
    pages: DataFrame, parsed_pages: DataFrame, reachable_pages: DataFrame
) -> DataFrame:
    """Return URLs linked from reachable pages but never fetched successfully, with attempt count and last status."""
    attempts = pages.groupBy("url").agg(
        F.expr("count(*) AS attempts"),
        F.expr("max_by(http_status, struct(fetched_at, page_id)) AS last_status"),
    )
    return (
        followed_links(parsed_pages)
        .join(parsed_pages.select("url"), "url", "left_anti")
        .join(reachable_pages.select("page_id"), "page_id")
        .groupBy("url", "expected_kind")
        .agg(F.expr("min(page_id) AS linked_from"))
        .join(attempts, "url", "left")
        .fillna(0, ["attempts"])
    )


def _build_archive_name() -> Column:
    stem = remove_white_space(
        F.expr(
            "concat_ws('-', season, competition, event, coalesce(gender, 'nan'), round)"
        )
    )
    suffix = F.expr(
        "if(kind = 'split', concat('-race_', coalesce(string(race), 'nan'), '-splits.html'), '.html')"
    )
    return F.concat(F.translate(stem, "/", "_"), suffix)


def build_archive_entries(pages: DataFrame, reachable_pages: DataFrame) -> DataFrame:
    """Return the HTML of reachable round and split pages with a human-readable ``file_name``.

    Pages with the same name are deduplicated, keeping the latest (highest ``page_id``). Names are resolved
    before any HTML is read, and are broadcast if small enough to avoid shuffling the HTML.
    """
    file_names = (
        reachable_pages.filter("kind IN ('round', 'split')")
        .groupBy("kind", _build_archive_name().alias("file_name"))
        .agg(F.expr("max(page_id) AS page_id"), F.expr("count(*) AS pages"))
    )
    html_df = pages.filter(f"kind IN ('round', 'split') AND {SUCCESSFUL_FETCH}").select(
        "page_id", "html"
    )
    file_names = broadcast_if_small(
        materialize(file_names, "archive-names"), F.octet_length("file_name") + 64
    )
    return html_df.join(file_names, "page_id")
