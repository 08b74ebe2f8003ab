"""Tests of page jobs against a pure-Python reference crawler and on synthetic edge-case HTML."""

import time
from collections import defaultdict
from datetime import timedelta

import pytest

from lapwise.domain import PAGE_KINDS, RACE_KEY, ROUND_KEY
from lapwise.plans import crawl
from lapwise.sources import markup
from lapwise.sources.pages import PAGE_HEADERS
from lapwise.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, pick, values
from tests.support.plain_site import ReferenceSite
from tests.support.plain_text import squeeze
from tests.support.tables import (
    JULY,
    make_page,
    read_rows,
    result,
    round_key,
    stored_rounds,
)

SITE = "https://rink.example"


@pytest.fixture(scope="module")
def site(rough_dir):
    return ReferenceSite(rough_dir)


@pytest.mark.parametrize("parent, child", list(zip(PAGE_KINDS, PAGE_KINDS[1:])))
def test_links(spark, rough_dir, site, parent, child):
    expected = [link for page in site.pages(parent) for link in site.links(page)]
    assert expected
    assert_same_rows(getattr(crawl, f"{child}_links")(spark, rough_dir), expected)


def test_page_context(spark, rough_dir, site):
    assert site.reached("split")
    expected = [
        pick(page, "page_id", "url", "kind", *RACE_KEY) for page in site.reached()
    ]
    assert_same_rows(crawl.page_context(spark, rough_dir), expected)


def test_round_pages(spark, rough_dir, site):
    expected = [
        line for page in site.pages("round") for line in site.athlete_lines(page)
    ]
    assert_same_rows(crawl.parse_round_pages(spark, rough_dir), expected)


def test_split_pages(spark, rough_dir, site):
    columns = (
        "page_id",
        "lap",
        "start_pos",
        "position_text",
        "lap_text",
        "elapsed_text",
    )
    expected = [
        dict(zip(columns, (page["page_id"], lap, lane, *cell)))
        for page in site.pages("split")
        for lap, cells in site.lap_lines(page)
        for lane, cell in enumerate(cells, 1)
    ]
    assert_same_rows(crawl.parse_split_pages(spark, rough_dir), expected)


def test_layouts(spark, rough_dir, site):
    pages_by_headers = defaultdict(list)
    for page in site.pages("round"):
        for headers, _ in site.race_tables(page):
            pages_by_headers[tuple(filter(squeeze, headers))].append(page["page_id"])
    known_headers = set(PAGE_HEADERS.values())
    assert values(crawl.result_table_layouts(spark, rough_dir)) == sorted(
        (
            "|".join(headers),
            len(ids),
            len(set(ids)),
            "Relay Team" in headers,
            len(set(headers) - known_headers),
        )
        for headers, ids in pages_by_headers.items()
    )


def test_rounds_to_fetch(spark, rough_dir, site):
    stored_keys = stored_rounds(rough_dir)
    linked_rounds = [
        {**pick(event, "page_id", *ROUND_KEY), **pick(link, "url", "round")}
        for event in site.reached("event")
        for link in {link["url"]: link for link in reversed(site.links(event))}.values()
    ]
    expected = [row for row in linked_rounds if round_key(row) not in stored_keys]
    assert_same_rows(crawl.rounds_to_fetch(spark, rough_dir), expected)


def test_broken_links(spark, rough_dir, site):
    referrers = defaultdict(list)
    for page in site.reached():
        for link in site.followed(page):
            if link["url"] not in site.current:
                referrers[
                    link["url"], PAGE_KINDS[PAGE_KINDS.index(page["kind"]) + 1]
                ].append(page["page_id"])
    expected = []
    for (url, kind), page_ids in sorted(referrers.items()):
        statuses = [
            fetch["http_status"] for fetch in site.fetches if fetch["url"] == url
        ]
        expected.append(
            (
                url,
                kind,
                min(page_ids),
                len(statuses),
                statuses[-1] if statuses else None,
            )
        )
    assert expected
    assert values(crawl.broken_crawl_links(spark, rough_dir)) == expected


def test_link_depth(spark, rough_dir, site):
    depths = site.depths()
    expected = sorted(
        (page["page_id"], url, page["kind"], depths.get(url))
        for url, page in site.current.items()
    )
    assert values(crawl.page_link_depth(spark, rough_dir)) == expected


def test_archive_preserves_html_and_overwrites_duplicate_filenames(
    spark, rough_dir, site, out_dir
):
    pages_by_file = defaultdict(list)
    for page in site.reached("round") + site.reached("split"):
        parts = {
            **page,
            **{column: "nan" for column in ("gender", "race") if page[column] is None},
        }
        stem = squeeze(
            "{season}-{competition}-{event}-{gender}-{round}".format(**parts)
        ).replace("/", "_")
        suffix = (
            ".html" if page["kind"] == "round" else f"-race_{parts['race']}-splits.html"
        )
        pages_by_file[page["kind"], stem + suffix].append(
            (page["page_id"], page["html"])
        )
    expected = sorted(
        (*key, max(pages)[0], len(pages), len(max(pages)[1].encode()))
        for key, pages in pages_by_file.items()
    )
    for _ in range(2):
        assert values(crawl.archive_raw_pages(spark, rough_dir, out_dir)) == expected
    assert values(
        Warehouse(spark, out_dir).archive.read(), "page_id", "html"
    ) == sorted(map(max, pages_by_file.values()))


def make_race_table_html(*rows: str, headers: str = "<th>Place<th>Name") -> str:
    body = "".join(f"<tr class=tablecol1>{row}" for row in rows)
    return (
        f"<table cellspacing=0 align=Center><tr class=tablehead>{headers}{body}</table>"
    )


def test_result_table_parsing_matches_browser_behavior(spark, tables):
    html = "".join(
        [
            f"<!-- {make_race_table_html('<td>comment')} --><SCRIPT>x = '{make_race_table_html('<td>script')}'</SCRIPT >",
            "<table><tr><td>",
            make_race_table_html(),
            make_race_table_html(
                "<TD>1<td title='a>b'><A HREF=bio?x=1&copy=2&amp;ath=7%2B1>Ada&nbsp;<b>R&Ouml;D</b></A> <a>other</a>",
                "<td><table><tr class=tablecol2><td>2</table><td>no link",
                "<td>&nbsp;",
                "<td>4<td><a>Dee<td>surplus",
            ),
            make_race_table_html(
                "<td>1<td>2<td> 0 days, 0:00:41.5",
                "<td>3",
                headers="<th>Place<th>Place<th>Results",
            ),
            "<table cellspacing=0 align=center><tr class=tablecol1><td>9",
        ]
    )
    parsed_df = crawl.parse_round_pages(
        spark,
        tables(
            site_pages=[
                make_page(1, "round", SITE, html),
                make_page(2, "round", "x", ""),
            ]
        ),
    )
    assert values(
        parsed_df, "race", "line_no", "place", "name", "athlete_id", "results"
    ) == [
        (2, 1, "1", "AdaRÖD", "7+1", None),
        (2, 2, "2", None, None, None),
        (2, 3, None, None, None, None),
        (2, 4, "4", "Dee", None, None),
        (3, 1, "2", None, None, " 0 days, 0:00:41.5"),
        (3, 2, "3", None, None, None),
    ]


def test_menu_links_require_paragraph_inside_menu(spark, tables):
    html = """
        <div class='open navilevel3'><a href=bare>no paragraph</a>
          <div><p><span><a href=?ref=1>Heat s</a></span></div>
          <p><a href="../b?ref=">&nbsp;<a href=empty></a><a>no href</a>
          <p><a href=c>Final
        </div>
        <p><a href=after>outside</a><div class=navilevel33><p><a href=d>other menu</a></div>"""
    links_df = crawl.round_links(
        spark, tables(site_pages=[make_page(1, "event", f"{SITE}/x/a?dis=2", html)])
    )
    assert values(links_df, "link_no", "url", "round", "round_ref") == [
        (1, f"{SITE}/x/a?ref=1", "Heats", "1"),
        (2, f"{SITE}/b?ref=", "", None),
        (3, f"{SITE}/x/c", "Final", None),
    ]


def test_parses_all_split_cell_formats(spark, tables):
    cells = "<td>1<td> <span>[2]</span> 31.4 (9.2)<td><td>12.0<td><span>[]</span>(8.1)<span>x</span><td>surplus"
    html = make_race_table_html(
        cells, "<td>2", headers="<th scope=col>h" * 5 + "<th>not a starter"
    )
    parsed_df = crawl.parse_split_pages(
        spark, tables(site_pages=[make_page(1, "split", SITE, html)])
    )
    assert values(parsed_df.drop("page_id")) == [
        (1, 1, "2", "9.2", "31.4"),
        (1, 2, None, None, None),
        (1, 3, None, None, "12.0"),
        (1, 4, None, "8.1", None),
    ]


@pytest.mark.parametrize("most_pushed", [1000, 0])
def test_uses_latest_successful_fetch_regardless_of_kind(
    spark, tables, monkeypatch, most_pushed
):
    monkeypatch.setattr("lapwise.sources.pages._MAX_PUSHED_ADDRESSES", most_pushed)
    html = make_race_table_html("<td>1")
    later = JULY + timedelta(hours=1)
    fetches = [
        make_page(1, "round", "a", html, fetched_at=later),
        make_page(2, "round", "a", html),
        make_page(3, "round", "a", html, fetched_at=later, http_status=500),
        make_page(4, "round", "a", None, fetched_at=later),
        make_page(5, "round", "b", html),
        make_page(6, "round", "b", html),
        make_page(7, "round", "c", html),
        make_page(8, "event", "c", html),
        make_page(9, "event", "b", None),
    ]
    assert values(
        crawl.parse_round_pages(spark, tables(site_pages=fetches)), "page_id"
    ) == [(1,), (6,)]


def test_link_extraction_handles_edge_case_markup(spark, tables):
    menus = [
        "<p>x<hr><a href=ended>rule ends the paragraph</a>",
        "<p><a href='?a=1&notes;x&amp;b'>entity</a>",
        "<p><iframe><a href=framed>inside a frame</a></iframe>",
        "<p><a href=open>one<p>two</a> three",
        "<p><table><tr><td><p><a href=cell>four<td><p>five</table><p>six",
    ]
    html = "".join(f"<div class=navilevel3>{menu}</div>" for menu in menus)
    links_df = crawl.round_links(
        spark, tables(site_pages=[make_page(1, "event", f"{SITE}/", html)])
    )
    assert [
        (url.removeprefix(f"{SITE}/"), text)
        for _, url, text in values(links_df, "link_no", "url", "round")
    ] == [
        ("?a=1&notes;x&b", "entity"),
        ("open", "one"),
        ("open", "two"),
        ("cell", "four"),
    ]


def test_deeply_nested_pages_are_parsed_in_linear_time():
    start_time = time.process_time()
    links = markup._links(
        markup._Page(
            "<div class=navilevel1>" + "<div>" * 50_000 + "<p><a href=x>y</a>" * 2000
        )
    )
    assert [link[3] for link in links] == [["navilevel1"]] * 2000
    assert time.process_time() - start_time < 3


def test_values_under_unknown_headers_are_preserved(spark, tables):
    headers = "<th>Place<th>Points<th>&nbsp;<th> Name<th>Points<th>a&amp;b"
    html = make_race_table_html(
        "<td>1<td>3<td>x<td>A da<td>3 4<td> <td>surplus",
        "<td>2<td>5",
        "<td>3",
        headers=headers,
    )
    extra_fields_df = crawl.extra_result_fields(
        spark, tables(site_pages=[make_page(1, "round", SITE, html)])
    )
    assert extra_fields_df.columns == ["page_id", "race", "line_no", "header", "value"]
    assert values(extra_fields_df, "line_no", "header", "value") == [
        (1, " Name", "Ada"),
        (1, "Points", "34"),
        (1, "a&b", None),
        (2, "Points", "5"),
    ]


def test_stored_rounds_are_diffed_against_latest_page(spark, rough_dir, site, tables):
    crawled_page = next(page for page in site.reached("round") if page["gender"])
    lines = [
        "1|Ada|91.2|Q",
        "2|Bea|1:32.0|",
        "9|Bea|1:50.0|",
        "PEN|Cy||",
        "4|Dee|95|",
        "5|Gil|1:39.5|q",
    ]
    html_rows = (
        "<td>{}<td><a>{}</a><td>{}<td>{}".format(*line.split("|")) for line in lines
    )
    html = make_race_table_html(
        *html_rows, headers="<th>Place<th>Name<th>Results<th>Qual."
    )
    latest_page = make_page(
        10**6,
        "round",
        crawled_page["url"],
        html,
        crawled_page["parent_url"],
        fetched_at=JULY.replace(year=2022),
    )
    key = pick(crawled_page, *ROUND_KEY)
    stored_results = [
        result(1, "Old", **key),
        result(
            2,
            "Ada",
            place="1",
            results="0 days, 0:01:31.200",
            qual="Q",
            scraped_at=JULY,
            **key,
        ),
        result(3, "Bea", place="2", results="92.000", qual="Q", scraped_at=JULY, **key),
        result(4, "Cy", place="3", results="93", scraped_at=JULY, **key),
        result(5, "Eve", scraped_at=JULY, **key),
        result(6, "Gil", place="5", results="99.4", scraped_at=JULY, **key),
    ]
    inputs = {
        table: read_rows(rough_dir, table) for table in ("site_pages", "event_aliases")
    }
    inputs["site_pages"].append(latest_page)
    changes_df = crawl.skipped_round_changes(
        spark, tables(**inputs, race_results=stored_results)
    )
    assert values(
        changes_df,
        "name",
        "change_type",
        "changed_fields",
        "page_id",
        "line_no",
        "result_id",
    ) == [
        ("Cy", "changed", ["place"], 10**6, 4, 4),
        ("Dee", "only_on_page", [], 10**6, 5, None),
        ("Eve", "only_stored", [], 10**6, None, 5),
        ("Gil", "changed", ["results", "qual"], 10**6, 6, 6),
    ]
