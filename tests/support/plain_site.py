"""Sequential, standard-library reference implementation of the crawl over fetched pages, used to verify the jobs."""

from html.parser import HTMLParser
from urllib.parse import parse_qs, urljoin, urlsplit
from xml.etree.ElementTree import Element, SubElement

from lapwise.domain import PAGE_KINDS, RACE_KEY, RESULT_HEADERS
from tests.support.plain_text import (
    parse_event_instance,
    squeeze,
    normalize_duration,
    parse_int,
)
from tests.support.tables import read_rows

_CLOSED_BY = {
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": {"p"},
    "option": {"option"},
    "optgroup": {"option", "optgroup"},
}


class _TreeParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.open = [Element("root")]
        self.feed(html)

    def handle_starttag(self, tag, attributes):
        while self.open[-1].tag in _CLOSED_BY.get(tag, ()):
            self.open.pop()
        self.open.append(
            SubElement(
                self.open[-1], tag, {name: value or "" for name, value in attributes}
            )
        )

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        SubElement(self.open[-1], "text").text = data


def _text(element: Element) -> str:
    return "".join(element.itertext())


def _get_query_param(url: str, name: str) -> str | None:
    return parse_qs(urlsplit(url).query).get(name, [None])[0]


def _body_rows(element: Element) -> list[list[Element]]:
    return [
        row.findall("td")
        for row in element.iter("tr")
        if "tablecol" in row.get("class", "")
    ]


class ReferenceSite:
    def __init__(self, data_dir: str):
        self.fetches = sorted(
            read_rows(data_dir, "site_pages"),
            key=lambda row: (row["fetched_at"], row["page_id"]),
        )
        self.aliases = {
            row["raw_title"]: row["event"]
            for row in read_rows(data_dir, "event_aliases")
        }
        successful_fetches = [
            row
            for row in self.fetches
            if row["http_status"] == 200 and row["html"] is not None
        ]
        self.current = {
            row["url"]: {**row, "tree": _TreeParser(row["html"]).open[0]}
            for row in successful_fetches
        }

    def pages(self, kind: str) -> list[dict]:
        return [page for page in self.current.values() if page["kind"] == kind]

    def links(self, page: dict) -> list[dict]:
        page_links = (
            []
            if page["kind"] == "split"
            else getattr(self, f"_{page['kind']}_links")(page["tree"], page["url"])
        )
        return [
            {"page_id": page["page_id"], "link_no": link_no, **link}
            for link_no, link in enumerate(page_links, 1)
        ]

    def _home_links(self, tree, url):
        for option in tree.findall(".//select[@name='sea']//option[@value]"):
            if title := _text(option):
                value = option.get("value")
                yield {
                    "season_id": value,
                    "title": title,
                    "season": title.split(" ")[0],
                    "url": f"{url}/?sea={value}",
                }

    def _season_links(self, tree, url):
        for option in tree.findall(".//select[@name='evt']/optgroup/option[@value]"):
            if title := _text(option):
                value = option.get("value")
                yield {
                    "competition_id": value,
                    "competition": title,
                    "url": urljoin(url, f"/Results.aspx?evt={value}"),
                }

    @staticmethod
    def _menu(tree, css_class):
        menus = [
            div for div in tree.iter("div") if css_class in div.get("class", "").split()
        ]
        return [link for menu in menus for link in menu.findall(".//p//a[@href]")]

    def _competition_links(self, tree, url):
        excluded_titles = (
            "",
            "TeamClassification",
            "OverallClassification",
            "BRACKET#1",
            "BRACKET#2",
            "REPECHAGE",
        )
        for link in filter(_text, self._menu(tree, "navilevel1")):
            title = squeeze(_text(link))
            target = urljoin(url, link.get("href"))
            yield {
                "url": target,
                "raw_title": title,
                "treatable": not (
                    title in excluded_titles
                    or "FINAL" in title
                    or "TeamChampionship" in title
                ),
                "known": title in self.aliases,
                "event": self.aliases.get(title, title),
                "instance_of_event_in_competition": parse_event_instance(title),
                "gender": _get_query_param(target, "gen"),
            }

    def _event_links(self, tree, url):
        for link in filter(_text, self._menu(tree, "navilevel3")):
            target = urljoin(url, link.get("href"))
            yield {
                "url": target,
                "round": squeeze(_text(link)),
                "round_ref": _get_query_param(target, "ref"),
            }

    def _round_links(self, tree, url):
        for link in self._menu(tree, "tabletitle"):
            if f"http://{urlsplit(url).netloc}" in link.get("href"):
                target = urljoin(url, link.get("href"))
                yield {
                    "url": target,
                    "race": parse_int(_get_query_param(target, "rac")),
                }

    def followed(self, page: dict) -> list[dict]:
        return [link for link in self.links(page) if link.get("treatable", True)]

    def reached(self, kind: str | None = None) -> list[dict]:
        """Return the pages reachable from a home page, each with the race key columns known at its level."""
        reachable = [{**page, **dict.fromkeys(RACE_KEY)} for page in self.pages("home")]
        for parent in reachable:
            for url, link in {
                link["url"]: link for link in reversed(self.followed(parent))
            }.items():
                child = self.current.get(url, {})
                next_kind = PAGE_KINDS[PAGE_KINDS.index(parent["kind"]) + 1]
                if (child.get("parent_url"), child.get("kind")) == (
                    parent["url"],
                    next_kind,
                ):
                    reachable.append(
                        {
                            **child,
                            **{
                                column: link.get(column, parent[column])
                                for column in RACE_KEY
                            },
                        }
                    )
        return [page for page in reachable if kind in (None, page["kind"])]

    def depths(self) -> dict[str, int]:
        depth_by_url = {page["url"]: 0 for page in self.pages("home")}
        queue = list(depth_by_url)
        for url in queue:
            page = self.current[url]
            targets = [
                urljoin(url, link.get("href"))
                for link in page["tree"].findall(".//a[@href]")
            ]
            for target in targets + [link["url"] for link in self.links(page)]:
                if target in self.current and target not in depth_by_url:
                    depth_by_url[target] = depth_by_url[url] + 1
                    queue.append(target)
        return depth_by_url

    @staticmethod
    def race_tables(page: dict) -> list[tuple[list[str], list[list[Element]]]]:
        tables = page["tree"].findall(".//table[@cellspacing='0'][@align='Center']")
        header_xpath = "tr[@class='tablehead']/th"
        return [
            (
                [_text(header) for header in table.findall(header_xpath)],
                _body_rows(table),
            )
            for table in tables
        ]

    def athlete_lines(self, page: dict):
        for race, (headers, rows) in enumerate(self.race_tables(page), 1):
            for line_no, row in enumerate(rows, 1):
                cells = dict(zip(headers, row))
                texts = {
                    field: _text(cells.get(header, Element("td")))
                    for field, header in RESULT_HEADERS.items()
                }
                link = cells["Name"].find(".//a") if "Name" in cells else None
                fields = {
                    **{field: squeeze(text) or None for field, text in texts.items()},
                    "start_pos": parse_int(squeeze(texts["start_pos"])),
                    "name": None if link is None else squeeze(_text(link)) or None,
                    "athlete_id": (
                        None
                        if link is None
                        else _get_query_param(link.get("href", ""), "ath")
                    ),
                    "results": normalize_duration(texts["results"]) or None,
                }
                yield {
                    "page_id": page["page_id"],
                    "race": race,
                    "line_no": line_no,
                    **fields,
                }

    @staticmethod
    def lap_lines(page: dict):
        """Yield each lap number with a (position, lap time, elapsed time) tuple per starter."""

        def parse_cell(cell):
            span = cell.find(".//span")
            times_text = "".join(_text(child) for child in cell if child.tag != "span")
            elapsed, lap_time, *_ = [*squeeze(times_text).strip(")").split("("), ""]
            return (
                ("" if span is None else _text(span).strip("[]")) or None,
                lap_time or None,
                elapsed or None,
            )

        n_starters = min(
            len(page["tree"].findall(".//tr[@class='tablehead']/th[@scope='col']")) - 1,
            12,
        )
        for lap, row in enumerate(_body_rows(page["tree"]), 1):
            yield lap, [parse_cell(cell) for cell in row[1 : n_starters + 1]]
