"""Extract links, options and table cells from HTML.

Handling nesting and omitted end tags requires a stack, which column expressions lack, so parsing runs in
Python on Arrow batches. The UDFs only return raw text; all interpretation is done in Spark.
"""

import re
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from html import unescape
from html.entities import html5
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKEN = re.compile(
    r"""<(?:
        (script|style|textarea|title|iframe|noembed|noframes|xmp)(?=[\s/>])
            .*? (?:</\1(?=[\s/>])[^>]*+>|\Z)                                            # holds no elements
      | (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+) >?       # tag and attributes
      | !-- (?:-?>|.*?(?:--!?>|\Z))                                                     # comment
      | [!?/][^>]*+>?                                                                   # declaration
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# Named entities require a semicolon: in a URL, '&copy=1' is a query parameter, not a copyright sign.
_ATTRIBUTE_ENTITY = re.compile(r"&#[0-9]+;?|&#[xX][0-9a-fA-F]+;?|&[0-9a-zA-Z]+;")

# CSS classes of the divs that contain the navigation menus on the results sites.
_MENU_CLASSES = frozenset({"navilevel1", "navilevel3", "tabletitle"})
_CONTEXT_TAGS = ("p", "select", "optgroup")

# Convert to Arrow in small chunks, because parsed text takes many times more memory as Python objects.
_PAGES_PER_CHUNK = 32

_CELL_TAGS = {"td", "th"}
_ROW_GROUP_TAGS = {"thead", "tbody", "tfoot"}
_TABLE_SCOPE_TAGS = {"table", "caption", *_CELL_TAGS}
_BLOCK_TAGS = set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section summary ul".split()
)

# Maps each tag to (target tags, boundary tags) rules: close the nearest open target, unless a boundary is nearer.
# Unlisted tags, such as <b> or <br>, don't affect the extracted data.
_IMPLIED_END_RULES = {
    **{tag: [({"p"}, _TABLE_SCOPE_TAGS)] for tag in ("hr", *_BLOCK_TAGS)},
    **{tag: [(_CELL_TAGS, {"tr", "table"})] for tag in _CELL_TAGS},
    **{
        tag: [({"tr", "caption"}, {"table"})]
        for tag in ("tr", "caption", *_ROW_GROUP_TAGS)
    },
    "table": [({"table"}, {"caption", *_CELL_TAGS}), ({"p"}, _TABLE_SCOPE_TAGS)],
    "select": [({"select"}, _TABLE_SCOPE_TAGS)],
    "optgroup": [({"option"}, {"select"}), ({"optgroup"}, {"select"})],
    "option": [({"option"}, {"select", "optgroup"})],
    "a": [({"a"}, _BLOCK_TAGS | _TABLE_SCOPE_TAGS)],
    "span": [],
    **{
        f"/{tag}": [({tag}, _TABLE_SCOPE_TAGS)]
        for tag in ("select", "optgroup", "option", *_BLOCK_TAGS)
    },
    **{
        f"/{tag}": [({tag}, {"table"})]
        for tag in ("tr", *_ROW_GROUP_TAGS, *_TABLE_SCOPE_TAGS)
    },
    **{f"/{tag}": [({tag}, _BLOCK_TAGS | _TABLE_SCOPE_TAGS)] for tag in ("a", "span")},
}
# Fast path: these make up most of a page's tags and close only the innermost element.
_SIMPLE_END_TAGS = {"/td", "/th", "/tr", "/span"}


def _decode_entity(found: re.Match) -> str:
    return (
        unescape(found[0]) if found[0][1] == "#" else html5.get(found[0][1:], found[0])
    )


class _Element:
    """An HTML element whose text is the slice ``start:end`` of the page's text fragments.

    ``menus`` holds the menu classes of this element and its ancestor divs. For links and options, ``context`` maps
    each of ``_CONTEXT_TAGS`` to the nearest such ancestor. Both are precomputed to avoid walking up the tree.
    """

    context: dict[str, "_Element"]

    def __init__(self, tag: str, markup: str, parent: "_Element | None", start: int):
        self.tag = tag
        self.markup = markup
        self.start = start
        self.end: int | None = None
        self.children: list[_Element] = []
        self.menus: frozenset[str] = parent.menus if parent else frozenset()
        if tag == "div" and markup:
            self.menus |= _MENU_CLASSES.intersection(self.classes())

    def get(self, attribute: str) -> str | None:
        for name, *value in _ATTRIBUTE.findall(self.markup):
            if name.lower() == attribute:
                return _ATTRIBUTE_ENTITY.sub(_decode_entity, "".join(value))
        return None

    def classes(self) -> list[str]:
        return (self.get("class") or "").split()

    def outermost(self, tag: str) -> list["_Element"]:
        matches, stack = [], self.children[::-1]
        while stack:
            element = stack.pop()
            if element.tag == tag:
                matches.append(element)
            else:
                stack += element.children[::-1]
        return matches

    def cells(self) -> list["_Element"]:
        return [child for child in self.children if child.tag in _CELL_TAGS]


class _Page:
    """A parsed page: its elements in document order and the text fragments between its tags."""

    def __init__(self, html: str):
        tokens = _TOKEN.split(html.replace("\r\n", "\n").replace("\r", "\n"))
        self.pieces = [
            unescape(fragment) if "&" in fragment else fragment
            for fragment in tokens[0::4]
        ]
        self.elements: list[_Element] = []
        self._open = [_Element("", "", None, 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        # A link that was closed implicitly rather than by its end tag; it is reopened at the next non-blank text.
        self._interrupted: _Element | None = None
        stack, depths = self._open, self._depths
        for index, (tag, markup) in enumerate(zip(tokens[2::4], tokens[3::4]), 1):
            innermost_tag = stack[-1].tag
            if (
                tag in _SIMPLE_END_TAGS
                and tag[1:] == innermost_tag
                and not self._interrupted
            ):
                stack.pop().end = index
                depths[innermost_tag].pop()
            elif tag == "span" or (tag == "td" and innermost_tag == "tr"):
                self._start(tag, markup, index)
            elif tag and (tag := tag.lower()) in _IMPLIED_END_RULES:
                for target_tags, boundary_tags in _IMPLIED_END_RULES[tag]:
                    self._end(target_tags, boundary_tags, index)
                if tag in ("a", "/a"):
                    self._interrupted = None
                if tag[0] != "/" and tag != "hr":
                    self._start(tag, markup, index)
            if self._interrupted and self.pieces[index].strip():
                self._start("a", self._interrupted.markup, index)
                self._interrupted = None

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _end(self, target_tags: set[str], boundary_tags: set[str], index: int) -> None:
        """Close the nearest open element in ``target_tags`` and its descendants, unless a boundary tag is nearer."""
        if self._open[-1].tag in target_tags:
            depth = len(self._open) - 1
        elif (
            self._open[-1].tag in boundary_tags
            or not (depth := self._innermost(target_tags))
            or depth < self._innermost(boundary_tags)
        ):
            return
        while len(self._open) > depth:
            element = self._open.pop()
            element.end = index
            self._depths[element.tag].pop()
            if element.tag == "a":
                self._interrupted = element
            elif element.tag in _TABLE_SCOPE_TAGS:
                self._interrupted = None

    def _start(self, tag: str, markup: str, index: int) -> None:
        element = _Element(tag, markup, self._open[-1], index)
        if tag in ("a", "option"):
            element.context = {
                name: self._open[depths[-1]]
                for name in _CONTEXT_TAGS
                if (depths := self._depths.get(name))
            }
        elif tag in _TABLE_SCOPE_TAGS:
            self._interrupted = None
        self._open[-1].children.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append(element)
        self.elements.append(element)

    def all(self, tag: str) -> list[_Element]:
        return [element for element in self.elements if element.tag == tag]

    def text(self, element: _Element) -> str:
        return "".join(self.pieces[element.start : element.end])

    def text_around(self, element: _Element, excluded_elements: list[_Element]) -> str:
        text, start = "", element.start
        for excluded in excluded_elements:
            text += "".join(self.pieces[start : excluded.start])
            start = excluded.end or len(self.pieces)
        return text + "".join(self.pieces[start : element.end])


def _find_header_rows(rows: list[_Element]) -> list[_Element]:
    return [
        row
        for row in rows
        if "tablehead" in row.markup and "tablehead" in row.classes()
    ]


def _find_body_rows(rows: list[_Element]) -> list[_Element]:
    return [row for row in rows if "tablecol" in (row.get("class") or "")]


def _links(page: _Page) -> list[tuple]:
    records = []
    for link in page.all("a"):
        menus = sorted(link.context["p"].menus) if "p" in link.context else []
        records.append(("a", link.get("href"), page.text(link), menus, False))
    for option in page.all("option"):
        menus = (
            [option.context["select"].get("name")] if "select" in option.context else []
        )
        records.append(
            (
                "option",
                option.get("value"),
                page.text(option),
                menus,
                "optgroup" in option.context,
            )
        )
    return [link for link in records if link[1] is not None]


def _extract_race_tables(page: _Page) -> list[tuple]:
    def parse_cell(cell: _Element) -> tuple:
        if links := cell.children and cell.outermost("a"):
            return page.text(cell), page.text(links[0]), links[0].get("href")
        return page.text(cell), None, None

    def parse_table(rows: list[_Element]) -> tuple:
        headers = [
            page.text(cell)
            for row in _find_header_rows(rows)[:1]
            for cell in row.cells()
            if cell.tag == "th"
        ]
        return headers, [
            [parse_cell(cell) for cell in row.cells()] for row in _find_body_rows(rows)
        ]

    return [
        parse_table(table.outermost("tr"))
        for table in page.all("table")
        if table.get("cellspacing") == "0" and table.get("align") == "Center"
    ]


def _extract_lap_grid(page: _Page) -> tuple:
    def parse_cell(cell: _Element) -> tuple:
        spans = cell.outermost("span")
        return page.text(spans[0]) if spans else None, page.text_around(cell, spans)

    rows = page.all("tr")
    column_count = sum(
        cell.tag == "th" and cell.get("scope") == "col"
        for row in _find_header_rows(rows)
        for cell in row.cells()
    )
    return column_count, [
        [parse_cell(cell) for cell in row.cells()] for row in _find_body_rows(rows)
    ]


def _to_arrow_array(records: Iterator[object], result_type: pa.DataType) -> pa.Array:
    """Convert a batch of parsed pages to an Arrow array, in chunks to limit memory use."""
    arrays = [pa.array([], result_type)]
    while chunk := list(islice(records, _PAGES_PER_CHUNK)):
        arrays.append(pa.array(chunk, result_type))
    return pa.concat_arrays(arrays)


def _parse_html_column(
    html: Column, extractor: Callable[[_Page], object], result_type: pa.DataType
) -> Column:
    def read_markup(pages: pa.Array) -> pa.Array:
        return _to_arrow_array(
            (
                extractor(_Page(page.as_py())) if page.is_valid else None
                for page in pages
            ),
            result_type,
        )

    return F.arrow_udf(read_markup, from_arrow_type(result_type))(html)


def _grid_type(*cell_fields: str) -> pa.DataType:
    return pa.list_(pa.list_(pa.struct(dict.fromkeys(cell_fields, pa.string()))))


_STRING_LIST_TYPE = pa.list_(pa.string())
_LINK_TYPE = pa.struct(
    {
        **dict.fromkeys(("tag", "target", "text"), pa.string()),
        "menus": _STRING_LIST_TYPE,
        "grouped": pa.bool_(),
    }
)
_RACE_TABLE_TYPE = pa.struct(
    {"headers": _STRING_LIST_TYPE, "lines": _grid_type("text", "link_text", "href")}
)
_READERS = {
    "links": (_links, pa.list_(_LINK_TYPE)),
    "race_tables": (_extract_race_tables, pa.list_(_RACE_TABLE_TYPE)),
    "lap_grid": (
        _extract_lap_grid,
        pa.struct(
            {"columns": pa.int32(), "lines": _grid_type("span_text", "other_text")}
        ),
    ),
}


def links(html: Column) -> Column:
    """Extract the links and options that have a ``target`` (href or value), with their ``tag`` and ``text``.

    ``menus`` holds the menu classes of the divs enclosing a link's paragraph, or the name of an option's
    select. ``grouped`` is true for options inside an optgroup.
    """
    return _parse_html_column(html, *_READERS["links"])


def race_tables(html: Column) -> Column:
    """Extract the race tables as ``headers`` and ``lines`` of cells, each with its text and first link."""
    return _parse_html_column(html, *_READERS["race_tables"])


def lap_grid(html: Column) -> Column:
    """Extract the number of header ``columns`` and ``lines`` of cells, each with its first span and non-span text."""
    return _parse_html_column(html, *_READERS["lap_grid"])


def extract_contents(html: Column, **conditions: Column) -> Column:
    """Extract any of ``links``, ``race_tables`` and ``lap_grid`` in one parse; each is null unless its condition is true."""
    extractors = [_READERS[name][0] for name in conditions]
    result_type = pa.struct({name: _READERS[name][1] for name in conditions})

    def parse_page(text: str, flags: list[bool]) -> tuple:
        page = _Page(text)
        return tuple(
            extractor(page) if enabled else None
            for extractor, enabled in zip(extractors, flags)
        )

    def read_markup(pages: pa.Array, page_flags: pa.Array) -> pa.Array:
        return _to_arrow_array(
            (
                parse_page(page.as_py(), flags)
                for page, flags in zip(pages, page_flags.to_pylist())
            ),
            result_type,
        )

    return F.arrow_udf(read_markup, from_arrow_type(result_type))(
        html, F.array(*conditions.values())
    )
