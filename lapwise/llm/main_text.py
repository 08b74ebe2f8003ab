"""Extract the main text of web pages using per-host wrapper induction.

``infer_wrappers`` aligns all pages of a host into one union-free regular expression: first within each task, then
within salted partitions, and finally across partitions. Only expressions are shuffled, and salting spreads a skewed
host over many tasks. ``extract_main_text`` aligns each page with its host's wrapper. The wrapper records which slots
are template constants, which contain links, and which part usually holds the content, so even a one-line article can
be distinguished from longer boilerplate beside it. Markup hints (``nav``, ``article``, class names) are also used.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.llm.article import select_article_blocks
from lapwise.llm.columns import unnest_row
from lapwise.llm.page_tokens import Tokenizer
from lapwise.llm.tasks import MemoCache, to_valid_utf8, flat_map
from lapwise.llm.wrappers import (
    Term,
    serialize_wrapper,
    generalise,
    load,
    build_page_expression,
    induce_template,
)
from lapwise.operators.relational import broadcast_if_small
from lapwise.sources.workspace import materialize

# Terms rarer than this share are pruned, but only once a wrapper grows to 100 times the average page size.
MIN_SHARE = 0.01

_PARTITIONS_PER_HOST = 1024
_MAX_TERMS_IN_MEMORY = 50_000
_MAX_WRAPPERS_IN_MEMORY = 128
_ROWS_PER_BATCH = 256
_PARTIAL_WRAPPER_SCHEMA = pa.schema(
    {"host": pa.string(), "layout": pa.int64(), "wrapper": pa.binary()}
)
_PARTIAL_WRAPPER_DDL = "host string, layout long, wrapper binary"


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )


def _to_record_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*batch_rows))), _PARTIAL_WRAPPER_SCHEMA
        )


def _layouts(pages: Iterator[list]) -> Iterator[tuple]:
    """Yield page expressions, pre-aggregated by host and layout."""
    tokenizer = Tokenizer()
    buffer = {}
    n_buffered_terms = 0

    def flush() -> Iterator[tuple]:
        while buffer:
            key, wrapper = buffer.popitem()
            yield *key, serialize_wrapper(wrapper)

    for host, html in pages:
        page = build_page_expression(tokenizer.tokens(html))[0]
        for term in (terms := page.walk()):
            term.blocks = None
        key = host, xxhash.xxh3_64_intdigest(str(page).encode()) >> 1
        n_buffered_terms += 0 if key in buffer else len(terms)
        buffer[key] = generalise(buffer[key], page) if key in buffer else page
        if n_buffered_terms >= _MAX_TERMS_IN_MEMORY:
            yield from flush()
            n_buffered_terms = 0
    yield from flush()


def _merge_wrappers(rows: Iterator[list], min_share: float) -> Iterator[tuple]:
    """Merge partial wrappers into one per host and salt. Rows must be sorted by host, salt and layout."""
    for (host, salt), group_rows in groupby(rows, itemgetter(0, 1)):
        by_layout = groupby(group_rows, itemgetter(2))
        layouts = (
            reduce(generalise, (load(serialized) for *_, serialized in layout_rows))
            for _, layout_rows in by_layout
        )
        yield host, salt, serialize_wrapper(induce_template(layouts, min_share))


def extract_page_text(html: str, wrapper: Term | None, tokenizer: Tokenizer) -> str:
    """Return the main text of a single page, one line per block."""
    page, blocks = build_page_expression(tokenizer.tokens(html))
    return "\n".join(
        [
            blocks[index]
            for index in select_article_blocks(
                generalise(wrapper, page) if wrapper else page
            )
        ]
    )


def _map_partitions(
    rows: DataFrame, func: Callable[[Iterator[list]], Iterator[tuple]]
) -> DataFrame:
    return rows.mapInArrow(
        lambda batches: _to_record_batches(func(_iter_rows(batches))),
        _PARTIAL_WRAPPER_DDL,
    )


def _extract_host(url: str) -> Column:
    return F.lower(
        F.regexp_extract(
            to_valid_utf8(url),
            r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)",
            1,
        )
    )


def infer_wrappers(
    pages: DataFrame,
    *,
    min_share: float = MIN_SHARE,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Infer one ``wrapper`` per ``host`` from all of its pages. Pages without a host are skipped.

    Layouts are aligned in a fixed order, so the result doesn't depend on how the pages are partitioned. A wrapper keeps
    all terms of its templates, including rare ones, until it reaches ``1 / min_share`` times the average page size.
    Rare terms are then pruned; their content is still parsed during extraction and scored on its own text and markup.
    Set ``min_share`` to 0 to disable pruning.
    """
    host_pages = pages.select(
        _extract_host(url_column).alias("host"),
        to_valid_utf8(html_column).alias("html"),
    ).filter("host != ''")
    wrappers = _map_partitions(host_pages, _layouts)
    for n_salts in (_PARTITIONS_PER_HOST, 1):
        salted = wrappers.select(
            "host", (F.col("layout") % n_salts).alias("part"), "layout", "wrapper"
        )
        sorted_wrappers = salted.repartition("host", "part").sortWithinPartitions(
            "host", "part", "layout"
        )
        wrappers = _map_partitions(
            sorted_wrappers, partial(_merge_wrappers, min_share=min_share)
        )
    return wrappers.select("host", "wrapper")


def format_wrapper(wrapper: bytes) -> str:
    """Format a serialized wrapper as a regular expression over tags and ``#text``."""
    return str(load(wrapper))


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    *,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Replace the HTML column with each page's main ``text`` and its length, ``n_chars``.

    The text contains the article's blocks in page order, one per line; ``<br>`` ends a block. ``wrappers`` is the
    output of ``infer_wrappers``, for example from an earlier crawl; by default it is inferred from ``pages``.

    Null or empty HTML and boilerplate-only pages produce an empty string. A page with an unknown host or a null URL is
    processed without a wrapper. Pages are parsed in full regardless of length, depth or width. If containers tie on
    weight, the first becomes the article's core. Duplicate rows get the same text, and neither duplicates nor revisions
    cause an article to be treated as a template constant. Other columns are passed through; existing ``text`` and
    ``n_chars`` columns are overwritten. Empty input returns an empty DataFrame.
    """
    if wrappers is None:
        wrappers = materialize(
            infer_wrappers(pages, url_column=url_column, html_column=html_column),
            "wrappers",
        )

    def init_task() -> Callable:
        tokenizer = Tokenizer()
        wrapper_cache = MemoCache(load, _MAX_WRAPPERS_IN_MEMORY)

        def extract_text(html: str, wrapper: bytes | None) -> list[tuple]:
            return [
                (
                    extract_page_text(
                        html, wrapper_cache[wrapper] if wrapper else None, tokenizer
                    ),
                )
            ]

        return partial(map, extract_text)

    passthrough = F.struct("*").dropFields(f"`{html_column}`")
    rows = pages.select(
        passthrough.alias("row"),
        _extract_host(url_column).alias("host"),
        to_valid_utf8(html_column).alias("html"),
    )
    wrapper_lookup = broadcast_if_small(
        wrappers, F.length("wrapper") + F.octet_length("host") + 32
    )
    with_wrappers = rows.join(wrapper_lookup, "host", "left").select(
        "row", "html", "wrapper"
    )
    texts = flat_map(with_wrappers, init_task, pa.schema({"text": pa.string()}))
    return unnest_row(
        texts, {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    )
