"""Detect periodic runs in text: spans of words that repeat with a fixed period.

A square (tandem repeat) is a span that occurs twice in a row; it is branching if the next word breaks the repetition.
Every run ends in a branching square. One of period d starts at i if and only if suffixes i and i + d lie in different
children of an LCP interval of depth d (Stoye and Gusfield, 2002). One of the two is then outside the largest child, so
only suffixes of the smaller children need to check d positions ahead and behind. Left-rotating a square gives its run.

Each task processes many texts in one suffix array, in which no two texts share a symbol. No shuffle is needed.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.llm.columns import nest_row, unnest_row
from lapwise.llm.suffix_arrays import (
    STEP_CELLS,
    ChildIntervals,
    longest_common_extension,
    build_lcp_array,
    find_smaller_children,
    build_suffix_array,
)
from lapwise.llm.tasks import to_utf8_bytes, make_batch_udf
from lapwise.operators.relational import with_columns_once

MIN_RUN_WORDS = 12

_RUN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
_RESULT_TYPE = pa.struct({"runs": pa.list_(_RUN_TYPE), "collapsed": pa.binary()})


class _EncodedWords(NamedTuple):
    """A batch of texts with words encoded as integer ``symbols``, delimited by unique sentinels at ``borders``.

    ``byte_ends`` holds each word's end byte offset within its text.
    """

    symbols: np.ndarray
    borders: np.ndarray
    byte_ends: np.ndarray


def _encode_words(texts: list[bytes]) -> _EncodedWords:
    joined = b" ".join([b"", *texts, b""])
    data = np.frombuffer(joined, np.uint8)
    in_word = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
    offsets = np.append(0, np.flatnonzero(in_word[1:] != in_word[:-1]) + 1)
    segments = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(joined)],
    )
    encoded_words = segments.take(np.arange(1, len(segments), 2)).dictionary_encode()

    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    word_ends = offsets[2::2]
    words_before = word_ends.searchsorted(text_starts)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(words_before))
    boundaries = words_before + np.arange(len(texts) + 1)
    word_positions = np.arange(len(word_ends)) + text_indices + 1

    symbols, byte_ends = np.zeros((2, boundaries[-1] + 1), np.int64)
    symbols_per_text = len(encoded_words.dictionary) + 1
    symbols[boundaries] = np.arange(len(boundaries)) * symbols_per_text
    symbols[word_positions] = (
        text_indices * symbols_per_text + encoded_words.indices.to_numpy() + 1
    )
    byte_ends[word_positions] = word_ends - text_starts[text_indices]
    return _EncodedWords(symbols, boundaries, byte_ends)


def _find_squares_in_children(
    children: ChildIntervals, suffix_array: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the ends and periods of branching squares with either half starting at a suffix in these child intervals."""
    sizes = children.end - children.start
    suffixes = suffix_array[
        np.arange(sizes.sum()) + np.repeat(children.end - sizes.cumsum(), sizes)
    ]
    start, end, parent_start, parent_end, depth = (
        np.repeat(column, sizes) for column in children
    )
    squares = []
    for other_suffixes in (suffixes + depth, np.maximum(suffixes - depth, 0)):
        rank = ranks[other_suffixes]
        in_sibling = (
            (parent_start <= rank)
            & (rank < parent_end)
            & ((rank < start) | (end <= rank))
        )
        periods = depth[in_sibling]
        squares.append(
            [
                np.maximum(suffixes[in_sibling], other_suffixes[in_sibling]) + periods,
                periods,
            ]
        )
    return np.hstack(squares)


def find_branching_squares(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ends and periods of all branching squares, sorted by end, then period. A square may appear twice."""
    suffix_array, ranks = build_suffix_array(symbols)
    children = find_smaller_children(build_lcp_array(symbols, suffix_array, ranks))
    split_points = (
        np.flatnonzero(np.diff((children.end - children.start).cumsum() // STEP_CELLS))
        + 1
    )
    batches = zip(*(np.split(column, split_points) for column in children))
    ends, periods = np.hstack(
        [
            _find_squares_in_children(ChildIntervals(*batch), suffix_array, ranks)
            for batch in batches
        ]
    )
    sort_order = np.lexsort((periods, ends))
    return ends[sort_order], periods[sort_order]


def find_maximal_runs(symbols: np.ndarray) -> np.ndarray:
    """Return a (start, length, smallest period) row for each run, sorted by start, then period.

    At each end position, the shortest square is extended left into a run, and the squares it covers are merged into it.
    Only O(log n) runs end at any position, so even one word repeated a million times takes just a few iterations.
    """
    ends, periods = find_branching_squares(symbols)
    runs = np.zeros((0, 3), np.int64)
    while len(ends):
        is_shortest = np.diff(ends, prepend=-1) != 0
        end = ends[is_shortest]
        period = periods[is_shortest]
        length = 2 * period + longest_common_extension(
            symbols, end - 2 * period - 1, end - period - 1, direction=-1
        )
        runs = np.vstack([runs, np.column_stack([end - length, length, period])])
        is_uncovered = 2 * periods > length[is_shortest.cumsum() - 1]
        ends = ends[is_uncovered]
        periods = periods[is_uncovered]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _remove_ranges(text: bytes, byte_ranges: list[tuple[int, int]]) -> bytes:
    segments, position = [], 0
    for start, end in sorted(byte_ranges):
        segments.append(text[position:start])
        position = max(position, end)
    return b"".join([*segments, text[position:]])


def _find_and_collapse_runs(texts: list[bytes], min_words: int) -> pa.Array:
    """Return each text's runs and the text with their repetitions removed (null if it has no runs)."""
    symbols, boundaries, byte_ends = _encode_words(texts)
    runs = find_maximal_runs(symbols)
    runs = runs[runs[:, 1] >= min_words]
    results = []
    for text, first_word, text_runs in zip(
        texts, boundaries + 1, np.split(runs, runs[:, 0].searchsorted(boundaries[1:-1]))
    ):
        repeat_ranges = [
            (byte_ends[start + period - 1], byte_ends[start + length - 1])
            for start, length, period in text_runs
        ]
        relative_runs = [
            (start - first_word, length, period) for start, length, period in text_runs
        ]
        results.append(
            (
                relative_runs,
                _remove_ranges(text, repeat_ranges) if repeat_ranges else None,
            )
        )
    return pa.array(results, _RESULT_TYPE)


def find_runs(
    docs: DataFrame, *, min_words: int = MIN_RUN_WORDS, text_column: str = "text"
) -> DataFrame:
    """Add each document's periodic ``runs`` and its ``collapsed`` text.

    A run has a ``start`` (zero-based word index), a ``length`` and its smallest ``period``. It spans at least two
    periods and ``min_words`` words, and cannot be extended in either direction. Runs may overlap and are sorted by start
    and period. Words are split on ASCII whitespace and compared byte by byte. ``collapsed`` omits every word after the
    first period of any run, along with the whitespace before that word; the rest is unchanged.

    Null and empty texts have no runs and are left unchanged. Texts are never truncated and take O(n log^2 n) time and
    about 200 bytes of memory per word. Rows are processed independently, so duplicates get identical results. Other
    columns are passed through; existing ``runs`` and ``collapsed`` columns are overwritten. Empty input produces
    empty output.
    """
    find_runs_udf = make_batch_udf(
        partial(_find_and_collapse_runs, min_words=min_words), _RESULT_TYPE
    )
    text = F.col("row")[text_column]
    docs_with_runs = with_columns_once(
        nest_row(docs), found=find_runs_udf(to_utf8_bytes(text))
    )
    collapsed = F.coalesce(F.col("found.collapsed").cast("string"), text)
    return unnest_row(
        docs_with_runs, {"runs": F.col("found.runs"), "collapsed": collapsed}
    )
