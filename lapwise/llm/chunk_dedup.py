"""Deduplicate passages by content-defined chunking with a gear rolling hash (Xia et al., 2016, "FastCDC").

A gap between words is a cut point if it has the minimum gear hash in some run of ``window`` gaps, or contains a line
break. A chunk extends from a cut point to the first one at least ``min_words`` later. A chunk starts at every cut point
and one ends at every line end, so chunks depend only on nearby bytes: an insertion changes the chunks it touches
without shifting any others. The first chunk with each digest is kept, and the rest are removed from their texts.

Only digests are shuffled, and no stage collects all occurrences of a chunk: a min aggregate per digest selects the
chunks to keep, and a document's duplicates are those of its chunks that were not selected.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.llm.columns import nest_row, unnest_row
from lapwise.llm.tasks import to_utf8_bytes, make_row_udf
from lapwise.operators.relational import (
    broadcast_if_small,
    lookup_join,
    with_columns_once,
)
from lapwise.sources.workspace import materialize

# One pseudorandom value per byte. Hashes are 16 bits wide, so a byte stops affecting the hash after 16 shifts.
GEAR_TABLE = np.array(
    [xxhash.xxh3_64_intdigest(bytes([byte])) & 0xFFFF for byte in range(256)], np.uint16
)

# Chunks are tracked in bitmasks, with this many chunks per block.
_BLOCK_SIZE = 63
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_DEDUP_RESULT_TYPE = pa.struct({"text": pa.binary(), "removed": pa.list_(_SPAN_TYPE)})


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every byte, doubling the summed window on each pass."""
    hashes = GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def find_chunk_boundaries(
    text: bytes, min_words: int, window: int
) -> list[tuple[int, int]]:
    """Return the sorted byte ranges of a text's chunks, aligned to word boundaries."""
    data = np.frombuffer(text, np.uint8)
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    if len(starts) < min_words:
        return []

    cut_before = np.zeros(len(starts) + 1, bool)
    cut_before[[0, -1]] = True
    cut_before[starts.searchsorted(np.flatnonzero(data == 0x0A))] = True
    line_ends = np.flatnonzero(cut_before[min_words:]) + min_words
    if len(ends) >= window:
        min_offsets = sliding_window_view(
            compute_gear_hashes(data)[ends - 1], window
        ).argmin(axis=1)
        cut_before[min_offsets + np.arange(1, len(min_offsets) + 1)] = True

    cuts = np.flatnonzero(cut_before)
    start_cuts = cuts[cuts + min_words <= len(starts)]
    end_cuts = cuts[cuts.searchsorted(start_cuts + min_words)]
    start_cuts = np.append(
        start_cuts, cuts[cuts.searchsorted(line_ends - min_words, "right") - 1]
    )
    return sorted(
        set(
            zip(
                starts[start_cuts].tolist(),
                ends[np.append(end_cuts, line_ends) - 1].tolist(),
            )
        )
    )


def _hash_chunks(text: bytes, min_words: int, window: int) -> np.ndarray:
    """Return the 128-bit digest of each chunk as two consecutive int64 values."""
    digests = [
        xxhash.xxh3_128_digest(text[start:end])
        for start, end in find_chunk_boundaries(text, min_words, window)
    ]
    return np.frombuffer(b"".join(digests), "<i8")


def _merge_ranges(
    text: bytes, ranges: list[tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    start, end = ranges[0]
    for next_start, next_end in ranges[1:]:
        if text[end:next_start].strip():
            yield start, end
            start = next_start
        end = max(end, next_end)
    yield start, end


def _remove_marked_chunks(
    text: bytes | None, repeats: list[dict] | None, min_words: int, window: int
) -> tuple:
    """Remove the marked chunks. Keep the whitespace on one side of each removed span, preferring a line break."""
    if repeats is None:
        return None, []
    bitmasks = {entry["block"]: entry["bits"] for entry in repeats}
    chunks = enumerate(find_chunk_boundaries(text, min_words, window))
    removed_spans = list(
        _merge_ranges(
            text,
            [
                bounds
                for i, bounds in chunks
                if bitmasks.get(i // _BLOCK_SIZE, 0) >> i % _BLOCK_SIZE & 1
            ],
        )
    )

    output = bytearray(text[: removed_spans[0][0]])
    for (_, end), (next_start, _) in zip(
        removed_spans, [*removed_spans[1:], (len(text), None)]
    ):
        segment = text[end:next_start]
        leading_whitespace = segment[: len(segment) - len(segment.lstrip())]
        if output and (b"\n" in leading_whitespace or leading_whitespace == segment):
            while output[-1:].isspace():
                output.pop()
            output += segment
        else:
            output += segment.lstrip()
    return bytes(output), removed_spans


def _find_duplicate_chunks(df: DataFrame, min_words: int, window: int) -> DataFrame:
    """Return bitmasks of the chunks that repeat an earlier digest, for each ``id`` and ``variant`` that has any."""
    digests_udf = make_row_udf(
        partial(_hash_chunks, min_words=min_words, window=window), pa.list_(pa.int64())
    )
    # Append one sentinel per block after a text's chunks. It has a unique digest, so it always survives deduplication.
    # Its ``chunk`` is the negated end index of the block. It sets the bits of all chunks in the block, and each
    # surviving chunk clears its own bit in the XOR.
    sentinels_sql = f"transform(sequence(0, n_chunks - 1, {_BLOCK_SIZE}), start -> -least(start + {_BLOCK_SIZE}, n_chunks))"
    entries = (
        df.select("id", "variant", digests_udf("bytes").alias("digests"))
        .selectExpr("*", "int(size(digests) DIV 2) AS n_chunks")
        .selectExpr(
            "*",
            f"explode(if(n_chunks > 0, concat(sequence(0, n_chunks - 1), {sentinels_sql}), NULL)) AS chunk",
        )
        .selectExpr(
            *("id", "variant", "chunk"),
            "if(chunk >= 0, digests[2 * chunk], xxhash64(id, variant, chunk)) AS high",
            "if(chunk >= 0, digests[2 * chunk + 1], xxhash64(chunk, variant, id)) AS low",
        )
    )
    first = F.min(F.struct("id", "variant", "chunk")).alias("first")
    first_occurrences = entries.groupBy("high", "low").agg(first).select("first.*")
    return (
        first_occurrences.selectExpr(
            "id",
            "variant",
            f"if(chunk >= 0, chunk, -chunk - 1) DIV {_BLOCK_SIZE} AS block",
            f"if(chunk >= 0, shiftleft(1L, chunk % {_BLOCK_SIZE}), ~shiftleft(-2L, (-chunk - 1) % {_BLOCK_SIZE})) AS bits",
        )
        .groupBy("id", "variant", "block")
        .agg(F.bit_xor("bits").alias("bits"))
        .filter("bits != 0")
        .groupBy("id", "variant")
        .agg(F.collect_list(F.struct("block", "bits")).alias("repeats"))
    )


def remove_duplicate_chunks(
    docs: DataFrame,
    *,
    min_words: int = 25,
    window: int = 12,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove chunks that occurred earlier from each text, adding the ``removed`` byte ranges and ``n_removed_bytes``.

    Earlier means a smaller id, or an earlier offset in the same text. Barring a 128-bit digest collision, anything
    removed is a duplicate of at least ``min_words`` words. A repeated passage is detected at any position if it has
    ``min_words + 2 * window - 2`` words after its first 16 bytes: about 50 words with the defaults. A few words
    remain at either end of it, except at the start or end of a line.

    Null, empty and short texts are unchanged, and a fully duplicated text becomes empty. Texts of any length are
    chunked whole, in linear time and memory. Rows with the same id and text count as one document and get the same
    result. Different texts with the same id are ordered by hash, and null ids sort first. Other columns are passed
    through, unless an output column of the same name replaces them. Empty input returns no rows.
    """
    if min_words < 1 or window < 1:
        raise ValueError("min_words and window must be at least 1")
    text = F.col("row")[text_column]
    nested = nest_row(docs, id=F.col(id_column), variant=F.xxhash64(text_column))
    duplicates = materialize(
        _find_duplicate_chunks(
            nested.withColumn("bytes", to_utf8_bytes(text)), min_words, window
        ),
        "repeats",
    )
    lookup = broadcast_if_small(duplicates, 48 + 32 * F.size("repeats"))

    remove_chunks_udf = make_row_udf(
        partial(_remove_marked_chunks, min_words=min_words, window=window),
        _DEDUP_RESULT_TYPE,
    )
    affected_text = F.when(F.col("repeats").isNotNull(), to_utf8_bytes(text))
    joined = lookup_join(nested, lookup, ["id", "variant"], "left", nulls_match=True)
    return unnest_row(
        with_columns_once(joined, edited=remove_chunks_udf(affected_text, "repeats")),
        {
            text_column: F.coalesce(F.col("edited.text").cast("string"), text),
            "removed": F.col("edited.removed"),
            "n_removed_bytes": F.expr(
                "aggregate(edited.removed, 0L, (sum, span) -> sum + span.end - span.start)"
            ),
        },
    )
