"""Pack documents into training sequences by best-fit decreasing (Ding et al., 2024, "Fewer Truncations").

Documents are split into pieces, which are placed longest first, each into the open sequence with the least free
space that still fits it. A segment tree over the remaining capacities finds that sequence in logarithmic time.

Pieces of equal length are interchangeable, as are sequences with equal free space. The algorithm therefore runs
on a histogram of lengths and places whole runs of pieces at once. The result is identical to packing the whole
corpus piece by piece on one machine, but the plan's size depends only on the capacity. Spark ranks the pieces
within each length and joins each piece to its run.
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapwise.llm.columns import nest_row, unnest_row
from lapwise.llm.numbering import (
    compute_bucket_offsets,
    content_hash,
    hash_bucket,
    with_ranks,
)
from lapwise.llm.segments import (
    ID_BYTES,
    make_cached_segment_encoder,
    cuts_at_words,
    pack_ids,
    make_whole_text_encoder,
)
from lapwise.llm.tasks import to_valid_utf8, flat_map
from lapwise.sources.workspace import materialize

_PIECES_SCHEMA = pa.schema(
    {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int,
    *,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns one row per piece with the document's id, ``piece`` (zero-based), ``start``, ``length`` and ``ids``, encoded
    as little-endian unsigned 32-bit integers. Only a document's first piece can be shorter than ``capacity``.

    A null or empty text produces one piece containing only ``end_id``. Every row produces its own pieces, including
    duplicates and rows with a null id. Other columns are ignored. Empty input produces empty output.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    splits_on_words = cuts_at_words(json.loads(tokenizer_json))
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def init_task() -> Callable:
        tokenizer = Tokenizer.from_str(broadcast_json.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        model = tokenizer.model

        def encode_text(text: str) -> list[int]:
            return tokenizer.encode(text, add_special_tokens=False).ids

        def encode_word(word: str) -> list[int]:
            return [token.id for token in model.tokenize(word)]

        encode = (
            make_cached_segment_encoder(tokenizer, encode_text, encode_word)
            if splits_on_words
            else make_whole_text_encoder(encode_text)
        )

        def split_into_pieces(ids: bytes) -> Iterator[tuple]:
            for piece_index, end in enumerate(
                reversed(range(len(ids) // ID_BYTES, 0, -capacity))
            ):
                start = max(0, end - capacity)
                yield piece_index, start, end - start, ids[
                    start * ID_BYTES : end * ID_BYTES
                ]

        return lambda texts: (
            split_into_pieces(ids + pack_ids([end_id])) for ids in encode(texts)
        )

    return flat_map(
        docs.select(id_column, to_valid_utf8(text_column).alias("source")),
        init_task,
        _PIECES_SCHEMA,
    )


class PackingRun(NamedTuple):
    """``n_pieces`` equal-length pieces, starting at ``first_rank``, placed in consecutive sequences, ``each`` per sequence."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    each: int
    first_offset: int


class _OpenSequences:
    """Ranges of sequence ids indexed by free space, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.largest = [0] * (2 * self.leaves)
        self.with_room: list[list[range]] = [[] for _ in range(self.leaves)]

    def _refresh(self, free_space: int) -> None:
        node = self.leaves + free_space
        self.largest[node] = free_space if self.with_room[free_space] else 0
        while node := node // 2:
            self.largest[node] = max(self.largest[2 * node], self.largest[2 * node + 1])

    def add(self, free_space: int, sequences: range) -> None:
        if free_space and sequences:
            self.with_room[free_space].append(sequences)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        if self.largest[1] < length:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.largest[2 * node] < length)
        free_space = node - self.leaves
        sequences = self.with_room[free_space].pop()
        self._refresh(free_space)
        return free_space, sequences


def plan_runs(counts: Mapping[int, int], capacity: int) -> list[PackingRun]:
    """Plan a best-fit decreasing packing for ``counts[length]`` pieces of each length.

    The best-fit sequence remains the best fit until it cannot hold another piece of the same length, so it takes
    as many as fit. Each length adds at most three ranges, and filling a range at least halves its free space, so
    there are O(capacity log capacity) runs regardless of the number of pieces.
    """
    open_sequences = _OpenSequences(capacity)
    n_opened = 0
    runs = []
    for length in sorted(counts, reverse=True):
        n_placed = 0
        while n_remaining := counts[length] - n_placed:
            best_fit = open_sequences.take_tightest(length)
            if best_fit is None:
                best_fit = capacity, range(
                    n_opened, n_opened + max(1, n_remaining // (capacity // length))
                )
                n_opened = best_fit[1].stop
            free_space, sequences = best_fit
            per_sequence = min(free_space // length, n_remaining)
            filled = sequences[: n_remaining // per_sequence]
            runs.append(
                PackingRun(
                    length,
                    n_placed,
                    per_sequence * len(filled),
                    filled.start,
                    per_sequence,
                    capacity - free_space,
                )
            )
            open_sequences.add(free_space - per_sequence * length, filled)
            open_sequences.add(free_space, sequences[len(filled) :])
            n_placed += per_sequence * len(filled)
    return runs


def pack(
    pieces: DataFrame,
    capacity: int,
    *,
    length_column: str = "length",
    key_columns: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, both zero-based and without gaps.

    The result is deterministic for a given set of rows. Pieces of equal length are ordered by a hash of
    ``key_columns``, which should be mostly unique; duplicate rows each get their own position. A length that is
    null, below 1 or above the capacity raises ``ValueError``. Other columns are passed through; existing
    ``sequence_id`` and ``offset`` columns are overwritten. Empty input produces empty output.
    """
    spark = pieces.sparkSession
    key_hash = F.xxhash64(*key_columns)
    rows = nest_row(
        pieces,
        length=F.col(length_column).cast("long"),
        draw=key_hash,
        bucket=hash_bucket(spark, key_hash),
    )
    rows = materialize(rows, "pieces")

    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(rows.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    plan = np.array(plan_runs(counts, capacity), np.int64).reshape(
        -1, len(PackingRun._fields)
    )
    runs = spark.createDataFrame(pa.table(dict(zip(PackingRun._fields, plan.T))))

    assigned = (
        with_ranks(
            rows,
            compute_bucket_offsets(rows, ["length"]),
            ["length"],
            ["draw", content_hash(F.col("row"))],
        )
        .join(F.broadcast(runs), "length")
        .filter("rank >= first_rank AND rank < first_rank + n_pieces")
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) DIV each")
    offset = F.expr("first_offset + (rank - first_rank) % each * length")
    return unnest_row(assigned, {"sequence_id": sequence_id, "offset": offset})


def assemble_sequences(
    packed_pieces: DataFrame, key_columns: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and its pieces' ``offsets`` (for attention masks) and ``keys``.

    A sequence never has more pieces than tokens, regardless of text length. Duplicate pieces and null keys are
    preserved. Other columns are ignored. Empty input produces empty output.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "ids", F.struct(*key_columns).alias("key")))
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .withColumn("ids", ids)
    )
    return sequences.selectExpr(
        "sequence_id", "ids", "parts.offset AS offsets", "parts.key AS keys"
    )
