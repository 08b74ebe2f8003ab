"""Represent conversations as paths of turn digests, split into depth bands to keep the row size bounded.

Nearly every conversation fits in the first band and has a single path. Longer ones are numbered with a distributed
sort and have one path per band. Each path starts at its ``top``, the node reached by the preceding turns. All paths of
a conversation are full except the last, which may be empty.
"""

from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lapwise.llm.columns import text_or_empty
from lapwise.operators.ordering import with_row_number
from lapwise.operators.relational import broadcast_if_small, lookup_join, union_all
from lapwise.sources.workspace import materialize

# Binary layout of a turn in a path: the digest of its role and text, followed by the text size.
_DIGEST_BYTES, _SIZE_BYTES = 16, 4
TURN_BYTES = _DIGEST_BYTES + _SIZE_BYTES

PATH_KEY = ("conv_id", "top_depth")
_CHAINED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "top_depth": pa.int64(),
        "top": pa.binary(),
        "node": pa.binary(),
    }
)


def _extend_key(key: bytes, more: bytes) -> bytes:
    return sha256(key + more).digest()[:_DIGEST_BYTES]


def _derive_node_key(top_key: bytes, path_digest: bytes) -> bytes:
    """Derive a node's key from its top node's key and the digest of the turns between them. The root key is empty."""
    return (
        _extend_key(top_key, path_digest)
        if top_key and path_digest
        else top_key or path_digest
    )


def compute_keys_and_sizes(
    top_key: bytes, path: bytes
) -> tuple[list[bytes], list[int]]:
    """Return the key and last turn's text size for each node on a path, starting with the top node (size 0)."""
    turns = [
        path[start : start + TURN_BYTES] for start in range(0, len(path), TURN_BYTES)
    ]
    keys = [
        _derive_node_key(top_key, path_digest)
        for path_digest in accumulate(turns, _extend_key, initial=b"")
    ]
    return keys, [0, *(int.from_bytes(turn[_DIGEST_BYTES:]) for turn in turns)]


def split_by_turn_count(
    turns: DataFrame, threshold: int, order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split turns into those of conversations with fewer than ``threshold`` turns and the rest (None if empty).

    Turns of long conversations get a zero-based position column, ``place``, and are distributed across all tasks.
    """
    counts = turns.groupBy("conv_id").count()
    long_ids = materialize(
        counts.where(f"count >= {threshold}").drop("count"), "long-conversations"
    )
    if long_ids.isEmpty():
        return turns, None
    long_ids = broadcast_if_small(long_ids, 32)
    short_df, long_df = (
        lookup_join(turns, long_ids, ["conv_id"], how, nulls_match=True)
        for how in ("left_anti", "left_semi")
    )
    long_df = with_row_number(long_df, ["conv_id", *order_by])
    offsets = long_df.groupBy("conv_id").agg(F.expr("min(row_no) AS first_row"))
    long_df = lookup_join(long_df, offsets, ["conv_id"], nulls_match=True)
    return short_df, long_df.selectExpr(*turns.columns, "row_no - first_row AS place")


def _truncated_sha256(data: Column) -> Column:
    return F.substring(F.unhex(F.sha2(data, 256)), 1, _DIGEST_BYTES)


def _encode_turns(turns: DataFrame) -> DataFrame:
    role = text_or_empty("role")
    text = text_or_empty("text")
    size = F.unhex(F.lpad(F.hex(F.octet_length(text)), 2 * _SIZE_BYTES, "0"))
    encoded_turn = F.concat(
        _truncated_sha256(F.concat_ws(":", F.octet_length(role), role, text)), size
    )
    return turns.select(
        F.col("conv_id").cast("long"), "turn", encoded_turn.alias("step")
    )


def _aggregate_paths(encoded_turns: DataFrame) -> DataFrame:
    """Build one ``path`` per conversation and band, with the ``node`` it would reach if it started at the root."""
    return (
        encoded_turns.groupBy(*PATH_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(if(step IS NULL, NULL, struct(turn, step)))).step AS steps"
            )
        )
        .select(
            *PATH_KEY,
            F.unhex(
                F.array_join(F.transform("steps", lambda turn: F.hex(turn)), "")
            ).alias("path"),
            F.aggregate(
                "steps",
                F.lit(b""),
                lambda key, turn: _truncated_sha256(F.concat(key, turn)),
            ).alias("node"),
        )
    )


def _chain_bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each band to the end node of the previous one. Input must be sorted by conversation and depth."""
    node_key = b""
    for batch in batches:
        top_keys, node_keys = [], []
        for top_depth, path_digest in zip(
            batch["top_depth"].to_pylist(), batch["node"].to_pylist()
        ):
            top_keys.append(top_key := node_key if top_depth else b"")
            node_keys.append(node_key := _derive_node_key(top_key, path_digest))
        yield pa.record_batch(
            [batch["conv_id"], batch["top_depth"], top_keys, node_keys],
            schema=_CHAINED_SCHEMA,
        )


def _build_banded_paths(long_df: DataFrame, band_turns: int) -> DataFrame:
    banded_turns = long_df.selectExpr(
        "conv_id", f"place - place % {band_turns} AS top_depth", "place AS turn", "step"
    )
    next_bands = long_df.where(f"(place + 1) % {band_turns} = 0").selectExpr(
        "conv_id", "place + 1 AS top_depth"
    )
    bands = materialize(
        _aggregate_paths(union_all([banded_turns, next_bands])), "bands"
    )
    sorted_bands = (
        bands.drop("path").repartition("conv_id").sortWithinPartitions(*PATH_KEY)
    )
    return lookup_join(
        bands.drop("node"),
        sorted_bands.mapInArrow(_chain_bands, from_arrow_schema(_CHAINED_SCHEMA)),
        PATH_KEY,
        nulls_match=True,
    )


def conversation_paths(
    turns: DataFrame, conversations: DataFrame | None, band_turns: int
) -> DataFrame:
    """Return one row per ``conv_id`` and band, with its start node ``top``, ``top_depth``, ``path`` and end ``node``.

    ``conversations`` may list additional ids, which get an empty path.
    """
    short_df, long_df = split_by_turn_count(
        materialize(_encode_turns(turns), "turn-digests"), band_turns, ["turn", "step"]
    )
    if conversations is not None:
        listed_ids = conversations.select(F.col("conv_id").cast("long"))
        if long_df is not None:
            banded_ids = long_df.where("place = 0").select("conv_id")
            listed_ids = lookup_join(
                listed_ids, banded_ids, ["conv_id"], "left_anti", nulls_match=True
            )
        short_df = union_all([short_df, listed_ids])
    paths = _aggregate_paths(short_df.selectExpr("*", "0L AS top_depth")).withColumn(
        "top", F.lit(b"")
    )
    return (
        paths
        if long_df is None
        else paths.unionByName(_build_banded_paths(long_df, band_turns))
    )
