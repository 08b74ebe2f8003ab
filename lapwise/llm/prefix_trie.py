"""Build a trie of shared conversation prefixes by bottom-up aggregation.

Aggregation starts at the maximum depth. At each depth, the conversations that end there are merged with the nodes
propagated from the level below; each node then drops its last turn to find its parent and adds its totals to it. Nodes
are therefore discovered and aggregated in a single pass.

Running one Spark job per depth would cost hundreds of shuffles for a single long conversation. Instead, the distinct
conversations are sorted as paths of turn digests, which makes every subtree a contiguous range, and each task
aggregates its own range partition block by block. Only prefixes of a partition's first or last path can have members in
other partitions. Those nodes stay open and are emitted as two boundary paths with partial totals, and the boundary
paths of all tasks are aggregated the same way in a second pass. Partitions stay balanced no matter how many
conversations share a prefix, and text is never shuffled.

A very long conversation is split into one path per band of depths. The deeper bands are aggregated first, all together,
and their totals are propagated to the ends of the paths above them. Bands are aggregated only twice, whatever their
depth.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lapwise.llm.conversation_paths import (
    PATH_KEY,
    TURN_BYTES,
    conversation_paths,
    compute_keys_and_sizes,
)
from lapwise.operators.relational import broadcast_if_small, lookup_join, union_all
from lapwise.sources.workspace import materialize, materialize_step

# Approximate number of turns whose nodes a task holds in memory at a time.
BLOCK_TURNS = 50_000
# Maximum number of turns of a conversation stored in one row.
BAND_TURNS = 1024

_TOTALS_FIELDS = dict.fromkeys(
    ["conv_id", "n_convs", "n_ends", "n_children", "n_leaves", "saved_bytes"],
    pa.int64(),
)
_NODE_FIELDS = {
    "node": pa.binary(),
    "parent": pa.binary(),
    "depth": pa.int64(),
    "turn_bytes": pa.int64(),
    **_TOTALS_FIELDS,
}
_LINK_FIELDS = {
    "parent_conv_id": pa.int64(),
    "parent_is_open": pa.bool_(),
    "was_open": pa.bool_(),
}
_DEPTH_TOTALS_TYPE = pa.list_(pa.struct({"depth": pa.int64(), **_TOTALS_FIELDS}))
_PATH_FIELDS = {
    "top": pa.binary(),
    "top_depth": pa.int64(),
    "path": pa.binary(),
    "counted": _DEPTH_TOTALS_TYPE,
}
# Each task returns both finalized nodes and open paths in a single table.
_AGGREGATED_SCHEMA = pa.schema(_NODE_FIELDS | _LINK_FIELDS | _PATH_FIELDS)


class PrefixTrie(NamedTuple):
    """The trie's ``nodes``, plus ``ends``, which maps each ``conv_id`` to the ``node`` where it ends."""

    nodes: DataFrame
    ends: DataFrame


@dataclass
class _NodeTotals:
    """Running totals for a node, covering the conversations that end there and its finalized children."""

    conv_id: int | None = None
    n_convs: int = 0
    n_ends: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_bytes: int = 0

    def add(
        self,
        conv_id: int | None,
        n_convs: int,
        n_ends: int,
        n_children: int,
        n_leaves: int,
        saved_bytes: int,
    ) -> None:
        if conv_id is not None and (self.conv_id is None or conv_id < self.conv_id):
            self.conv_id = conv_id
        self.n_convs += n_convs
        self.n_ends += n_ends
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved_bytes += saved_bytes


class _Path:
    """The turns below a ``top`` node, with each prefix's key and partial totals (``counted``) by relative depth."""

    def __init__(self, top: bytes, top_depth: int, path: bytes, counted: list[dict]):
        self.top = top
        self.top_depth = top_depth
        self.path = path
        self.counted = counted
        self.keys, self.sizes = compute_keys_and_sizes(top, path)

    def row(self) -> dict:
        return {name: getattr(self, name) for name in _PATH_FIELDS}

    def passes(self, key: bytes, depth: int) -> bool:
        return depth < len(self.keys) and self.keys[depth] == key


class _Node:
    """A node at the current depth, with one ``path`` through it and the rows of its finalized ``children``."""

    def __init__(self):
        self.path: _Path | None = None
        self.totals = _NodeTotals()
        self.children = []
        self.was_open = False

    def finish(self, depth: int) -> dict:
        """Return the node's row and set the parent id on its children. All members must already be counted."""
        totals = self.totals
        turn_bytes = self.path.sizes[depth]
        totals.n_leaves = max(totals.n_leaves, 1)
        totals.saved_bytes += (totals.n_convs - 1) * turn_bytes
        for child in self.children:
            child.update(parent_conv_id=totals.conv_id, parent_is_open=False)
        keys = self.path.keys
        top_depth = self.path.top_depth
        position = {
            "node": keys[depth],
            "parent": keys[depth - 1] if depth else None,
            "depth": top_depth + depth,
        }
        return {
            **position,
            **vars(totals),
            "turn_bytes": turn_bytes,
            "parent_is_open": depth > 0,
            "was_open": self.was_open,
        }


def _aggregate_bottom_up(paths: list[_Path], open_paths: list[_Path]) -> list[dict]:
    """Return the finalized nodes of ``paths``. Nodes on one of ``open_paths`` store their totals on it instead."""
    totals_by_depth = defaultdict(list)
    for path in paths:
        for partial_totals in path.counted:
            totals_by_depth[partial_totals["depth"]].append((path, partial_totals))
        path.counted = []

    node_rows, parent_level = [], defaultdict(_Node)
    for depth in range(max(totals_by_depth, default=-1), -1, -1):
        level = parent_level
        parent_level = defaultdict(_Node)
        for path, partial_totals in totals_by_depth.pop(depth, ()):
            node = level[path.keys[depth]]
            node.path, node.was_open = (
                path,
                node.was_open or partial_totals["n_children"] > 0,
            )
            node.totals.add(*(partial_totals[name] for name in _TOTALS_FIELDS))
        for key, node in level.items():
            if open_path := next(
                (path for path in open_paths if path.passes(key, depth)), None
            ):
                open_path.counted.append({"depth": depth, **vars(node.totals)})
                continue
            node_rows.append(row := node.finish(depth))
            if depth:
                parent = parent_level[row["parent"]]
                parent.path = node.path
                parent.children.append(row)
                parent.totals.add(
                    row["conv_id"],
                    row["n_convs"],
                    0,
                    1,
                    row["n_leaves"],
                    row["saved_bytes"],
                )
    return node_rows


def _iter_path_blocks(
    batches: Iterable[pa.RecordBatch], block_turns: int
) -> Iterator[list[_Path]]:
    block, n_turns = [], 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        block.append(path := _Path(**row))
        if (n_turns := n_turns + len(path.keys)) >= block_turns:
            yield block
            block, n_turns = [], 0
    if block:
        yield block


def _aggregate_partition(
    batches: Iterable[pa.RecordBatch], block_turns: int, is_whole: bool
) -> Iterator[pa.RecordBatch]:
    """Aggregate sorted paths. Unless ``is_whole``, also emit the first and last path with the open nodes' totals."""
    boundary_paths: list[_Path] = []
    for block in _iter_path_blocks(batches, block_turns):
        paths = boundary_paths + block
        boundary_paths = paths[:1] + paths[1:][-1:]
        yield pa.RecordBatch.from_pylist(
            _aggregate_bottom_up(paths, boundary_paths), _AGGREGATED_SCHEMA
        )
    remaining_rows = (
        _aggregate_bottom_up(boundary_paths, [])
        if is_whole
        else [path.row() for path in boundary_paths]
    )
    yield pa.RecordBatch.from_pylist(remaining_rows, _AGGREGATED_SCHEMA)


def _build_nodes(paths: DataFrame, block_turns: int) -> DataFrame:
    """Build nodes from paths that carry the totals of their end nodes. Each ``top`` becomes a parentless node."""
    end_totals_expr = f"""array(struct(
        length(path) DIV {TURN_BYTES} AS depth, min(conv_id) AS conv_id, count(*) AS n_convs, sum(n_ends) AS n_ends,
        sum(n_children) AS n_children, sum(n_leaves) AS n_leaves, sum(saved_bytes) AS saved_bytes
    )) AS counted"""

    def aggregate_partitions(partitioned_paths: DataFrame, is_whole: bool) -> DataFrame:
        aggregate_fn = partial(
            _aggregate_partition, block_turns=block_turns, is_whole=is_whole
        )
        sorted_paths = partitioned_paths.sortWithinPartitions(
            "top_depth", "top", "path"
        )
        return materialize(
            sorted_paths.mapInArrow(
                aggregate_fn, from_arrow_schema(_AGGREGATED_SCHEMA)
            ),
            "trie",
        )

    distinct_paths = paths.groupBy("path", "top", "top_depth").agg(
        F.expr(end_totals_expr)
    )
    first_pass = aggregate_partitions(
        distinct_paths.repartitionByRange("top_depth", "top", "path"), is_whole=False
    )
    # At most two boundary paths remain per partition, regardless of how many conversations it held.
    second_pass = aggregate_partitions(
        first_pass.where("path IS NOT NULL").select(*_PATH_FIELDS).repartition(1),
        is_whole=True,
    )
    return first_pass.where("path IS NULL").unionByName(second_pass)


def _compute_descendant_totals(
    deep_nodes: DataFrame, full_paths: DataFrame, band_turns: int
) -> DataFrame:
    """Compute each full path's contribution to the totals of its end node, from the nodes of the deeper bands.

    Each node is attributed to its member with the smallest id, which also passes through all of the node's ancestors.
    Together, the paths that end at a node therefore count each of its descendants exactly once.
    """
    contributions = deep_nodes.selectExpr(
        "conv_id",
        f"(if(parent IS NULL, depth, depth - 1) DIV {band_turns} - 1) * {band_turns} AS top_depth",
        "if(parent IS NULL, n_ends, 0) AS n_ends",
        "if(parent IS NULL, n_children, 0) AS n_children",
        "bigint(n_children = 0 AND n_ends > 0) AS n_leaves",
        "(n_convs - 1) * turn_bytes AS saved_bytes",
    )
    sums = (
        F.sum(name).alias(name)
        for name in contributions.columns
        if name not in PATH_KEY
    )
    next_band_totals = (
        union_all([contributions, full_paths.select(*contributions.columns)])
        .groupBy(*PATH_KEY)
        .agg(*sums)
    )
    window_clause = (
        "OVER (PARTITION BY conv_id ORDER BY top_depth DESC ROWS UNBOUNDED PRECEDING)"
    )
    return next_band_totals.withColumns(
        {
            name: F.expr(f"sum({name}) {window_clause}")
            for name in ("n_leaves", "saved_bytes")
        }
    )


def _resolve_parent_ids(nodes: DataFrame) -> DataFrame:
    """Look up ``parent_conv_id`` for nodes finalized while their parent was still open. There are few such parents."""
    open_parents = (
        nodes.where("was_open")
        .selectExpr("node AS parent", "conv_id AS parent_conv_id")
        .distinct()
    )
    resolved = lookup_join(
        nodes.where("parent_is_open").drop("parent_conv_id"),
        broadcast_if_small(open_parents, 64),
        ["parent"],
    )
    return (
        nodes.where("NOT parent_is_open")
        .unionByName(resolved)
        .select(*_NODE_FIELDS, "parent_conv_id")
    )


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    block_turns: int = BLOCK_TURNS,
    band_turns: int = BAND_TURNS,
) -> PrefixTrie:
    """Build the trie of ``turns`` (integer conv_id, turn, role, text), with one node per distinct conversation prefix.

    Each node has a key ``node`` that depends only on its turns, its ``parent`` key, its ``depth`` (0 for the root), and
    ``turn_bytes``, the size of its last text. Its members are the conversations that start with its prefix: ``n_convs``
    is their count, ``conv_id`` their smallest id, and ``n_ends`` the number that end at the node. ``n_children`` counts
    its children, and ``parent_conv_id`` is its parent's ``conv_id``. Over its subtree, itself included, ``n_leaves``
    counts the leaf nodes and ``saved_bytes`` the text that needs no reprocessing if members share their prefixes.

    ``conversations`` may list additional ids; those without turns end at the root. A null role or text is treated as
    empty, and null turn numbers sort first. Rows with the same turn number, including duplicates, each count as a turn
    and are ordered by digest. Rows with a null id form one conversation, whose id never ranks below a non-null id.
    Texts and conversations may be of any length; ``band_turns`` affects only the keys of deep nodes. Other columns are
    not read. If there are no conversations, there is no root.
    """
    paths = materialize_step(
        partial(conversation_paths, turns, conversations, band_turns),
        "conversation-paths",
    )
    is_last = F.length("path") < band_turns * TURN_BYTES
    zero_totals = dict.fromkeys(["n_children", "n_leaves", "saved_bytes"], F.expr("0L"))
    paths = paths.withColumns({"n_ends": is_last.cast("long"), **zero_totals})
    last_paths = paths.where(is_last)
    full_paths = paths.where(~is_last)
    is_deep = F.col("top_depth") > 0
    layers = [paths]
    if not paths.where(is_deep).isEmpty():
        descendant_totals = _compute_descendant_totals(
            _build_nodes(paths.where(is_deep), block_turns), full_paths, band_turns
        )
        full_paths = lookup_join(
            full_paths.drop("n_ends", *zero_totals),
            descendant_totals,
            PATH_KEY,
            nulls_match=True,
        )
        paths = last_paths.unionByName(materialize(full_paths, "full-paths"))
        # Split to avoid skew: partitions are sized by path count, and deep paths are far longer than most first-band paths.
        layers = [paths.where(~is_deep), paths.where(is_deep)]
    nodes = _resolve_parent_ids(
        union_all(_build_nodes(layer, block_turns) for layer in layers)
    )
    # Drop the top nodes of deeper bands, which duplicate nodes of the band above.
    return PrefixTrie(
        nodes.where("parent IS NOT NULL OR depth = 0"),
        last_paths.select("conv_id", "node"),
    )
