"""Cluster near-duplicate documents using bottom-k sketches (Broder, 1997; Cohen and Kaplan, 2007).

All shingles are hashed with one function, and a text's sketch is its ``k`` smallest hashes. Identical shingle sets
are deduplicated first. An inverted index of sketch values then finds overlapping sets, the sketch of each pair's
union estimates its similarity, and the pairs that pass are verified on the actual shingles.

Boilerplate and large groups of copies produce very long posting lists, so their pairs are never enumerated:

1. Prefix filtering: similar sets share a known fraction of their sketches. Sets with fewer shared values are
   pruned, and the rest only need to be indexed under their rarest values.
2. Each member of a posting list is compared with the list's most typical member (its head). This builds the
   initial clusters.
3. If a posting list still spans several clusters, the shingles each member shares with other clusters are counted
   exactly, giving an upper bound on its overlaps. Members that survive this bound are compared in tiles of
   bounded size, each of which returns only enough edges to connect its clusters.

Steps 2 and 3 are lossless. Step 3 takes quadratic time, distributed across all tasks, for a group whose pairwise
similarities are close to the threshold. The estimate rejects a similar pair with probability at most
``miss_rate``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.functions.text import bind
from lapwise.llm.columns import nest_row, unnest_row
from lapwise.llm.tasks import to_utf8_bytes, make_row_udf
from lapwise.operators.graphs import connected_components
from lapwise.operators.relational import broadcast_if_small, lookup_join
from lapwise.sources.workspace import materialize, release, materialize_and_release

_HASHES_TYPE = pa.list_(pa.int64())
_SKETCH_TYPE = pa.struct(
    {"size": pa.int64(), "digest": pa.binary(), "sketch": _HASHES_TYPE}
)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TEXT_KEY = ["id", "variant"]
_KEY_BYTES = 32
# A tile compares two blocks of at most roughly this size, processing _SLAB shared shingles at a time.
_BLOCK_SETS = 1 << 10
_BLOCK_SHINGLES = 1 << 19
_SLAB = 1 << 12

# SQL for each role in a tile: whether it applies to a set, its side (probe if true, else build), and the probing group.
_ROLES = (
    "can_ask, true, if(outsider, 'outsiders', 'family')",
    "true, false, 'outsiders'",
    "outsider, false, 'family'",
)

ColumnOrArray = Column | np.ndarray


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings: two texts match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` has a
    single shingle containing all its words.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    sketch_size: int = 64
    miss_rate: float = 1e-9

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self.shingle_words < 1
            or self.least_shared < 1
        ):
            raise ValueError(
                f"{self} needs a threshold in (0, 1], a word per shingle, and a sketch large enough"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as numerator and denominator."""
        return Fraction(str(self.threshold)).as_integer_ratio()

    @property
    def least_shared(self) -> int:
        """The minimum number of union sketch values two similar sets share, except with probability ``miss_rate``."""
        k, p = self.sketch_size, self.threshold
        binomial_cdf = accumulate(
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k + 1)
        )
        return min(
            sum(probability <= self.miss_rate for probability in binomial_cdf),
            int(k * p),
        )

    def shared_of(self, sketch_length: Column) -> Column:
        """Scale ``least_shared`` to a sketch's length, which is below ``sketch_size`` if the whole set is smaller."""
        return F.ceil(sketch_length * self.least_shared / self.sketch_size).cast("int")

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the distinct hashes of a text's shingles in ascending order."""
        words = text.lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        width = max(1, min(self.shingle_words, len(words)))
        shingle_hashes = np.zeros(len(words) - width + 1, np.uint64)
        for offset in range(width):
            shingle_hashes ^= word_hashes[offset : offset + len(shingle_hashes)]
            shingle_hashes *= _ODD_MULTIPLIER
            shingle_hashes ^= shingle_hashes >> 29
        sorted_hashes = np.sort(shingle_hashes.view(np.int64))
        return np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )

    def sketch(self, text: bytes) -> tuple[int, bytes, np.ndarray]:
        """Return the size of a text's shingle set, a digest of the whole set, and its bottom-k sketch."""
        shingle_hashes = self.hashes(text)
        return (
            len(shingle_hashes),
            xxhash.xxh3_128_digest(shingle_hashes),
            shingle_hashes[: self.sketch_size].copy(),
        )

    def links(self, text: bytes, other_text: bytes) -> bool:
        """Return whether two texts match by exact Jaccard similarity. Both must contain at least one word."""

        def build_shingles(words: list[bytes]) -> set[tuple]:
            return set(
                zip(*(words[offset:] for offset in range(self.shingle_words)))
            ) or {tuple(words)}

        left = build_shingles(text.lower().split())
        right = build_shingles(other_text.lower().split())
        overlap = len(left & right)
        return self.ratio[1] * overlap >= self.ratio[0] * (
            len(left) + len(right) - overlap
        )

    def allows(
        self, overlap: ColumnOrArray, size: ColumnOrArray, other_size: ColumnOrArray
    ) -> ColumnOrArray:
        """Return whether sets of these sizes meet the threshold if they share ``overlap`` shingles."""
        return sum(self.ratio) * overlap >= self.ratio[0] * (size + other_size)


def _find_candidates(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the sets that share enough sketch values to have a match, with the posting ``lists`` to search.

    Values are ordered by posting list length. Two sets that share ``n`` values co-occur in a list outside the
    last ``n - 1`` of either, so the longest lists, which come from boilerplate, are rarely searched.
    """
    postings = shingle_sets.select("serial", F.explode("sketch").alias("value"))
    posting_counts = postings.groupBy("value").count().filter("count > 1")
    shared_values = F.sort_array(F.collect_list(F.struct("count", "value")))
    shared_by_set = (
        lookup_join(postings, posting_counts, ["value"])
        .groupBy("serial")
        .agg(shared_values.alias("shared"))
    )
    prefix_length = F.size("shared") - similarity.shared_of(F.size("sketch")) + 1
    return (
        shingle_sets.join(shared_by_set, "serial")
        .filter(prefix_length > 0)
        .select(
            *_TEXT_KEY,
            F.struct("id", "serial").alias("node"),
            "size",
            "sketch",
            F.slice("shared.value", 1, prefix_length).alias("lists"),
            F.expr(
                "aggregate(shared.count, 0D, (sum, n) -> sum + log(n)) / size(sketch) AS typicality"
            ),
        )
    )


def _verified(
    pairs: DataFrame, suspects: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidate (``node``, ``other``) pairs and return the matches as (``source``, ``target``) edges."""

    def select_side(prefix: str, *columns: str) -> DataFrame:
        return suspects.selectExpr(
            f"node AS {prefix}",
            *(f"{column} AS {prefix}_{column}" for column in columns),
        )

    def passes_sketch_filter(union: Column) -> Column:
        shared_values = F.array_intersect(
            F.array_intersect("node_sketch", "other_sketch"), union
        )
        return F.size(shared_values) >= similarity.shared_of(F.size(union))

    union_sketch = F.slice(
        F.sort_array(F.array_union("node_sketch", "other_sketch")),
        1,
        similarity.sketch_size,
    )
    return (
        pairs.select("node", "other")
        .distinct()
        .join(select_side("other", "sketch"), "other")
        .join(select_side("node", "sketch", "text"), "node")
        .filter(bind(union_sketch, passes_sketch_filter))
        .join(select_side("other", "text"), "other")
        .select(
            "node",
            "other",
            make_row_udf(similarity.links, pa.bool_())("node_text", "other_text").alias(
                "linked"
            ),
        )
        .selectExpr(
            "node AS source", "explode(if(linked, array(other), array())) AS target"
        )
    )


def _count_shared_hashes(probe: pa.Table, build: pa.Table) -> np.ndarray:
    """Count the ``hashes`` each probe set shares with each build set by multiplying incidence matrices."""
    hash_columns = [side["hashes"].combine_chunks() for side in (probe, build)]
    shared_hashes = np.intersect1d(
        *(column.flatten().to_numpy() for column in hash_columns)
    )

    def iter_incidence_matrices(column: pa.ListArray) -> Iterator[np.ndarray]:
        values = column.flatten().to_numpy()
        row_indices = column.value_parent_indices().to_numpy()
        is_shared = np.isin(values, shared_hashes)
        chunk_ids, offsets = np.divmod(
            shared_hashes.searchsorted(values[is_shared]), _SLAB
        )
        for chunk_id in range(math.ceil(len(shared_hashes) / _SLAB)):
            matrix = np.zeros((len(column), min(_SLAB, len(shared_hashes))), np.float32)
            matrix[
                row_indices[is_shared][chunk_ids == chunk_id],
                offsets[chunk_ids == chunk_id],
            ] = 1
            yield matrix

    products = (
        (left @ right.T).astype(np.int64)
        for left, right in zip(*map(iter_incidence_matrices, hash_columns))
    )
    return sum(products, np.zeros((len(probe), len(build)), np.int64))


def _find_spanning_pairs(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return matches between a tile's probe and build sets that form a spanning forest over its clusters."""
    sides = probe, build = tile.filter(tile["asks"]), tile.filter(
        pc.invert(tile["asks"])
    )
    is_match = similarity.allows(
        _count_shared_hashes(*sides),
        probe["size"].to_numpy()[:, None],
        build["size"].to_numpy(),
    )
    cluster_labels = probe_labels, build_labels = [
        side["class"].to_numpy().copy() for side in sides
    ]
    probe_indices, build_indices = [], []
    for row in np.flatnonzero(is_match.any(axis=1)):
        neighbors = np.flatnonzero(is_match[row] & (build_labels != probe_labels[row]))
        merged_labels, first_indices = np.unique(
            build_labels[neighbors], return_index=True
        )
        probe_indices += [row] * len(first_indices)
        build_indices += list(neighbors[first_indices])
        for labels in cluster_labels:
            labels[np.isin(labels, merged_labels)] = probe_labels[row]
    endpoints = [
        side["node"].take(np.array(indices, int))
        for side, indices in zip(sides, (probe_indices, build_indices))
    ]
    return pa.table(endpoints, names=["node", "other"])


def _find_cross_cluster_pairs(
    members: DataFrame, shingle_hashes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough pairs to connect all clusters that have matching ``members`` under the same ``head``."""
    shingles = shingle_hashes.select(
        "serial", "class", F.explode("hashes").alias("hash")
    )
    cross_cluster_hashes = (
        shingles.groupBy("hash")
        .agg(F.expr("min(class) != max(class) AS crosses"))
        .filter("crosses")
    )
    overlap_bounds = (
        lookup_join(shingles, cross_cluster_hashes, ["hash"])
        .groupBy("serial")
        .agg(F.count("*").alias("reach"))
    )

    # The smaller set of a matching pair could also match a set of its own size, so only such sets probe. The head's
    # cluster, usually the largest, is probed only by other clusters and is never compared with itself.
    numerator, denominator = similarity.ratio
    roles = (
        members.join(overlap_bounds, "serial")
        .filter(denominator * F.col("reach") >= numerator * F.col("size"))
        .withColumn(
            "can_ask", similarity.allows(F.col("reach"), F.col("size"), F.col("size"))
        )
        .selectExpr(
            "*", f"stack({len(_ROLES)}, {', '.join(_ROLES)}) AS (due, asks, part)"
        )
        .filter("due")
        .select("head", "part", "asks", "serial", "node", "size")
    )
    roles = materialize(roles, "roles")
    block_count_sql = f"ceil(sum(greatest(size, {_BLOCK_SHINGLES // _BLOCK_SETS})) FILTER (WHERE {{}}) / {_BLOCK_SHINGLES})"
    grid_sizes = roles.groupBy("head", "part").agg(
        F.expr(block_count_sql.format("asks")).alias("rows"),
        F.expr(block_count_sql.format("NOT asks")).alias("columns"),
    )
    node_type = members.schema["node"].dataType.simpleString()
    return (
        lookup_join(roles, grid_sizes.dropna(), ["head", "part"])
        .join(shingle_hashes, "serial")
        .withColumn("own", F.expr("pmod(xxhash64(serial), if(asks, rows, columns))"))
        .withColumn(
            "opposite", F.expr("explode(sequence(0L, if(asks, columns, rows) - 1))")
        )
        .withColumns(
            {
                "row": F.expr("if(asks, own, opposite)"),
                "column": F.expr("if(asks, opposite, own)"),
            }
        )
        .groupBy("head", "part", "row", "column")
        .applyInArrow(
            lambda tile: _find_spanning_pairs(tile, similarity),
            f"node {node_type}, other {node_type}",
        )
    )


def _find_component_roots(
    suspects: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each ``node`` that is connected to a smaller one to its ``root``, the smallest node in its component."""
    postings = suspects.select(
        "node", "size", "typicality", F.explode("lists").alias("value")
    )
    most_typical = F.max(
        F.struct(
            "typicality",
            F.col("size").alias("other_size"),
            F.col("node").alias("other"),
        )
    )
    heads = postings.groupBy("value").agg(
        most_typical.alias("head"), F.count("*").alias("length")
    )
    head_pairs = lookup_join(
        postings,
        heads.select("value", "length", "head.other", "head.other_size"),
        ["value"],
    )
    head_pairs = materialize(
        head_pairs.filter("node != other").drop("typicality"), "lists"
    )
    size_filter = similarity.allows(
        F.least("size", "other_size"), F.col("size"), F.col("other_size")
    )
    initial_clusters = connected_components(
        _verified(head_pairs.filter(size_filter), suspects, similarity)
    )

    def with_cluster(df: DataFrame, node_column: str, output_column: str) -> DataFrame:
        labels = initial_clusters.selectExpr(
            f"node AS {node_column}", f"root.serial AS {output_column}"
        )
        return df.join(labels, node_column, "left").withColumn(
            output_column, F.coalesce(output_column, f"{node_column}.serial")
        )

    members = with_cluster(
        with_cluster(head_pairs.filter("length > 2"), "other", "head_class"),
        "node",
        "class",
    )
    mixed_lists = (
        members.groupBy("value")
        .agg(F.expr("min(class) != max(class) AS mixed"))
        .filter("mixed")
    )
    unresolved = lookup_join(members, mixed_lists, ["value"]).selectExpr(
        "other.serial AS head",
        "node.serial",
        "node",
        "size",
        "class",
        "class != head_class AS outsider",
    )
    unresolved = materialize_and_release(head_pairs, unresolved.distinct(), "unsettled")
    if unresolved.isEmpty():
        return initial_clusters

    texts = (
        unresolved.select("node", "serial", "class").distinct().join(suspects, "node")
    )
    hashes = make_row_udf(similarity.hashes, _HASHES_TYPE)("text").alias("hashes")
    shingle_hashes = materialize(texts.select("serial", "class", hashes), "shingles")
    pairs = _find_cross_cluster_pairs(unresolved, shingle_hashes, similarity)
    new_edges = materialize(_verified(pairs, suspects, similarity), "links")
    release(unresolved, shingle_hashes)
    return (
        initial_clusters
        if new_edges.isEmpty()
        else connected_components(new_edges.union(initial_clusters))
    )


def _assign_clusters(
    docs: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``id``, text hash (``variant``), shingle count (``size``) and ``component``."""
    texts = docs.select(
        id_column, F.xxhash64(text_column), to_utf8_bytes(text_column)
    ).toDF(*_TEXT_KEY, "text")
    sketches = texts.select(
        *_TEXT_KEY, make_row_udf(similarity.sketch, _SKETCH_TYPE)("text").alias("found")
    )
    sketches = materialize(sketches.select(*_TEXT_KEY, "found.*"), "sketches")

    is_matchable = F.expr("size > 0 AND id IS NOT NULL")
    first_copy = F.min(F.struct(*_TEXT_KEY, "size", "sketch")).alias("first")
    shingle_sets = (
        sketches.filter(is_matchable)
        .groupBy("digest")
        .agg(first_copy)
        .select("digest", "first.*")
    )
    shingle_sets = materialize(
        shingle_sets.withColumn("serial", F.monotonically_increasing_id()), "sets"
    )

    candidates = materialize(_find_candidates(shingle_sets, similarity), "suspects")
    candidate_keys = broadcast_if_small(candidates.select(*_TEXT_KEY), _KEY_BYTES)
    candidate_texts = texts.join(candidate_keys, _TEXT_KEY, "left_semi").dropDuplicates(
        _TEXT_KEY
    )
    candidates_with_text = materialize(
        candidates.join(candidate_texts, _TEXT_KEY).drop(*_TEXT_KEY), "suspects"
    )
    roots = _find_component_roots(candidates_with_text, similarity).selectExpr(
        "node.serial", "root.id AS component"
    )
    digest_clusters = shingle_sets.join(roots, "serial", "left").selectExpr(
        "digest", "coalesce(component, id) AS component"
    )
    digest_clusters = materialize(digest_clusters, "classes")
    release(shingle_sets, candidates, candidates_with_text)

    component = F.when(is_matchable, F.col("component")).otherwise(F.col("id"))
    return sketches.join(digest_clusters, "digest", "left").select(
        *_TEXT_KEY, "size", component.alias("component")
    )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Assign each document to a cluster of near-duplicates.

    Returns each row's id, ``n_shingles``, ``component_id`` (the smallest id in its cluster) and ``kept`` (whether
    that id is its own).

    Rows with a null id, or with null or blank text, match nothing and are kept. Every input row produces one output
    row, including duplicates, and rows that share an id are each clustered by their own text. Texts are never
    truncated. Other columns are ignored. Empty input produces empty output.
    """
    return _assign_clusters(docs, similarity, id_column, text_column).select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.col("component").alias("component_id"),
        F.expr("id <=> component AS kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` keeps, unchanged and deduplicated by id and text."""
    clusters = _assign_clusters(docs, similarity, id_column, text_column)
    key_counts = clusters.groupBy(
        *_TEXT_KEY, F.expr("id <=> component AS kept")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter("NOT kept OR count > 1").select(*_TEXT_KEY, "kept"), "surplus"
    )
    rows = nest_row(docs, id=F.col(id_column), variant=F.xxhash64(text_column))
    lookup = broadcast_if_small(duplicate_keys, _KEY_BYTES)
    deduplicated = lookup_join(rows, lookup, _TEXT_KEY, "left_anti", nulls_match=True)
    if not duplicate_keys.filter("kept").isEmpty():
        exact_duplicates = lookup_join(
            rows, lookup.filter("kept"), _TEXT_KEY, "left_semi", nulls_match=True
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.dropDuplicates(_TEXT_KEY)
        )
    return unnest_row(deduplicated)
