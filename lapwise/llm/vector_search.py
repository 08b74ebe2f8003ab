"""Distributed exact maximum inner product search (MIPS), using cover trees within each task.

The top level of the data's cover tree is shared by all tasks: every vector is assigned to the cell of its nearest
centre, and each cell has a covering radius. A query first probes the cell with the highest-scoring centre. It is then
routed only to cells whose upper bound ``<q, centre> + |q| radius`` reaches its current k-th score, which is also the
initial pruning threshold for their trees. A cell with no queries routed to it is never shuffled. Large cells, and
cells that receive many queries, are split into blocks of bounded size.

Pruning depends on the data: it skips most of the work for clustered vectors, and almost none for uniformly
distributed high-dimensional vectors, where the search falls back to brute-force matrix multiplication.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import IntegralType

from lapwise.llm.cover_tree import (
    NO_SCORE,
    ROUNDING_TOLERANCE,
    SCORE_LIMIT,
    CoverTree,
    DualTreeSearch,
    to_float_vectors,
)
from lapwise.operators.relational import TILE_KEY, in_tiles, get_shuffle_partitions
from lapwise.sources.workspace import materialize

CELL_ROWS = 4096
BLOCK_COMPONENTS = 1 << 22

# Tree construction is quadratic in the worst case, so each block is indexed by several trees of this many rows.
_QUERY_TREE_ROWS, _DATA_TREE_ROWS = 1024, 4096
# Data nodes up to this size are scored by brute force. The query tree has a leaf size of 1.
_DATA_LEAF_SIZE = 32
# Vectors sampled per cell when selecting centres. The total sample is capped at one block.
_SAMPLE_PER_CELL = 8
_ROUTING_BATCH_SIZE = 256
_TOP_K_SCHEMA = "query_id long, id long, score long"


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), dim), components.dtype)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = components
    return matrix


def _make_vector_udf(
    function: Callable[..., list], return_type: pa.DataType, dim: int
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``function`` with a batch of vectors as a matrix and other columns as arrays."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = []
        for start in range(0, len(columns[0]), _ROUTING_BATCH_SIZE):
            vectors, *extra_args = (
                column.slice(start, _ROUTING_BATCH_SIZE) for column in columns
            )
            results += function(
                to_float_vectors(_to_matrix(vectors, dim)),
                *(arg.to_numpy() for arg in extra_args),
            )
        return pa.array(results, return_type)

    return F.arrow_udf(process_batch, from_arrow_type(return_type))


class _Cells(NamedTuple):
    """The top-level nodes of the data's cover tree."""

    centres: np.ndarray
    radii: np.ndarray | None = None

    @classmethod
    def covering(cls, points: np.ndarray, n_cells: int) -> "_Cells":
        """Select centres by farthest-point sampling, so they cover the points and are well separated."""
        centres = []
        distances = np.full(len(points), np.inf)
        while len(centres) < n_cells and distances.max() > 0:
            centres.append(points[distances.argmax()])
            distances = np.minimum(
                distances, np.linalg.norm(points - centres[-1], axis=1)
            )
        return cls(np.array(centres))

    def homes(self, points: np.ndarray) -> list[tuple[int, float]]:
        """Return each point's nearest cell and its distance from that cell's centre."""
        nearest = (
            2 * points @ self.centres.T - (self.centres**2).sum(axis=1)
        ).argmax(axis=1)
        return list(
            zip(
                nearest,
                map(float, np.linalg.norm(points - self.centres[nearest], axis=1)),
            )
        )

    def favourites(self, queries: np.ndarray) -> list[int]:
        """Return the cell whose centre has the highest inner product with each query."""
        return (queries @ self.centres.T).argmax(axis=1).tolist()

    def still_open(
        self, queries: np.ndarray, searched_cells: np.ndarray, thresholds: np.ndarray
    ) -> list[np.ndarray]:
        """Return, for each query, the unsearched cells that may contain a score above its threshold."""
        padded_radii = self.radii + ROUNDING_TOLERANCE * (
            self.radii + np.linalg.norm(self.centres, axis=1)
        )
        is_pruned = (
            queries @ self.centres.T
            + np.outer(np.linalg.norm(queries, axis=1), padded_radii)
            < thresholds[:, None]
        )
        is_pruned[thresholds == NO_SCORE] = False
        is_pruned[np.arange(len(queries)), searched_cells] = True
        return [np.flatnonzero(~row) for row in is_pruned]


def _assign_cells(
    data_df: DataFrame, n_rows: int, n_cells: int, dim: int
) -> tuple[DataFrame, _Cells]:
    """Return the data rows with their assigned ``cell``, and the cells with their covering radii."""
    hash_bucket = F.pmod(F.xxhash64("id"), F.lit(n_rows))
    sample_size = _SAMPLE_PER_CELL * n_cells
    sample = (
        data_df.where(hash_bucket < 2 * sample_size + 100)
        .orderBy(hash_bucket, "id")
        .limit(sample_size)
        .toArrow()
    )
    cells = _Cells.covering(
        to_float_vectors(_to_matrix(sample["vector"].combine_chunks(), dim)), n_cells
    )
    nearest_cell_udf = _make_vector_udf(
        cells.homes, pa.struct({"cell": pa.int64(), "distance": pa.float64()}), dim
    )
    assigned_df = materialize(
        data_df.withColumn("home", nearest_cell_udf("vector")).select(
            "id", "vector", "home.*"
        ),
        "vector-cells",
    )
    radii = dict(assigned_df.groupBy("cell").max("distance").collect())
    return assigned_df.drop("distance"), cells._replace(
        radii=np.array([radii.get(n, 0) for n in range(len(cells.centres))])
    )


def _build_cover_trees(
    block: pa.Table, dim: int, rows: int, leaf_size: int
) -> Iterator[CoverTree]:
    for start in range(0, len(block), rows):
        ids, vectors = (
            block[column].slice(start, rows).combine_chunks()
            for column in ("id", "vector")
        )
        yield CoverTree(ids.to_numpy(), _to_matrix(vectors, dim), leaf_size)


def _search_block(
    queries: pa.Table, data: pa.Table, dim: int, k: int, skip_own_id: bool
) -> pa.Table:
    thresholds = dict(zip(queries["id"].to_pylist(), queries["bar"].to_pylist()))
    searches = [
        DualTreeSearch(
            tree,
            k,
            skip_own_id,
            np.array([thresholds[query_id] for query_id in tree.ids]),
        )
        for tree in _build_cover_trees(queries, dim, _QUERY_TREE_ROWS, 1)
    ]
    for tree in _build_cover_trees(data, dim, _DATA_TREE_ROWS, _DATA_LEAF_SIZE):
        for search in searches:
            search.search(tree)
    top_k = np.hstack(
        [np.zeros((3, 0), np.int64), *(search.winners() for search in searches)]
    )
    return pa.table(list(top_k), names=["query_id", "id", "score"])


def _prepare_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Return one integer-valued ``vector`` per ``id``. Doubles keep their type, as they can exceed a long's range."""
    rows = rows.select(F.col(id_column).cast("long"), vector_column).toDF(
        "id", "vector"
    )
    floored_sql = "transform(CAST(vector AS ARRAY<DOUBLE>), x -> if(abs(x) < pow(2, 53), double(floor(x)), x))"
    if isinstance(rows.schema["vector"].dataType.elementType, IntegralType):
        floored_sql = "CAST(vector AS ARRAY<BIGINT>)"
    valid_df = rows.where(
        "id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
    )
    return materialize(
        valid_df.groupBy("id").agg(F.expr(f"max({floored_sql}) AS vector")), "vectors"
    )


def _select_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return candidates_df.withColumn("rank", rank).where(F.col("rank") <= k)


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    cell_rows: int = CELL_ROWS,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` top-scoring data rows per query as ``query_id``, 1-based ``rank``, the id and ``score``.

    Ids are integers and components are floored to integers, so scores are exact; ties go to the smaller id. There is
    one cell per ``cell_rows`` data rows. A block holds about ``block_components`` values, which bounds both task
    memory and the sample used to select centres. Neither setting affects the result.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Finite components may have any
    magnitude: an error, which reports both ids, is raised only if a returned score overflows a long. Rows are
    deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded. Other columns are ignored.
    The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    query_df, data_df = (
        _prepare_vectors(rows, id_column, vector_column) for rows in (queries, data)
    )
    combined_df = data_df.selectExpr("vector", "1 AS counted").unionByName(
        query_df.select("vector"), allowMissingColumns=True
    )
    n_rows, dim = combined_df.selectExpr(
        "count(counted)", "greatest(max(size(vector)), 1)"
    ).first()
    block_rows = max(block_components // dim, 1)
    data_block_rows = min(
        block_rows,
        max(_DATA_TREE_ROWS, n_rows // get_shuffle_partitions(data.sparkSession)),
    )

    def search_cells(routed_df: DataFrame, assigned_df: DataFrame) -> DataFrame:
        left, right = (
            side.groupBy("cell", *TILE_KEY)
            for side in in_tiles(
                routed_df, assigned_df, "cell", block_rows, data_block_rows
            )
        )
        return left.cogroup(right).applyInArrow(
            lambda q, r: _search_block(q, r, dim, k, skip_own_id), _TOP_K_SCHEMA
        )

    query_df = query_df.withColumn("bar", F.lit(NO_SCORE))
    if (
        n_cells := min(math.ceil(n_rows / cell_rows), block_rows // _SAMPLE_PER_CELL)
    ) <= 1:
        candidates_df = search_cells(
            query_df.withColumn("cell", F.lit(0)), data_df.withColumn("cell", F.lit(0))
        )
    else:
        data_df, cells = _assign_cells(data_df, n_rows, n_cells, dim)
        best_cell = _make_vector_udf(cells.favourites, pa.int64(), dim)("vector")
        query_df = materialize(query_df.withColumn("cell", best_cell), "first-cells")
        first_pass_df = materialize(
            _select_top_k(search_cells(query_df, data_df), k), "first-winners"
        )

        # Set the threshold one below the k-th score, since a tied row with a smaller id can still enter the top k.
        thresholds_df = first_pass_df.where(F.col("rank") == k).selectExpr(
            "query_id AS id", "score - 1 AS reached"
        )
        query_df = query_df.join(thresholds_df, "id", "left").withColumn(
            "bar", F.coalesce("reached", "bar")
        )
        remaining_cells = _make_vector_udf(cells.still_open, pa.list_(pa.int64()), dim)(
            "vector", "cell", "bar"
        )
        query_df = materialize(
            query_df.select("id", "vector", "bar", remaining_cells.alias("cell")),
            "other-cells",
        )
        candidates_df = first_pass_df.drop("rank").unionByName(
            search_cells(query_df.withColumn("cell", F.explode("cell")), data_df)
        )

    overflow_message = F.format_string(
        "The score of query %d and vector %d doesn't fit a long", "query_id", "id"
    )
    score = F.when(F.abs("score") < SCORE_LIMIT, F.col("score")).otherwise(
        F.raise_error(overflow_message)
    )
    return _select_top_k(candidates_df, k).select(
        "query_id", "rank", F.col("id").alias(id_column), score.alias("score")
    )
