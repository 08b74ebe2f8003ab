from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lapwise.llm import jobs, vector_search
from lapwise.llm.cover_tree import CoverTree, DualTreeSearch
from lapwise.llm.vector_search import top_inner_products
from tests.llm.corpus import run_sql, with_clashing_columns
from tests.support.compare import assert_same_rows, values


def make_clustered_vectors(count: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).integers(-500, 500, (40, 16))
    return centres[rng.integers(0, 40, count)] + rng.integers(-9, 9, (count, 16))


def brute_force_knn(vectors: np.ndarray, query_ids: np.ndarray, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids.tolist():
        scores = (vectors @ vectors[query_id]).tolist()
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return neighbours


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(np.arange(3000), make_clustered_vectors(3000, 1), 32)
    assert sorted(tree.rows(np.flatnonzero(tree.is_leaf))) == list(range(3000))
    for node, children in enumerate(tree.children):
        points = tree.points[tree.start[node] : tree.stop[node]]
        assert np.linalg.norm(points - points[0], axis=1).max() == pytest.approx(
            tree.radius[node]
        )
        assert not children or tree.start[children[0]] == tree.start[node]
        for child, sibling in combinations(children, 2):
            distance = np.linalg.norm(
                tree.points[tree.start[child]] - tree.points[tree.start[sibling]]
            )
            assert distance > max(tree.radius[child], tree.radius[sibling])


@pytest.mark.parametrize(
    ("vectors", "most_scored"),
    [
        (make_clustered_vectors(3000, 2), 0.35),
        (np.random.default_rng(3).integers(-1000, 1000, (3000, 3)), 0.35),
        (np.random.default_rng(4).integers(-60, 60, (1500, 64)), 1),
        (np.random.default_rng(5).integers(-1, 2, (1500, 3)), 1),
        (np.random.default_rng(6).integers(-(2**29), 2**29, (300, 4)), 1),
    ],
    ids=["clusters", "few dimensions", "no structure", "ties", "beyond doubles"],
)
def test_search_is_exact_and_prunes_clustered_or_low_dimensional_data(
    vectors, most_scored
):
    query_ids = np.arange(0, len(vectors), 5)
    search = DualTreeSearch(CoverTree(query_ids, vectors[query_ids]), 5, True)
    search.search(CoverTree(np.arange(len(vectors)), vectors, 32))
    actual = [
        (query_id, rank + 1, search.found[row, rank], search.scores[row, rank])
        for row, query_id in enumerate(search.queries.ids)
        for rank in range(5)
    ]
    assert sorted(actual) == brute_force_knn(vectors, query_ids, 5)
    assert search.n_scored <= most_scored * len(query_ids) * len(vectors)


def test_results_merged_across_blocks_and_trees_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "_QUERY_TREE_ROWS", 20)
    monkeypatch.setattr(vector_search, "_DATA_TREE_ROWS", 40)
    vectors = make_clustered_vectors(600, 7) // 100
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(600), "vector": vectors.tolist()})
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 6 = 0"),
        vectors_df,
        3,
        cell_rows=150,
        block_components=800,
    )
    assert values(result_df) == brute_force_knn(vectors, np.arange(0, 600, 6), 3)


def test_clustered_queries_are_routed_to_few_cells(spark, monkeypatch):
    def spy_in_tiles(queries, data, *args):
        query_counts.append(queries.count())
        return original_in_tiles(queries, data, *args)

    query_counts = []
    original_in_tiles = vector_search.in_tiles
    vectors = make_clustered_vectors(4000, 8)
    monkeypatch.setattr(vector_search, "in_tiles", spy_in_tiles)
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(4000), "vector": vectors.tolist()})
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, 5, cell_rows=80
    )
    assert values(result_df) == brute_force_knn(vectors, np.arange(0, 4000, 20), 5)
    assert 200 < sum(query_counts) < 200 * 50 / 20


def test_handles_nulls_duplicate_ids_ragged_vectors_and_empty_input(spark):
    vectors = [[1, 1], [1, 1], None, [1, None], [3], [], [0, 0], [2, 2, 9], [9, 9]]
    table = pa.table({"vec_id": [0, 0, 1, 2, 3, 4, 5, 5, None], "vector": vectors})
    vectors_df = with_clashing_columns(
        spark.createDataFrame(table), "score", "query_id"
    )
    assert values(
        top_inner_products(vectors_df.filter("vec_id < 3"), vectors_df, 5)
    ) == [(0, 1, 5, 4), (0, 2, 3, 3), (0, 3, 4, 0)]
    assert top_inner_products(vectors_df, vectors_df.limit(0), 5).collect() == []


@pytest.mark.parametrize("cell_rows", [2, 100])
def test_accepts_finite_vectors_of_any_magnitude_and_raises_on_score_overflow(
    spark, cell_rows
):
    vectors = [
        [2e7 * 256, 0, 0],
        [128.5, 3, 3],
        [-1, 1, 1],
        [7, 1e200, -1e200],
        [-(2.0**70), 0, 0],
    ]
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(5), "vector": vectors})
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id < 2"), vectors_df, 2, cell_rows=cell_rows
    )
    magnitude = 512 * 10**7
    assert values(result_df) == [
        (0, 1, 1, 128 * magnitude),
        (0, 2, 3, 7 * magnitude),
        (1, 1, 0, 128 * magnitude),
        (1, 2, 3, 128 * 7),
    ]
    with pytest.raises(Exception, match="query 0 and vector 4 doesn't fit"):
        top_inner_products(
            vectors_df.filter("vec_id = 0"), vectors_df, 4, cell_rows=cell_rows
        ).collect()


def test_job_matches_sql_and_excludes_invalid_vectors(spark, medium_dir, tmp_path):
    table = pq.read_table(
        f"{medium_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    invalid_vectors = [
        None,
        *(
            [component] + [9.0] * 63
            for component in (None, float("nan"), float("inf"), -float("inf"))
        ),
    ]
    invalid_table = pa.table(
        {"vec_id": range(-250, 0, 50), "embedding": invalid_vectors}, table.schema
    )
    pq.write_table(
        pa.concat_tables([table, invalid_table]), tmp_path / "embeddings.parquet"
    )
    assert_same_rows(
        jobs.nearest_vectors(spark, str(tmp_path)),
        run_sql("nearest_vectors", str(tmp_path)),
    )
