import random
from itertools import combinations

import pytest

from lapwise.llm import jobs, near_dedup
from lapwise.llm.near_dedup import SimilarityConfig
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_prose,
    run_sql,
    with_clashing_columns,
    make_words,
)
from tests.support.compare import assert_same_rows, to_records, values


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
        for words in tokenized
    ]
    clusters = [{n} for n in range(len(rows))]
    for a, b in combinations(
        (
            n
            for n, (doc_id, _) in enumerate(rows)
            if shingle_sets[n] and doc_id is not None
        ),
        2,
    ):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if clusters[a] is not clusters[b] and 100 * n_shared >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    roots = [min(rows[member][0] for member in members) for members in clusters]
    return [
        (doc_id, len(shingles), root, doc_id == root)
        for (doc_id, _), shingles, root in zip(rows, shingle_sets, roots)
    ]


def apply_random_edits(words: list[str], count: int, rng: random.Random) -> list[str]:
    edited = list(words)
    for position in rng.sample(range(len(words)), count):
        edited[position] = f"edit{rng.random()}"
    return edited


def test_clusters_match_brute_force_on_chains_templates_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_BLOCK_SETS", 16)
    monkeypatch.setattr(near_dedup, "_SLAB", 50)
    rng = random.Random(1)
    chain_words = make_words(400, "chain")
    long_doc_words = make_words(60_000, "long")
    texts = [" ".join(chain_words[start : start + 104]) for start in range(0, 280, 14)]
    texts += [
        " ".join(apply_random_edits(make_words(150, "family"), rng.randint(0, 7), rng))
        for _ in range(80)
    ]
    texts += [
        f"{make_prose(100, 'template')} {make_prose(rng.randint(5, 60), n)}"
        for n in range(80)
    ]
    texts += [
        " ".join(make_prose(9, f"line {line}") for line in rng.sample(range(5), 4))
        for _ in range(60)
    ]
    # One pair exactly at the Jaccard threshold, and one that misses it by a single shingle.
    texts += [
        make_prose(79, "tie"),
        make_prose(104, "tie"),
        make_prose(79, "miss"),
        make_prose(105, "miss"),
    ]
    texts += [None, None, "", " \n", "One two", "one\tTWO", "two one", "É", "é"]
    texts += [
        " ".join(long_doc_words),
        " ".join(apply_random_edits(long_doc_words, 99, rng)),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [rows[0], (None, texts[0]), (rows[1][0], make_prose(50, "same id"))]

    actual = values(
        near_dedup.cluster_near_duplicates(
            with_clashing_columns(make_documents_df(spark, rows), "kept", "size")
        )
    )
    assert sorted(map(repr, actual)) == sorted(map(repr, brute_force_clusters(rows)))


def test_large_clusters_and_common_passages_need_few_comparisons(spark, monkeypatch):
    pair_counts = []
    original_verified = near_dedup._verified

    def spy_verified(pairs, *args):
        pair_counts.append(pairs.select("node", "other").distinct().count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(near_dedup, "_verified", spy_verified)
    rng = random.Random(2)
    texts = [
        " ".join(apply_random_edits(make_words(200, "family"), 2, rng))
        for _ in range(1000)
    ]
    texts += [
        f"{make_prose(100, 'passage')} {make_prose(25, n)}" for n in range(1000)
    ] + [make_prose(80, "copy")] * 1000
    rows = [*enumerate(texts), (0, texts[0]), (None, None)]
    deduplicated = to_records(
        near_dedup.drop_near_duplicates(
            with_clashing_columns(make_documents_df(spark, rows))
        )
    )
    assert sorted(map(str, (row["doc_id"] for row in deduplicated))) == sorted(
        map(str, [None, 0, *range(1000, 2001)])
    )
    assert_columns_preserved(deduplicated)
    assert sum(pair_counts) < 5 * len(texts)


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert near_dedup.drop_near_duplicates(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="sketch"):
        SimilarityConfig(sketch_size=4)


def test_job_matches_sql(spark, medium_dir, monkeypatch):
    monkeypatch.setattr("lapwise.operators.relational.BROADCAST_BYTES", -1)
    assert_same_rows(
        jobs.near_duplicates(spark, medium_dir), run_sql("near_duplicates", medium_dir)
    )
