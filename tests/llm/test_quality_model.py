import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapwise.llm import jobs, quality_model
from lapwise.llm.boosting import BoostingParams, fit_trees
from lapwise.llm.text_statistics import STATISTICS, statistics
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    plan,
    make_prose,
    with_clashing_columns,
)
from tests.support.compare import to_records, values

LABELS_SCHEMA = "doc_id long, quality int"


def make_corrupted_text(seed: int) -> str:
    """Made-up prose, corrupted on purpose."""
    return "### ".join(make_prose(40 + seed % 50, seed).upper().split())


@pytest.fixture(scope="module")
def labelled(spark):
    docs_df = make_documents_df(
        spark,
        [
            (n, make_prose(40 + n % 50, n) if n % 4 else make_corrupted_text(n))
            for n in range(200)
        ],
    )
    return docs_df, spark.createDataFrame(
        [(n, int(n % 4 > 0)) for n in range(200)], LABELS_SCHEMA
    )


def assert_same_model(actual, expected):
    assert all(np.array_equal(*pair) for pair in zip(actual, expected))


def test_statistics_match_hand_computed_values():
    actual = dict(zip(STATISTICS, statistics([b"The the cat.\nThe the cat.\n\n#1"])[0]))
    expected = {
        **{
            "words": 7,
            "mean_word_length": 22 / 7,
            "longest_word": 4,
            "distinct_word_share": 3 / 7,
        },
        **{
            "stop_word_share": 4 / 7,
            "doubled_word_share": 2 / 7,
            "repeated_triple_share": 1 / 7,
        },
        **{"lines": 3, "repeated_line_share": 1 / 3, "finished_line_share": 2 / 3},
        **{"upper_case_share": 2 / 29, "symbols_share": 1 / 29, "digits_share": 1 / 29},
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert statistics([b"abab"])[0, -1] == 1 and not statistics([b""]).any()


def test_decision_stump_selects_highest_gain_split():
    rng = np.random.default_rng(1)
    samples = rng.integers(0, 30, (300, 5)).astype(float)
    labels = (samples[:, 3] + rng.normal(0, 6, 300) > 11).astype(float)
    model = fit_trees(
        samples,
        labels,
        BoostingParams(trees=1, depth=1, learning_rate=1, feature_share=1),
    )
    prior = 1 / (1 + math.exp(-model.bias))

    def leaf_weight(mask: np.ndarray) -> float:
        return (labels[mask] - prior).sum() / (mask.sum() * prior * (1 - prior) + 1)

    def gain(split: tuple[int, float]) -> float:
        above = samples[:, split[0]] > split[1]
        return sum(
            leaf_weight(mask) * (labels[mask] - prior).sum() for mask in (~above, above)
        )

    feature, threshold = max(
        ((feature, value + 0.5) for feature in range(5) for value in range(29)),
        key=gain,
    )
    assert (model.features.item(), model.thresholds.item()) == (feature, threshold)
    assert model.leaves[0] == pytest.approx(
        [
            leaf_weight(samples[:, feature] <= threshold),
            leaf_weight(samples[:, feature] > threshold),
        ]
    )


def test_trees_learn_interaction_and_vectorized_scores_match_tree_traversal():
    samples = np.random.default_rng(2).normal(size=(9000, 4))
    labels = ((samples[:, 0] > 0.3) ^ (samples[:, 2] ** 2 > 1)).astype(float)
    model = fit_trees(samples[:3000], labels[:3000])
    scores = model.probabilities(samples[3000:])
    assert ((scores > 0.5) == labels[3000:]).mean() > 0.97

    for sample, score in zip(samples[3000::200], scores[::200]):
        margin = model.bias
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(features)]
        assert score == pytest.approx(1 / (1 + math.exp(-margin)))


def test_edge_case_rows_do_not_affect_training_and_are_all_scored(
    spark, labelled, tmp_path
):
    docs_df, labels_df = labelled
    model = quality_model.fit_quality_model(docs_df, labels_df)
    edge_cases = [
        (None, "no id"),
        (300, None),
        (301, ""),
        (302, make_prose(300_000, 1)),
        (303, make_corrupted_text(303)),
        (303, make_corrupted_text(303)),
    ]
    edge_docs_df = with_clashing_columns(
        make_documents_df(spark, edge_cases), "score", "label", "statistics"
    )
    edge_labels_df = spark.createDataFrame(
        [(None, 0), (300, None), (301, 7), (999, 0)], LABELS_SCHEMA
    )
    dirty_df = (
        docs_df.union(docs_df)
        .unionByName(edge_docs_df, allowMissingColumns=True)
        .repartition(5)
    )
    assert_same_model(
        quality_model.fit_quality_model(
            dirty_df, labels_df.union(labels_df).union(edge_labels_df)
        ),
        model,
    )

    quality_model.save_model(spark, model, str(tmp_path / "model"))
    assert_same_model(
        loaded_model := quality_model.load_model(spark, str(tmp_path / "model")), model
    )
    scored_df = quality_model.score_quality(edge_docs_df, loaded_model)
    _, null_score, empty_score, long_score, corrupted_score, duplicate_score = (
        row["score"] for row in to_records(scored_df)
    )
    assert (
        0 <= null_score == empty_score <= 1
        and long_score > 0.7
        and corrupted_score == duplicate_score < 0.1
    )
    assert_columns_preserved(to_records(scored_df))
    assert "Exchange" not in plan(scored_df)
    assert quality_model.score_quality(edge_docs_df.limit(0), model).collect() == []


def test_score_is_prior_for_empty_or_single_class_training_set(labelled):
    docs_df, labels_df = labelled
    no_data_model = quality_model.fit_quality_model(docs_df.limit(0), labels_df)
    assert set(
        values(quality_model.score_quality(docs_df, no_data_model), "score")
    ) == {(0.5,)}
    positive_only_model = quality_model.fit_quality_model(
        docs_df, labels_df.filter("quality = 1")
    )
    assert (
        quality_model.score_quality(docs_df, positive_only_model)
        .filter("score < 0.99")
        .isEmpty()
    )


def test_training_sample_fills_limit_despite_unmatched_labels(spark, labelled):
    labels_df = spark.range(10_000).selectExpr("id", "1D AS label")
    features, targets = quality_model.collect_training_examples(
        labelled[0].withColumnRenamed("doc_id", "id"), labels_df, 30
    )
    assert features.shape == (30, len(STATISTICS)) and len(targets) == 30


def test_job_is_accurate_on_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path
):
    scores = {
        row["doc_id"]: row for row in to_records(jobs.quality_scores(spark, medium_dir))
    }
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    for label in (0, 1):
        class_rows = [
            scores[doc_id]
            for (doc_id,) in values(labels_df.filter(f"quality = {label}"), "doc_id")
        ]
        assert (
            np.mean(
                [row["predicted"] == label for row in class_rows if row["held_out"]]
            )
            >= 0.9
        )

    flipped_label = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert {
        row["doc_id"]: row
        for row in to_records(jobs.quality_scores(spark, str(tmp_path)))
    } == scores
