import numpy as np
import pytest

from lapwise.llm import jobs
from lapwise.llm.quality_assessment import (
    compute_metrics,
    compute_threshold_curve,
    threshold_for_recall,
)
from tests.llm.corpus import with_clashing_columns
from tests.support.compare import to_records, values

SCORES = "doc_id long, score double"
LABELS = "doc_id long, quality int"


def test_metrics_match_brute_force_with_ties_and_invalid_rows(spark):
    session = spark.newSession()
    rng = np.random.default_rng(4)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    scores = np.where(rng.random(600) < 0.3, 0.3, rng.integers(1, 99, 600) / 100)
    y_true = rng.random(600) < scores
    edge_case_scores = [
        (None, 0.5),
        (600, None),
        (601, np.nan),
        (602, 0.5),
        (603, 0.5),
        (0, 0.0),
    ]
    edge_case_labels = [(None, 1), (600, 1), (601, 0), (602, None), (603, 7), (604, 1)]
    scores_df = session.createDataFrame(
        [*enumerate(scores.tolist())] * 2 + edge_case_scores, SCORES
    )
    labels_df = session.createDataFrame(
        [*enumerate(map(int, y_true))] * 2 + edge_case_labels, LABELS
    )
    curve_df = compute_threshold_curve(
        with_clashing_columns(scores_df, "good", "value"), labels_df
    )

    y_pred = scores >= 0.3
    expected = {
        "documents": 600,
        "auc": (np.sign(np.subtract.outer(scores[y_true], scores[~y_true])).mean() + 1)
        / 2,
        "log_loss": -np.log(np.where(y_true, scores, 1 - scores)).mean(),
        "accuracy": (y_pred == y_true).mean(),
        "precision": y_true[y_pred].mean(),
        "recall": y_pred[y_true].mean(),
    }
    assert to_records(compute_metrics(curve_df, 0.3)) == [pytest.approx(expected)]
    expected_curve = [
        (cutoff, y_true[scores >= cutoff].mean(), (scores[y_true] >= cutoff).mean())
        for cutoff in np.unique(scores)
    ]
    assert values(curve_df, "score", "precision", "recall") == expected_curve
    assert threshold_for_recall(curve_df, 0.9) == max(
        cutoff for cutoff, _, recall in expected_curve if recall >= 0.9
    )


def test_metrics_are_null_without_labels(spark):
    curve_df = compute_threshold_curve(
        spark.createDataFrame([(1, 1.0)], SCORES), spark.createDataFrame([], LABELS)
    )
    assert (
        values(compute_metrics(curve_df, 0.3)) == [(0, *[None] * 5)]
        and threshold_for_recall(curve_df, 0.5) is None
    )


def test_job_evaluates_only_held_out_labels(spark, medium_dir):
    held_out_df = spark.read.parquet(f"{medium_dir}/labels.parquet").filter(
        "crc32(string(doc_id)) % 5 = 0"
    )
    [metrics] = to_records(jobs.held_out_quality(spark, medium_dir))
    assert (
        metrics["documents"] == held_out_df.dropna(subset="quality").count()
        and metrics["auc"] > 0.95
    )
