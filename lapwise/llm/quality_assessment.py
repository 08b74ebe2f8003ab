"""Evaluate quality scores against labels and choose a filter threshold. Metrics are exact over all labelled documents.

Documents are first aggregated by distinct score, so a million copies of one text become one row, and the cumulative
sums over descending scores are distributed across all tasks. No Python runs on the executors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.operators.ordering import with_prefix_sums
from lapwise.sources.workspace import materialize

# Keeps the log loss finite for scores of exactly 0 or 1.
_MIN_PROBABILITY = 1e-15


def compute_threshold_curve(
    scored: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    label_column: str = "quality",
) -> DataFrame:
    """Compute the precision-recall curve: one row per distinct ``score``, with its ``good`` and ``bad`` counts.

    ``good_kept``, ``bad_kept``, ``precision`` and ``recall`` describe a filter that uses that score as its threshold.
    Each id counts once, with its highest score, and is good if its mean label is at least 0.5. Null ids, ids missing
    from either input, and scores or labels that are null or outside [0, 1] are ignored. Other columns are not read.
    Empty input produces empty output.
    """

    def select_valid_values(df: DataFrame, column: str) -> DataFrame:
        id_values = df.select(
            F.col(id_column).alias("id"), F.col(column).cast("double").alias("value")
        )
        return id_values.filter("value BETWEEN 0 AND 1")

    scores = (
        select_valid_values(scored, "score")
        .groupBy("id")
        .agg(F.expr("max(value) AS score"))
    )
    binary_labels = (
        select_valid_values(labels, label_column)
        .groupBy("id")
        .agg(F.expr("avg(value) >= 0.5 AS is_good"))
    )
    counts = scores.join(binary_labels, "id").groupBy("score")
    counts = counts.agg(
        F.expr("count_if(is_good) AS good"), F.expr("count_if(NOT is_good) AS bad")
    )
    counts = materialize(counts.selectExpr("*", "-score AS descent"), "score-counts")
    curve = with_prefix_sums(
        counts, [], "descent", good_above=F.col("good"), bad_above=F.col("bad")
    )
    return curve.withColumn(
        "all_good", counts.select(F.sum("good")).scalar()
    ).selectExpr(
        *(
            "score",
            "good",
            "bad",
            "good_above + good AS good_kept",
            "bad_above + bad AS bad_kept",
        ),
        "good_kept / (good_kept + bad_kept) AS precision",
        "try_divide(good_kept, all_good) AS recall",
    )


def compute_metrics(curve: DataFrame, threshold: float) -> DataFrame:
    """Summarize the output of ``compute_threshold_curve`` as one row of metrics.

    The row holds ``documents``, ``auc`` and ``log_loss``, plus ``accuracy``, ``precision`` and ``recall`` at
    ``threshold``. ``auc`` is the probability that a good document scores higher than a bad one, with ties counting
    half. A metric is null if the documents needed to compute it are missing.
    """
    kept_expr = f"int(score >= {threshold!r}D)"
    log_likelihood_expr = f"good * ln(greatest(score, {_MIN_PROBABILITY})) + bad * ln(greatest(1 - score, {_MIN_PROBABILITY}))"
    return curve.selectExpr(
        "coalesce(sum(good + bad), 0) AS documents",
        "try_divide(sum(bad * (good_kept - good / 2)), double(sum(good)) * sum(bad)) AS auc",
        f"-sum({log_likelihood_expr}) / sum(good + bad) AS log_loss",
        f"sum(good * {kept_expr} + bad * (1 - {kept_expr})) / sum(good + bad) AS accuracy",
        f"try_divide(sum(good * {kept_expr}), sum((good + bad) * {kept_expr})) AS precision",
        f"try_divide(sum(good * {kept_expr}), sum(good)) AS recall",
    )


def threshold_for_recall(curve: DataFrame, recall: float) -> float | None:
    """Return the highest threshold that achieves at least ``recall``, or None if there are no good documents."""
    return curve.filter(F.col("recall") >= recall).select(F.max("score")).first()[0]
