"""Model-based quality scoring with gradient-boosted trees over text statistics.

The trees are fitted to a bounded sample of labelled documents, whose features are computed on the executors. The fitted
model is three small arrays serialized with each task, so scoring a corpus takes a single scan and no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.llm.boosting import BoostedTrees, BoostingParams, fit_trees
from lapwise.llm.columns import nest_row, unnest_row
from lapwise.llm.tasks import to_utf8_bytes, make_batch_udf
from lapwise.llm.text_statistics import STATISTICS, statistics
from lapwise.operators.relational import broadcast_if_small
from lapwise.sources.workspace import materialize, releasing_working_tables

# Maximum number of labelled documents used for training. Each feature vector takes about 100 bytes.
MAX_TRAINING_ROWS = 50_000

_VECTOR_TYPE = pa.list_(pa.float32())


def _compute_feature_vectors(texts: list[bytes]) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(
        statistics(texts).ravel(), len(STATISTICS)
    ).cast(_VECTOR_TYPE)


def _sample_labels(labels: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample the ``max_rows`` labels with the lowest id hashes, pre-filtering by a threshold to keep the sort small."""
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 53)) / (1 << 53)
    candidates = labels.filter(sample_key * labels.count() < 2 * max_rows + 100)
    return materialize(
        candidates.orderBy(sample_key, "id").limit(max_rows), "training-labels"
    )


def collect_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Collect features and labels for up to ``max_rows`` documents from (id, text) and (id, label), ordered by id."""
    with releasing_working_tables():
        mean_labels = (
            labels.filter("label BETWEEN 0 AND 1")
            .groupBy("id")
            .agg(F.avg("label").alias("label"))
        )
        matched_labels = materialize(
            mean_labels.join(docs.select("id").distinct(), "id", "left_semi"),
            "usable-labels",
        )
        sample = broadcast_if_small(
            _sample_labels(matched_labels, max_rows, seed),
            32 + F.octet_length(F.col("id").cast("string")),
        )
        examples = (
            docs.join(sample, "id")
            .select(
                "id",
                "label",
                make_batch_udf(_compute_feature_vectors, _VECTOR_TYPE)(
                    to_utf8_bytes("text")
                ).alias("statistics"),
            )
            .groupBy("id", "label")
            .agg(F.max("statistics").alias("statistics"))
            .toArrow()
            .sort_by("id")
        )
    features = examples["statistics"].combine_chunks().flatten().to_numpy()
    return features.reshape(-1, len(STATISTICS)), examples["label"].to_numpy()


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingParams = BoostingParams(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> BoostedTrees:
    """Fit a model that predicts ``labels`` (1 good, 0 bad) from text alone; ids are used only to join and sample.

    If there are more than ``max_training_rows`` labelled documents, that many are sampled by a seeded hash. Training is
    deterministic regardless of partitioning or row order. Each id counts once, with its mean label and the text that
    has the most words. Null ids, labels without a document, and labels that are null or outside [0, 1] are ignored.
    Null text is treated as empty. With no training data, the model scores every text 0.5. Other columns are not read.
    """
    if max_training_rows < 1:
        raise ValueError(
            f"max_training_rows must be at least 1, not {max_training_rows}"
        )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    targets = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label")
    )
    return fit_trees(
        *collect_training_examples(texts, targets, max_training_rows, settings.seed),
        settings,
    )


def score_quality(
    docs: DataFrame, model: BoostedTrees, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability, from 0 to 1, that each row's text would be labelled good.

    Texts are never truncated, and null text is treated as empty. Identical texts get identical scores, and duplicate
    rows are preserved. Other columns are passed through; an existing ``score`` is overwritten. Empty input produces
    empty output.
    """
    score_udf = make_batch_udf(
        lambda texts: pa.array(model.probabilities(statistics(texts))), pa.float64()
    )
    return unnest_row(
        nest_row(docs, score=score_udf(to_utf8_bytes(text_column))),
        {"score": F.col("score")},
    )


def save_model(spark: SparkSession, model: BoostedTrees, path: str) -> None:
    """Write a model to a new directory as a single Parquet row that includes its feature names."""
    columns = {
        name: [np.asarray(value).tolist()] for name, value in model._asdict().items()
    }
    spark.createDataFrame(
        pa.table({**columns, "statistics": [list(STATISTICS)]})
    ).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> BoostedTrees:
    """Load a model written by ``save_model``."""
    row = spark.read.parquet(path).first()
    if tuple(row.statistics) != STATISTICS:
        raise ValueError(
            f"The model in {path} was fitted to other statistics; fit it again."
        )
    return BoostedTrees(
        row.bias, np.array(row.features), np.array(row.thresholds), np.array(row.leaves)
    )
