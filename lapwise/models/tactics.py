"""Identify winning tactics by k-means clustering of the position series of each event's winners."""

import json
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.domain import INDIVIDUAL_EVENTS
from lapwise.functions.series import squared_distance
from lapwise.models.features import SEED
from lapwise.operators.relational import with_columns_once
from lapwise.sources.workspace import cached, run_concurrently, materialize

NUM_TACTICS = 4

# k-means converges to a local optimum, so run it with several seeds and keep the lowest-cost model.
NUM_RESTARTS = 8

_SERIES_PER_TASK = 200_000


def _select_best_model(models: list[KMeansModel], tactics: int) -> KMeansModel:
    """Return the lowest-cost model with no empty clusters, falling back to the lowest-cost model overall."""
    models_by_cost = sorted(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )
    valid_models = (
        model
        for model in models_by_cost
        if sum(size > 0 for size in model.summary.clusterSizes) == tactics
    )
    return next(valid_models, models_by_cost[0])


def _fit_centroids(distinct: DataFrame, tactics: int) -> list[list[float]]:
    """Fit centroids to one event's distinct series and return them sorted by early position, leaders first."""
    num_series = distinct.count()
    if num_series <= tactics:
        return sorted(
            [float(position) for position in row.series] for row in distinct.collect()
        )
    # Partition and sort by the series alone so that random initialization is reproducible.
    points = (
        distinct.repartition(num_series // _SERIES_PER_TASK + 1, "series")
        .sortWithinPartitions("series")
        .select(array_to_vector(F.col("series")).alias("features"), "winners")
    )
    seeds = range(SEED, SEED + NUM_RESTARTS)
    estimators = [
        KMeans(k=tactics, weightCol="winners", seed=seed, maxIter=200, tol=1e-3)
        for seed in seeds
    ]
    with cached(points):
        models = run_concurrently(
            distinct.sparkSession,
            [partial(estimator.fit, points) for estimator in estimators],
        )
        return sorted(
            centroid.tolist()
            for centroid in _select_best_model(models, tactics).clusterCenters()
        )


def cluster_tactics(winners: DataFrame, tactics: int = NUM_TACTICS) -> DataFrame:
    """Add the event's nearest centroid as ``centre`` and its 1-based index as ``tactic``.

    ``winners`` must have an ``event`` and a ``series`` without nulls, and is read twice. Duplicate series
    are clustered as a single point weighted by their count.
    """
    distinct = materialize(
        winners.groupBy("event", "series").agg(F.expr("count(*) AS winners")),
        "winning-series",
    )
    fit_tasks = [
        partial(_fit_centroids, distinct.filter(F.col("event") == event), tactics)
        for event in INDIVIDUAL_EVENTS
    ]
    centroids_by_event = dict(
        zip(INDIVIDUAL_EVENTS, run_concurrently(winners.sparkSession, fit_tasks))
    )
    centroids = F.from_json(
        F.lit(json.dumps(centroids_by_event)), "MAP<STRING, ARRAY<ARRAY<DOUBLE>>>"
    )[F.col("event")]

    distances = F.transform(
        "centres", lambda centroid: squared_distance(F.col("series"), centroid)
    )
    distances_df = with_columns_once(
        winners.withColumn("centres", centroids), distances=distances
    )
    return distances_df.selectExpr(
        "*", "int(array_position(distances, array_min(distances))) AS tactic"
    ).selectExpr(*winners.columns, "tactic", "centres[tactic - 1] AS centre")
