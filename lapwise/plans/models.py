"""Jobs that train models to predict race outcomes from per-lap positions."""

from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.domain import (
    EVENT_LAPS,
    INDIVIDUAL_EVENTS,
    LAP_TIME,
    POSITION,
    RACE_KEY,
    lap_column,
)
from lapwise.models import features, forecast, forests, mining, tactics, win_chance
from lapwise.operators import field, laps
from lapwise.operators.relational import union_all
from lapwise.sources.tables import Inputs
from lapwise.sources.warehouse import Warehouse
from lapwise.sources.workspace import run_concurrently, materialize

# Number of random intervals shared by all trees of the time-series forest. They yield 81 features, and each
# split samples sqrt(81) = 9 of them, the equivalent of three intervals.
POOLED_INTERVALS = 27


class Cohort(NamedTuple):
    """The subset of races used by the single-season place models."""

    season: str = "2018-2019"
    event: str = "1000m"
    gender: str = "w"

    @property
    def steps(self) -> int:
        """The series length: one step for the start plus one per lap."""
        return EVENT_LAPS[self.event] + 1

    @property
    def features(self) -> list[str]:
        """The source column in the combined table for each step."""
        return [
            "start_pos",
            *(lap_column(lap, POSITION) for lap in range(1, self.steps)),
        ]

    def within(self, rows: DataFrame) -> DataFrame:
        """Filter results or splits to this cohort."""
        return rows.filter(
            (rows.season == self.season)
            & (rows.event == self.event)
            & (rows.gender == self.gender)
        )


def model_features(
    spark: SparkSession, data_dir: str, cohort: Cohort = Cohort()
) -> DataFrame:
    """Build the training table, with each result's lane and positions as one series and its place as the label."""
    inputs = Inputs(spark, data_dir)
    series_df = inputs.by_race(lambda *dfs: laps.lap_series(*map(cohort.within, dfs)))
    return features.get_labelled_series(series_df).select(
        "result_id", "series", "place"
    )


def model_holdout_split(
    spark: SparkSession, data_dir: str, cohort: Cohort = Cohort()
) -> DataFrame:
    """Flag a deterministic 20% of the training table as the holdout set."""
    return features.with_holdout(
        model_features(spark, data_dir, cohort), ["result_id"]
    ).drop("series")


def interval_features(
    spark: SparkSession, data_dir: str, cohort: Cohort = Cohort()
) -> DataFrame:
    """Compute the mean, spread and slope of every interval of each series in the training table."""
    return features.build_interval_table(
        model_features(spark, data_dir, cohort), features.all_intervals(cohort.steps)
    )


def _build_cohort_with_holdout(
    spark: SparkSession, data_dir: str, cohort: Cohort
) -> DataFrame:
    return materialize(
        features.with_holdout(model_features(spark, data_dir, cohort), ["result_id"]),
        "cohort",
    )


def place_forest(
    spark: SparkSession, data_dir: str, cohort: Cohort = Cohort()
) -> DataFrame:
    """Predict each place from the position series with a random forest, and score the holdout set."""
    cohort_df = _build_cohort_with_holdout(spark, data_dir, cohort)
    return forests.scored_predictions(
        forests.fit_forest(cohort_df, F.col("series")), cohort_df
    )


def place_forest_importances(
    spark: SparkSession, data_dir: str, cohort: Cohort = Cohort()
) -> DataFrame:
    """Return the random forest's feature importances for the lane and each lap."""
    forest = forests.fit_forest(
        _build_cohort_with_holdout(spark, data_dir, cohort), F.col("series")
    )
    importances = {
        "step": pa.array(range(cohort.steps), pa.int32()),
        "feature": cohort.features,
        "importance": forest.importances(cohort.steps),
    }
    return spark.createDataFrame(pa.table(importances))


def place_permutation_importances(
    spark: SparkSession, data_dir: str, cohort: Cohort = Cohort()
) -> DataFrame:
    """Compute each lap's permutation importance: the drop in the forest's holdout accuracy when it is permuted."""
    cohort_df = _build_cohort_with_holdout(spark, data_dir, cohort)
    importances_df = forests.permutation_importances(
        forests.fit_forest(cohort_df, F.col("series")), cohort_df, cohort.steps
    )
    return importances_df.select(
        "step",
        F.get(F.lit(cohort.features), "step").alias("feature"),
        *importances_df.columns[1:]
    )


def _fit_series_forest(
    rows: DataFrame, cohort: Cohort
) -> tuple[forests.PlaceForest, list[features.Interval]]:
    intervals = features.sample_intervals(cohort.steps, POOLED_INTERVALS)
    return (
        forests.fit_forest(rows, features.build_interval_vector(intervals), "entropy"),
        intervals,
    )


def place_series_forest(
    spark: SparkSession, data_dir: str, cohort: Cohort = Cohort()
) -> DataFrame:
    """Predict each place from summary statistics over random intervals of the series, and score the holdout set."""
    cohort_df = _build_cohort_with_holdout(spark, data_dir, cohort)
    forest, _ = _fit_series_forest(cohort_df, cohort)
    return forests.scored_predictions(forest, cohort_df)


def series_forest_importances(
    spark: SparkSession, data_dir: str, cohort: Cohort = Cohort()
) -> DataFrame:
    """Return the time-series forest's importances for mean, spread and slope at each step of the race."""
    forest, intervals = _fit_series_forest(
        _build_cohort_with_holdout(spark, data_dir, cohort), cohort
    )
    curves = forests.importance_curves(forest, intervals, cohort.steps)
    curves_df = spark.createDataFrame(
        pa.table({"statistic": list(curves), "curve": list(curves.values())})
    )
    return curves_df.selectExpr("statistic", "posexplode(curve) AS (step, importance)")


def build_history_with_holdout(inputs: Inputs) -> DataFrame:
    """Build the labelled series of all individual races, with 20% of the races flagged ``is_test``."""
    history_df = features.with_holdout(
        features.get_labelled_series(inputs.by_race(laps.lap_series)), RACE_KEY
    )
    return materialize(
        history_df.select("result_id", "event", "place", "is_test", "series"), "history"
    )


def place_forests_all_seasons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict places across all seasons with one forest per event, holding out whole races.

    The test accuracy of each event's forest is written to ``models/place_accuracy``.
    """
    history_df = build_history_with_holdout(Inputs(spark, data_dir))

    def fit_and_predict(event: str) -> DataFrame:
        event_df = history_df.filter(F.col("event") == event)
        return materialize(
            forests.fit_forest(event_df, F.col("series"))
            .predict(event_df)
            .drop("series"),
            "predictions",
        )

    predictions_df = union_all(
        run_concurrently(
            spark, [partial(fit_and_predict, event) for event in INDIVIDUAL_EVENTS]
        )
    )
    accuracy_df = forests.accuracy(predictions_df, "event")
    Warehouse(spark, out_dir).table(
        "models/place_accuracy", accuracy_df.schema.toNullable()
    ).replace(accuracy_df)
    return predictions_df


def race_phase_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each race phase's importance per event: the drop in holdout accuracy when the whole phase is permuted.

    Permuting a single lap understates its importance, because adjacent laps are highly correlated. The forests are
    the same as in ``place_forests_all_seasons``.
    """
    history_df = build_history_with_holdout(Inputs(spark, data_dir))

    def compute_phase_importances(event: str) -> DataFrame:
        event_df = history_df.filter(F.col("event") == event)
        phases = features.race_phases(EVENT_LAPS[event])
        importances_df = forests.stretch_importances(
            forests.fit_forest(event_df, F.col("series")),
            event_df,
            list(phases.values()),
        )
        phase_metadata = zip(
            ("phase", "first_step", "last_step"), (phases, *zip(*phases.values()))
        )
        phase_columns = (
            F.get(F.lit(list(values)), "stretch").alias(column)
            for column, values in phase_metadata
        )
        return materialize(
            importances_df.select(
                F.lit(event).alias("event"), *phase_columns, *importances_df.columns[1:]
            ),
            "phase-losses",
        )

    return union_all(
        run_concurrently(
            spark,
            [partial(compute_phase_importances, event) for event in INDIVIDUAL_EVENTS],
        )
    )


def midrace_win_probability(
    spark: SparkSession, data_dir: str, event: str = "1000m"
) -> DataFrame:
    """Estimate each athlete's win probability after every lap except the last, given the positions so far."""
    is_placed = (F.col("event") == event) & F.col("place").isNotNull()
    series_df = features.with_holdout(
        Inputs(spark, data_dir).by_race(laps.lap_series, is_placed), RACE_KEY
    )
    return win_chance.with_win_probability(
        materialize(win_chance.build_race_states(series_df), "race-states")
    )


def prerace_win_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each starter's pre-race win probability, training on earlier seasons and testing on later ones."""
    return forecast.forecast_wins(Inputs(spark, data_dir).results)


def winner_tactic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each win with a complete position series to one of four tactic clusters for its event."""
    inputs = Inputs(spark, data_dir)
    winners_df = field.filter_complete_series(
        inputs.by_race(laps.lap_series, field.is_win())
    )
    winners_df = materialize(
        winners_df.selectExpr("result_id", "event", "position_series AS series"),
        "winners",
    )
    return tactics.cluster_tactics(winners_df)


def mined_series_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank about fifty position and lap time features by their relevance to the finishing place, per event.

    The selected features of every result are written to ``models/mined_features``, ready for training.
    """
    inputs = Inputs(spark, data_dir)
    series_df = features.with_holdout(
        inputs.by_race(partial(laps.lap_series, cells=(POSITION, LAP_TIME))), RACE_KEY
    )
    features_df = materialize(mining.extract_features(series_df), "mined")
    relevance_df = materialize(
        mining.compute_feature_relevance(features_df), "relevance"
    )
    selected_df = mining.select_relevant_features(features_df, relevance_df)
    Warehouse(spark, out_dir).table(
        "models/mined_features", selected_df.schema.toNullable()
    ).replace(selected_df)
    return relevance_df.drop("feature_no")
