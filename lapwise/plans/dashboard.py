"""Batch jobs for the athlete dashboard, serving a table of requests or a single selection from published data."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.functions.events import is_individual
from lapwise.operators import athletes, dashboard, laps
from lapwise.operators.dashboard import DEFAULT_CHOICES, DEFAULT_DATASET
from lapwise.operators.relational import union_all
from lapwise.operators.tallies import (
    LapTallies,
    result_laps,
    tally_published,
    tally_results,
)
from lapwise.plans.datasets import load_dataset, publish_datasets
from lapwise.sources.buckets import RaceOperator
from lapwise.sources.name_buckets import Names
from lapwise.sources.tables import Inputs
from lapwise.sources.warehouse import Warehouse
from lapwise.sources.workspace import run_concurrently, materialize_compactly

# Columns of the combined table required to build a profile.
_PROFILE_COLUMNS = (
    "result_id",
    "name",
    "event",
    "start_pos",
    "place",
    "qual",
    "lap_1_laptime",
    "lap_1_position",
)

# Selections computed for all athletes after publishing.
STANDARD_SELECTIONS = (
    {"dataset": "full", "event": "1500m", "start_pos": 2, "position_change": 2},
    {"dataset": "light"},
)


def _apply_to_requested_athletes(
    inputs: Inputs, operator: RaceOperator, predicate: Column | None = None
) -> DataFrame:
    """Run ``Inputs.by_race`` filtered to the athletes in the requests table."""
    return inputs.by_race(
        lambda results, splits: operator(
            dashboard.filter_by_athletes(results, inputs.requests), splits
        ),
        predicate,
    )


def athlete_choice_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the events, start lanes and position changes that can be selected for each athlete."""
    inputs = Inputs(spark, data_dir)
    results = athletes.filter_named(inputs.results)
    return dashboard.build_choice_lists(
        dashboard.options(results, inputs.by_race(laps.laptimes, F.isnotnull("name")))
    )


def resolve_profile_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request, falling back to defaults for choices that are unavailable for its athlete."""
    inputs = Inputs(spark, data_dir)
    results = dashboard.filter_by_athletes(inputs.results, inputs.requests)
    options = dashboard.options(
        results, _apply_to_requested_athletes(inputs, laps.laptimes)
    )
    return dashboard.resolve_requests(inputs.requests, options, inputs.featured)


def answer_profile_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five summary metrics and five charts for every requested selection."""
    inputs = Inputs(spark, data_dir)
    results = dashboard.filter_by_athletes(inputs.results, inputs.requests)
    tallies = tally_results(_apply_to_requested_athletes(inputs, result_laps))
    return dashboard.build_dashboards(
        inputs.requests, results, tallies, inputs.featured
    )


def requested_athlete_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the races and lap times for every requested athlete and event."""
    inputs = Inputs(spark, data_dir)
    resolved_requests = dashboard.resolve_requests(
        inputs.requests, dashboard.options(inputs.results), inputs.featured
    )
    return dashboard.get_selected_races(
        resolved_requests,
        inputs.results,
        _apply_to_requested_athletes(inputs, laps.laptimes, is_individual()),
    )


def _load_published_rows(
    spark: SparkSession, folder: str, dataset: str, name: Names | None
) -> tuple[DataFrame, DataFrame]:
    published = load_dataset(Warehouse(spark, folder), dataset, name)
    return athletes.filter_named(published.races), athletes.filter_named(
        published.laptimes
    )


def _with_lap_tallies(
    races: DataFrame, laptimes: DataFrame
) -> tuple[DataFrame, LapTallies]:
    races = materialize_compactly(
        athletes.filter_individual_races(races).select(*_PROFILE_COLUMNS),
        "published-races",
    )
    return races, tally_published(races, laptimes)


def published_profiles(
    spark: SparkSession,
    folder: str,
    dataset: str = DEFAULT_DATASET,
    name: str | None = None,
    event: str = DEFAULT_CHOICES["event"],
    start_pos: int = DEFAULT_CHOICES["start_pos"],
    position_change: int = DEFAULT_CHOICES["position_change"],
) -> DataFrame:
    """Compute a selection's ten metrics using only a published dataset.

    ``folder`` is the output folder of the publishing job. If ``name`` is omitted, all athletes are included.
    A choice that is unavailable for an athlete falls back to its default. All datasets are bucketed by name, so a
    single-athlete lookup reads only a few pages of each table, regardless of table size.
    """
    choices = {
        "event": event,
        "start_pos": start_pos,
        "position_change": position_change,
    }
    dashboards = dashboard.build_all_dashboards(
        *_with_lap_tallies(*_load_published_rows(spark, folder, dataset, name)),
        **choices
    )
    return dashboards.select(F.lit(dataset).alias("dataset"), "*")


def compare_athletes(
    spark: SparkSession, folder: str, names: Names, dataset: str = DEFAULT_DATASET
) -> DataFrame:
    """Return the profiles of the given athletes, such as the starters of a heat, from a published dataset.

    Only their partitions are read, in one scan per table. Athletes without an individual race are omitted.
    """
    return athletes.profiles(
        *_with_lap_tallies(*_load_published_rows(spark, folder, dataset, names))
    )


def published_races(
    spark: SparkSession,
    folder: str,
    dataset: str = DEFAULT_DATASET,
    name: str | None = None,
) -> DataFrame:
    """Return the results in a published dataset, each with its first lap, optionally filtered to one athlete."""
    return _load_published_rows(spark, folder, dataset, name)[0]


def published_laps(
    spark: SparkSession,
    folder: str,
    dataset: str = DEFAULT_DATASET,
    name: str | None = None,
) -> DataFrame:
    """Return the laps in a published dataset, optionally filtered to one athlete."""
    return _load_published_rows(spark, folder, dataset, name)[1]


def serve_published_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the full and light datasets, then compute the standard selections from the published files."""
    warehouse = Warehouse(spark, out_dir)
    publish_datasets(Inputs(spark, data_dir), warehouse)
    tasks = [
        partial(published_profiles, spark, warehouse.path, **selection)
        for selection in STANDARD_SELECTIONS
    ]
    return union_all(run_concurrently(spark, tasks))
