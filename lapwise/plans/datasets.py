"""Jobs that build, publish and load the combined and laptimes datasets."""

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise import schemas
from lapwise.domain import LAP_MEASURES, RACE_KEY, RESULT_FIELDS
from lapwise.functions.events import is_individual
from lapwise.operators import laps, merging, splits
from lapwise.operators.dashboard import DEFAULT_DATASET
from lapwise.operators.relational import union_all
from lapwise.plans.ingest import LATER_CRAWL, ingest_pages
from lapwise.sources.name_buckets import (
    Names,
    repartition_by_name,
    repartition_for_laps,
    filter_by_name,
)
from lapwise.sources.store import KeyedStore, Store
from lapwise.sources.tables import Inputs
from lapwise.sources.warehouse import DATASETS, Warehouse
from lapwise.sources.workspace import LARGE_TABLE_OPTIONS, run_concurrently, materialize

DATASET_SETTING = "spark.lapwise.dataset"
# Name of the full dataset as maintained by the jobs in ``seasons``.
BY_SEASON = "seasons"

_RESULT_COLUMNS = ("result_id", *RACE_KEY, *RESULT_FIELDS)
_LIGHT_TABLES = ("light_combined", "light_laptimes", "light_snapshot", "light_races")
_FULL_TABLES = ("combined", "snapshot", "races")


def lap_splits_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the splits into one typed row per race, lap and lane."""
    return splits.unpivot_splits(Inputs(spark, data_dir).splits)


def athlete_lap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's position and times per lap, before any lap validation."""
    return (
        Inputs(spark, data_dir)
        .by_race(laps.lap_cells)
        .select(
            "result_id",
            "lap",
            "split_id",
            "name",
            "event",
            "gender",
            "lap_position",
            "laptime",
            "elapsed_text",
        )
    )


def combine_results_with_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main dataset: one wide row per result with its position and times for each of 45 laps."""
    inputs = Inputs(spark, data_dir)
    return inputs.by_race(
        lambda results, race_splits: laps.combine(
            results.select(*_RESULT_COLUMNS), race_splits
        )
    )


def extract_laptimes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a new version of the laptimes dataset; the previous version remains readable."""
    return Warehouse(spark, out_dir).laptimes.replace(
        Inputs(spark, data_dir).by_race(laps.laptimes)
    )


def update_laptimes(
    table: KeyedStore,
    all_results: DataFrame,
    all_splits: DataFrame,
    affected_races: merging.RaceSet,
) -> DataFrame:
    """Recompute the laps of the affected races, write only those that changed, and return the changes."""
    recomputed = laps.laptimes(
        affected_races.within(all_results), affected_races.within(all_splits)
    )
    changes = merging.diff_laps(
        affected_races.within(table.read()), recomputed.select(*table.schema.names)
    )
    changes = materialize(changes, "lap-changes")
    if not changes.isEmpty():
        table.upsert(
            changes.filter("change_type != 'delete'"),
            cleared=changes.filter("change_type = 'delete'"),
        )
    return changes.select("result_id", "change_type", "lap", *LAP_MEASURES)


def incremental_laptimes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime = LATER_CRAWL,
) -> DataFrame:
    """Update the laptimes dataset with the rows scraped at or after ``since`` and return the changes.

    If the laptimes table does not exist yet, it is first backfilled from the earlier rows.
    """
    inputs = Inputs(spark, data_dir)
    table = Warehouse(spark, out_dir).laptimes
    is_new = merging.scraped_since(since)
    if not table.exists():
        table.replace(
            laps.laptimes(inputs.results.filter(~is_new), inputs.splits.filter(~is_new))
        )
    affected_races = merging.RaceSet(
        inputs.results.filter(is_new), inputs.splits.filter(is_new)
    )
    return update_laptimes(table, inputs.results, inputs.splits, affected_races)


def _publish(
    warehouse: Warehouse,
    results: DataFrame,
    race_splits: DataFrame,
    featured: DataFrame,
    *tables: str,
) -> dict[str, DataFrame]:
    """Overwrite the named tables from a single materialized join and return the written data by table name."""
    full_df = materialize(
        laps.with_laps(results.select(*_RESULT_COLUMNS), race_splits),
        "results-with-laps",
        LARGE_TABLE_OPTIONS,
    )
    light_df = full_df.join(featured, "name", "left_semi")
    light_by_name = repartition_by_name(light_df)
    results_with_laps = full_df.filter("size(laps) > 0")
    targets = {
        "combined": (warehouse.combined_csv("full"), full_df),
        "laptimes": (warehouse.laptimes, full_df),
        "snapshot": (
            warehouse.laptimes_snapshot("full"),
            laps.unpack_laps(repartition_for_laps(laps.pack_laps(results_with_laps))),
        ),
        "races": (
            warehouse.races_snapshot("full"),
            repartition_by_name(laps.pivot_laps(full_df).select(*schemas.RACES.names)),
        ),
        "light_snapshot": (warehouse.laptimes_snapshot("light"), light_by_name),
        "light_races": (warehouse.races_snapshot("light"), light_by_name),
        "light_combined": (warehouse.combined_csv("light"), light_df),
        "light_laptimes": (warehouse.laptimes_csv("light"), light_df),
    }

    def write_table(store: Store, df: DataFrame) -> DataFrame:
        if store.schema == schemas.LAPTIMES:
            return store.replace(laps.filter_plausible_laps(laps.explode_laps(df)))
        return store.replace(laps.pivot_laps(df) if "laps" in df.columns else df)

    return dict(
        zip(
            tables,
            run_concurrently(
                warehouse.spark,
                [partial(write_table, *targets[table]) for table in tables],
            ),
        )
    )


def publish_light_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish both datasets filtered to the featured athletes, and a snapshot of all laptimes.

    Returns each published result with the count and total time of its published laps.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    written = _publish(
        warehouse,
        inputs.results,
        inputs.splits,
        inputs.featured,
        *_LIGHT_TABLES,
        "snapshot",
    )
    lap_totals = (
        written["light_laptimes"]
        .groupBy("result_id")
        .agg(F.expr("count(*) AS timed_laps"), F.expr("sum(laptime) AS total_laptime"))
    )
    results = written["light_combined"].select(
        "result_id", "name", "event", "laps_of_split_data"
    )
    return results.join(lap_totals, "result_id", "left").fillna(0, ["timed_laps"])


class Dataset(NamedTuple):
    """The tables of a published dataset; ``laptimes_source`` is 'csv', 'snapshot', 'combined' or 'seasons'.

    ``races`` holds the combined table's columns through the first lap, read from its snapshot if one exists.
    """

    combined: DataFrame
    races: DataFrame
    laptimes: DataFrame
    laptimes_source: str


def _load_seasons(warehouse: Warehouse, name: Names | None) -> Dataset:
    if not (versions := warehouse.seasons.versions()):
        raise FileNotFoundError(f"No season has been delivered to {warehouse.path}.")
    combined, laptimes = (
        warehouse.seasons.read(table, versions[-1], name=name)
        for table in ("combined", "laptimes")
    )
    return Dataset(
        combined.to(schemas.COMBINED),
        combined.to(schemas.RACES),
        laptimes.to(schemas.LAPTIMES),
        BY_SEASON,
    )


def load_dataset(
    warehouse: Warehouse, dataset: str | None = None, name: Names | None = None
) -> Dataset:
    """Load the 'full', 'light' or 'seasons' dataset, defaulting to the value of ``spark.lapwise.dataset``.

    Laptimes are read from CSV if available, falling back to the snapshot and then to the combined table.
    If ``name`` specifies one or more athletes, only their rows are loaded. The snapshot is then preferred,
    because the scan can be pruned to their partitions.
    """
    dataset = dataset or warehouse.spark.conf.get(DATASET_SETTING, DEFAULT_DATASET)
    if dataset == BY_SEASON:
        return _load_seasons(warehouse, name)
    combined_csv = warehouse.combined_csv(dataset)
    laptimes_csv = warehouse.laptimes_csv(dataset)
    if not combined_csv.exists():
        raise FileNotFoundError(
            f"The {dataset} data set has not been published in {warehouse.path}."
        )
    combined = filter_by_name(combined_csv.read(), name)
    races_snapshot = warehouse.races_snapshot(dataset)
    races = (
        races_snapshot.read(name)
        if races_snapshot.exists()
        else combined.to(schemas.RACES)
    )
    laptimes_snapshot = warehouse.laptimes_snapshot(dataset)
    if laptimes_csv.exists() and (name is None or not laptimes_snapshot.exists()):
        return Dataset(
            combined, races, filter_by_name(laptimes_csv.read(), name), "csv"
        )
    if laptimes_snapshot.exists():
        return Dataset(combined, races, laptimes_snapshot.read(name), "snapshot")
    return Dataset(combined, races, laps.laptimes_from_combined(combined), "combined")


def _rows_by_table_name(name: str, dataset: Dataset) -> DataFrame:
    """Union a dataset's tables, tagged by ``table_name``, with a placeholder row each so empty tables are listed."""
    seconds = laps.total_lap_seconds().alias("seconds")
    row_count = F.lit(1).alias("n")
    table_name = F.explode(
        F.array_compact(
            F.array(F.lit("combined"), F.when(is_individual(), "individual"))
        )
    )
    dfs = [
        dataset.combined.select("competition", "event", seconds, row_count).withColumn(
            "table_name", table_name
        ),
        dataset.laptimes.selectExpr(
            "competition", "laptime AS seconds", "1 AS n", "'laptimes' AS table_name"
        ),
        dataset.combined.sparkSession.sql(
            "SELECT explode(array('combined', 'individual', 'laptimes')) AS table_name"
        ),
    ]
    source = F.when(
        F.col("table_name") == "laptimes", dataset.laptimes_source
    ).otherwise("csv")
    return union_all(dfs).withColumns({"dataset": F.lit(name), "source": source})


def publish_datasets(inputs: Inputs, warehouse: Warehouse) -> None:
    """Publish the tables that ``load_dataset`` reads for the full and light datasets."""
    _publish(
        warehouse,
        inputs.results,
        inputs.splits,
        inputs.featured,
        *_LIGHT_TABLES,
        *_FULL_TABLES,
    )


def load_dashboard_data(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the full and light datasets, load both as the dashboard does, and report their sizes."""
    warehouse = Warehouse(spark, out_dir)
    publish_datasets(Inputs(spark, data_dir), warehouse)
    return (
        union_all(
            _rows_by_table_name(dataset, load_dataset(warehouse, dataset))
            for dataset in DATASETS
        )
        .groupBy("dataset", "table_name", "source")
        .agg(
            F.expr("count(n) AS row_count"),
            F.expr("count(DISTINCT competition) AS competitions"),
            F.expr("sum(seconds) AS laptime_sum"),
        )
    )


def refresh_all_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline: ingest new rounds from fetched pages, then rebuild every derived table.

    Returns the row and athlete counts per season for each written table. Every stage either appends
    missing rows or overwrites a table, so the job is idempotent and can be rerun after a failure.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    ingest_pages(inputs, warehouse)
    all_results = warehouse.results.read()
    all_splits = warehouse.splits.read()
    written = _publish(
        warehouse,
        all_results,
        all_splits,
        inputs.featured,
        *_LIGHT_TABLES,
        *_FULL_TABLES,
        "laptimes",
    )
    del (
        written["snapshot"],
        written["races"],
        written["light_snapshot"],
        written["light_races"],
    )
    written.update(
        results=all_results,
        splits=all_splits.withColumn("name", F.expr("string(NULL)")),
    )
    return (
        union_all(
            df.select(F.lit(dataset).alias("dataset"), "season", "name")
            for dataset, df in written.items()
        )
        .groupBy("dataset", "season")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("if(dataset = 'splits', NULL, count(DISTINCT name)) AS athletes"),
        )
    )
