"""Update all dashboard metrics incrementally as scrapes arrive, including corrections and retractions."""

from pyspark.sql import DataFrame, SparkSession

from lapwise.operators.dashboard import DEFAULT_CHOICES
from lapwise.operators.relational import union_all
from lapwise.plans.corrections import apply_scrapes, corrected_profiles
from lapwise.sources.tables import Inputs
from lapwise.sources.warehouse import Warehouse
from lapwise.sources.workspace import LARGE_TABLE_OPTIONS, materialize
from lapwise.streaming.runner import catch_up


def stream_corrected_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain every athlete's ten metrics for the default selection from the results and splits streams.

    Each micro-batch writes the additions and retractions for its races to the ledger. Files may arrive in any order,
    and a scrape may span several files. Between batches, ``corrected_profiles`` can query any other selection from the
    same directory.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        scrapes_df = materialize(batch_df, "scrapes", LARGE_TABLE_OPTIONS)
        results_df, splits_df = (
            scrapes_df.filter(f"{id_column} IS NOT NULL")
            for id_column in ("result_id", "split_id")
        )
        apply_scrapes(warehouse, results_df, splits_df, f"stream-{tag}")

    streams = [
        inputs.stream(table, files_per_batch)
        for table in ("race_results", "race_splits")
    ]
    catch_up(union_all(streams), process_batch, warehouse, "corrected_profiles")
    return corrected_profiles(spark, warehouse.path).drop(*DEFAULT_CHOICES)
