"""Data quality jobs that check results and splits for internal and cross-table consistency."""

from pyspark.sql import DataFrame, SparkSession

from lapwise import schemas
from lapwise.operators import finishes, splits
from lapwise.sources.tables import Inputs
from lapwise.sources.warehouse import Warehouse


def race_split_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for each race whether both results and splits exist and its laps are complete."""
    inputs = Inputs(spark, data_dir)
    return splits.compute_split_coverage(inputs.results, inputs.splits)


def split_consistency_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write unparseable and inconsistent split values to a data quality table."""
    faults_table = Warehouse(spark, out_dir).table(
        "quality/split_faults", schemas.SPLIT_ERRORS
    )
    return faults_table.replace(
        splits.find_split_faults(Inputs(spark, data_dir).splits)
    )


def finish_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results, across all events, whose splits contradict the finish time or stop short of it."""
    return Inputs(spark, data_dir).by_race(finishes.contradicted_finishes)


def recover_laptimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive lap times from elapsed times for laps whose recorded lap time is unusable."""
    return splits.recovered_laptimes(Inputs(spark, data_dir).splits)


def race_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect laps on which an athlete probably fell, which should be excluded from speed metrics."""
    inputs = Inputs(spark, data_dir)
    return splits.detect_incidents(inputs.results, inputs.splits)
