"""Jobs that manage the storage layout of tables without modifying their rows."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lapwise import schemas
from lapwise.operators import laps, merging
from lapwise.sources.buckets import RACE_TABLES
from lapwise.sources.files import get_size_bytes
from lapwise.sources.tables import Inputs
from lapwise.sources.warehouse import Warehouse


def bucketed_laptimes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write results and splits bucketed by race, and return the lap dataset using a shuffle-free join.

    Afterwards, ``out_dir`` can be passed as ``data_dir`` to any job that reads results and splits.
    """
    inputs = Inputs(spark, data_dir)
    bucketed_tables = Warehouse(spark, out_dir).race_buckets
    bucketed_tables.replace(inputs.results, inputs.splits, buckets)
    return bucketed_tables.joined(laps.laptimes).select(*schemas.LAPTIMES.names)


def add_to_buckets(
    spark: SparkSession, folder: str, out_dir: str, delivery: str
) -> DataFrame:
    """Append a folder's results and splits to the bucketed tables, and return the laps of the affected races."""
    inputs = Inputs(spark, folder)
    bucketed_tables = Warehouse(spark, out_dir).race_buckets
    incoming_dfs = [inputs.read_if_present(table) for table in RACE_TABLES]
    bucketed_tables.append(*incoming_dfs, delivery)
    affected_races = merging.RaceSet(*incoming_dfs)
    return bucketed_tables.joined(
        lambda *dfs: laps.laptimes(*map(affected_races.within, dfs))
    ).select(*schemas.LAPTIMES.names)


def expired_folders(spark: SparkSession, folder: str) -> DataFrame:
    """List the folders under an output folder that neither a table's current version nor its single backup references.

    Returns paths and sizes for an external cleanup process; this job does not delete anything.
    """
    paths = Warehouse(spark, folder).expired()
    sizes = [get_size_bytes(spark, path) for path in paths]
    return spark.createDataFrame(
        pa.table(
            {"path": pa.array(paths, pa.string()), "bytes": pa.array(sizes, pa.int64())}
        )
    )
