"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet`` in one data directory.

The results and splits may instead be stored there as ``RaceBuckets``.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from lapwise.operators.relational import empty_dataframe
from lapwise.schemas import INPUT_TABLES
from lapwise.sources.buckets import RACE_TABLES, RaceBuckets, RaceOperator
from lapwise.sources.files import glob_paths


class Inputs:
    """Readers for the input tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.data_dir}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table with its predefined schema."""
        if self._is_in_buckets(table):
            return RaceBuckets(self.spark, self.data_dir).read(table)
        return self.spark.read.schema(INPUT_TABLES[table]).parquet(self.path(table))

    def read_if_present(self, table: str) -> DataFrame:
        """Read a table, or return an empty DataFrame with its schema if it doesn't exist yet."""
        exists = glob_paths(self.spark, self.path(table)) or self._is_in_buckets(table)
        return (
            self.read(table)
            if exists
            else empty_dataframe(self.spark, INPUT_TABLES[table])
        )

    def by_race(
        self, operator: RaceOperator, results_filter: Column | None = None
    ) -> DataFrame:
        """Join the results, optionally filtered, to their splits using ``operator``.

        If the tables are bucketed, only skewed races are shuffled.
        """

        def apply_operator(results_df: DataFrame, splits_df: DataFrame) -> DataFrame:
            return operator(
                (
                    results_df
                    if results_filter is None
                    else results_df.filter(results_filter)
                ),
                splits_df,
            )

        if all(map(self._is_in_buckets, RACE_TABLES)):
            return RaceBuckets(self.spark, self.data_dir).joined(apply_operator)
        return apply_operator(self.results, self.splits)

    def _is_in_buckets(self, table: str) -> bool:
        is_missing_race_table = table in RACE_TABLES and not glob_paths(
            self.spark, self.path(table)
        )
        return is_missing_race_table and RaceBuckets(self.spark, self.data_dir).exists()

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, oldest file first."""
        reader = self.spark.readStream.schema(INPUT_TABLES[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A plain path must be a directory, whereas a glob pattern can also match a single file.
        return reader.parquet(f"{self.data_dir}/{{{table}.parquet}}")

    def exports(self, kind: str | None = None) -> DataFrame:
        """Read the export files, optionally filtered by ``kind``, and repartition them for parallel parsing."""
        files_df = self.read("export_files")
        return spread(
            files_df.filter(files_df.kind == kind) if kind else files_df, "file_id"
        )

    @property
    def results(self) -> DataFrame:
        """One row per athlete, race and scrape."""
        return self.read("race_results")

    @property
    def splits(self) -> DataFrame:
        """One row per race, lap and scrape."""
        return self.read("race_splits")

    @property
    def pages(self) -> DataFrame:
        """One row per page fetch."""
        return self.read("site_pages")

    @property
    def requests(self) -> DataFrame:
        """The filter selections submitted to the dashboard."""
        return self.read("profile_requests")

    @property
    def aliases(self) -> DataFrame:
        """The known spellings of event titles."""
        return self.read("event_aliases")

    @property
    def featured(self) -> DataFrame:
        """The athletes included in the light dataset."""
        return self.read("featured_athletes")


def read_with_inferred_schema(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Read a 'parquet' or 'csv' table and infer its schema. By default the format is detected from the file names.

    CSV files need a header and one record per line, which keeps large files splittable across tasks.
    """
    if file_format is None:
        is_csv = ".csv" in path.rstrip("/").rsplit("/", 1)[-1].lower() or glob_paths(
            spark, f"{path}/*.csv*"
        )
        file_format = "csv" if is_csv else "parquet"
    if file_format == "csv":
        return spread(spark.read.csv(path, header=True, inferSchema=True, escape='"'))
    return spread(spark.read.parquet(path))


def spread(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition ``df``, optionally by ``partition_cols``, if it has fewer partitions than the default parallelism.

    Pages and splits compress so well that one small file can take minutes to process. Large tables
    already have enough partitions and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *partition_cols)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
