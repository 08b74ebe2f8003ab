"""Store results and splits as Spark bucketed tables, so that the join used by every lap analysis needs no shuffle.

Both tables are bucketed and sorted by the race key with the same bucket count, so a task that reads one bucket of each
sees complete races. Skewed ("crowded") races would make one bucket, and its task, far larger than the others. They are
stored separately in unbucketed tables and use the regular salted join.

Each later delivery is appended as a new segment with the same bucketing, and a single scan reads a bucket's file from
every segment. Existing data is therefore not rewritten, and the join remains shuffle-free.

A bucketed table requires a catalog entry. Each one is registered as an external table and dropped as soon as Spark has
resolved it, so the folder is the only persistent state and any session can read it.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession

from lapwise.domain import RACE_KEY
from lapwise.operators import laps
from lapwise.operators.relational import (
    broadcast_if_small,
    get_shuffle_partitions,
    union_all,
)
from lapwise.schemas import INPUT_TABLES, schema_of
from lapwise.sources.clustering import BY_ROUND, build_pushdown_filter
from lapwise.sources.files import glob_paths, qualify_path
from lapwise.sources.store import Commit, Store
from lapwise.sources.workspace import run_concurrently, materialize

RACE_TABLES = ("race_results", "race_splits")

# A transformation of results and splits in which each output row depends on a single race, e.g. ``laps.laptimes``.
RaceOperator = Callable[[DataFrame, DataFrame], DataFrame]

_LAYOUT = schema_of("folder").add("buckets", "integer").add("has_crowded", "boolean")


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"lapwise_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _join_on_race_hash(
    df: DataFrame, races_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return (
        df.selectExpr("*", laps.RACE_HASH)
        .join(races_df, "race_hash", how)
        .drop("race_hash")
    )


def _find_skewed_races(*dfs: DataFrame) -> DataFrame:
    return broadcast_if_small(
        materialize(laps.crowded_races(*dfs), "crowded-races"), 16
    )


class RaceBuckets:
    """The bucketed results and splits tables stored under a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = f"{folder}/race_buckets"
        self._layouts = Store(spark, f"{self.path}/layout", _LAYOUT)

    def exists(self) -> bool:
        """Return whether both tables have been written."""
        return self._layouts.exists()

    def replace(
        self,
        results_df: DataFrame,
        splits_df: DataFrame,
        buckets: int | None = None,
        delivery: str = "",
    ) -> None:
        """Write a new version of both tables, one file per bucket. ``buckets`` defaults to the shuffle partition count."""
        segment_df = self._write(
            results_df,
            splits_df,
            buckets or get_shuffle_partitions(self.spark),
            _find_skewed_races(results_df, splits_df),
        )
        self._layouts.replace(segment_df, delivery)

    def append(
        self, results_df: DataFrame, splits_df: DataFrame, delivery: str
    ) -> None:
        """Idempotently append a named delivery to both tables, reading only the race keys of existing rows.

        A race must be stored entirely inside or entirely outside the buckets, so a delivery that makes a bucketed race
        skewed triggers a full rewrite of both tables. An interrupted append leaves the tables unchanged.
        """
        if not delivery:
            raise ValueError("A delivery needs a name.")
        if self._layouts.has(delivery):
            return
        segments = self._segments()
        incoming_dfs = (results_df, splits_df)
        existing_parts = [self._parts(segments, table) for table in RACE_TABLES]
        combined_dfs = [
            union_all([*parts, df]) for parts, df in zip(existing_parts, incoming_dfs)
        ]
        round_filter = build_pushdown_filter(
            BY_ROUND, union_all(df.select(*BY_ROUND) for df in incoming_dfs)
        )
        skewed_races_df = _find_skewed_races(
            *(df.filter(round_filter) for df in combined_dfs)
        )
        if _join_on_race_hash(
            union_all(parts[0] for parts in existing_parts).filter(round_filter),
            skewed_races_df,
        ).isEmpty():
            self._layouts.append(
                self._write(
                    results_df, splits_df, segments[0].buckets, skewed_races_df
                ),
                delivery,
            )
        else:
            self.replace(*combined_dfs, segments[0].buckets, delivery)

    def joined(self, operator: RaceOperator) -> DataFrame:
        """Apply a per-race operator such as ``laps.laptimes``. Only skewed races are shuffled."""
        segments = self._segments()
        return union_all(
            map(operator, *(self._parts(segments, table) for table in RACE_TABLES))
        )

    def read(self, table: str) -> DataFrame:
        """Read a full table. Joins on it benefit from bucketing only if no race is skewed; otherwise see ``joined``."""
        bucketed_df, *skewed_dfs = self._parts(self._segments(), table)
        return (
            union_all([bucketed_df, *skewed_dfs]).withMetadata("race", {})
            if skewed_dfs
            else bucketed_df
        )

    def expired(self) -> list[str]:
        """Return the segment folders that neither the current nor the previous version references."""
        expired_segments = self._layouts.rows_of(
            [Commit.at(path) for path in self._layouts.expired()]
        ).collect()
        return [
            path
            for segment in expired_segments
            for path in glob_paths(self.spark, f"{self.path}/{segment.folder}")
        ]

    def _write(
        self,
        results_df: DataFrame,
        splits_df: DataFrame,
        buckets: int,
        skewed_races_df: DataFrame,
    ) -> DataFrame:
        """Write a segment, storing skewed races separately, and return its row for the layout table."""
        folder = f"tables-{uuid4().hex}"
        has_skewed_races = not skewed_races_df.isEmpty()

        def write_table(table: str, df: DataFrame) -> None:
            df = df.to(INPUT_TABLES[table])
            if has_skewed_races:
                _join_on_race_hash(df, skewed_races_df).write.parquet(
                    f"{self.path}/{folder}/crowded_{table}"
                )
            non_skewed_df = _join_on_race_hash(
                df, skewed_races_df, "left_anti"
            ).repartition(buckets, *RACE_KEY)
            writer = non_skewed_df.write.bucketBy(buckets, *RACE_KEY).sortBy(*RACE_KEY)
            with _temp_catalog_table(self.spark) as temp_table:
                writer.saveAsTable(
                    temp_table, "parquet", path=self._location(folder, table)
                )

        run_concurrently(
            self.spark,
            [
                partial(write_table, *args)
                for args in zip(RACE_TABLES, (results_df, splits_df))
            ],
        )
        return self.spark.sql(
            f"SELECT '{folder}' AS folder, {buckets} AS buckets, {has_skewed_races} AS has_crowded"
        )

    def _segments(self) -> list[Row]:
        if segments := self._layouts.read().collect():
            return segments
        raise FileNotFoundError(f"No bucketed tables have been written to {self.path}.")

    def _location(self, folder: str, table: str) -> str:
        """Return a fully qualified path, since the catalog resolves relative paths against its warehouse directory."""
        return qualify_path(self.spark, f"{self.path}/{folder}/{table}")

    def _parts(self, segments: list[Row], table: str) -> list[DataFrame]:
        """Return a DataFrame of the table's bucketed rows, followed by one of its skewed races if there are any."""
        bucket_columns = ", ".join(RACE_KEY)
        schema = INPUT_TABLES[table]
        folders = ",".join(segment.folder for segment in segments)
        location = (
            self._location(f"{{{folders}}}", table)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with _temp_catalog_table(self.spark) as temp_table:
            self.spark.sql(
                f"CREATE TABLE {temp_table} ({schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {segments[0].buckets} BUCKETS LOCATION '{location}'"
            )
            parts = [laps.mark_as_bucketed(self.spark.table(temp_table))]
        if skewed_paths := [
            self._location(segment.folder, f"crowded_{table}")
            for segment in segments
            if segment.has_crowded
        ]:
            parts.append(self.spark.read.schema(schema).parquet(*skewed_paths))
        return parts
