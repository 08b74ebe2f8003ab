"""Versioned tables partitioned by season, so that updating one season doesn't rewrite the others.

Each write is an ordinary partitioned Parquet write into a new folder::

    combined/written_by=2/attempt=5f0c.../season_key=2018-2019_a41b.../name_bucket=1/part-....parquet

A version is a manifest listing the season partitions of all the tables. Publishing the manifest is the last step of a
refresh, so readers see either the complete new version or the previous one. Versions share unchanged partitions.
"""

from collections.abc import Collection, Mapping
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapwise.operators.relational import empty_dataframe
from lapwise.schemas import schema_of
from lapwise.sources.files import glob_paths
from lapwise.sources.name_buckets import (
    NAME_CLUSTERED_FORMAT,
    NAME_BUCKET,
    Names,
    find_bucket_folders,
    filter_by_name,
    with_bucket_column,
)
from lapwise.sources.store import Store
from lapwise.sources.workspace import OwnedFolders

RETAINED_VERSIONS = 2

_SEASON_KEY_COLUMN = "season_key"
_WRITTEN_IN_THIS_RUN = OwnedFolders()


class Part(NamedTuple):
    """A season partition created by a single write to a table, identified by its path segments."""

    table: str
    written_by: str
    attempt: str
    partition: str

    @classmethod
    def at(cls, path: str) -> "Part":
        return cls(*path.split("/")[-len(cls._fields) :])

    @property
    def folder(self) -> str:
        return "/".join(self)

    @property
    def season_key(self) -> str:
        return self.partition.removeprefix(f"{_SEASON_KEY_COLUMN}=")


def season_key(season: Column) -> Column:
    """Return a season's partition value: readable, path-safe on any storage, and unique per distinct string."""
    readable_prefix = F.regexp_replace(F.left(season, F.lit(20)), "[^0-9A-Za-z-]", "")
    return F.concat_ws(
        "", readable_prefix, F.lit("_"), F.left(F.sha2(season, 256), F.lit(32))
    )


def _with_season_key(df: DataFrame) -> DataFrame:
    return (
        df
        if _SEASON_KEY_COLUMN in df.columns
        else df.withColumn(_SEASON_KEY_COLUMN, season_key(F.col("season")))
    )


def sort_for_partitioned_write(df: DataFrame) -> DataFrame:
    """Add the season key and sort each partition in write order. The input must have a ``name_bucket`` column.

    Derived rows, such as laps exploded from results, inherit the key and the order instead of recomputing them.
    """
    return _with_season_key(df).sortWithinPartitions(
        _SEASON_KEY_COLUMN, NAME_BUCKET, "name"
    )


class SeasonTables:
    """A set of tables sharing a version number that increments with each delivery. Supports one writer at a time."""

    def __init__(
        self, spark: SparkSession, path: str, schemas: Mapping[str, StructType]
    ):
        self.spark = spark
        self.path = path
        self.schemas = schemas
        self._lists = Store(spark, f"{path}/versions", schema_of("folder"))

    def versions(self) -> list[int]:
        """Return the readable versions: the previous and the current one, if they exist."""
        return list(range(1, len(self._lists.commits()) + 1)[-RETAINED_VERSIONS:])

    def deliveries(self) -> list[str]:
        """Return the names of the published deliveries, oldest first."""
        return [commit.tag for commit in self._lists.commits()]

    def parts(self, version: int | None = None) -> list[Part]:
        """Return the partitions of a version, by default the current one."""
        retained_versions = self.versions()
        if version is not None and version not in retained_versions:
            raise LookupError(
                f"Version {version} is not kept in {self.path}; these are: {retained_versions}."
            )
        manifest_df = self._lists.rows_of(self._lists.commits()[:version][-1:])
        return [Part.at(folder) for (folder,) in manifest_df.collect()]

    def read(
        self,
        table: str,
        version: int | None = None,
        seasons: Collection[str] | None = None,
        name: Names | None = None,
    ) -> DataFrame:
        """Read a table, with a ``written_by`` column holding the version that wrote each row.

        Partitions are pruned by ``seasons`` and, if the table was written with name buckets, by ``name``.
        """
        df = filter_by_name(self._scan(table, self.parts(version), name), name)
        if seasons is not None:
            df = df.filter(
                F.col(_SEASON_KEY_COLUMN).isin(
                    [season_key(F.lit(season)) for season in seasons]
                )
            )
        return df.select(*self.schemas[table].names, "written_by")

    def load(
        self, table: str, parts: Collection[Part], *extra_columns: str
    ) -> DataFrame:
        """Read the given partitions of a table, published or not. ``extra_columns`` may include ``written_by``."""
        return self._scan(table, parts).select(
            *self.schemas[table].names, *extra_columns
        )

    def parts_by_versions(self) -> dict[tuple[int, ...], list[Part]]:
        """Group the distinct partitions of the retained versions by the versions that reference them."""
        manifests = {version: set(self.parts(version)) for version in self.versions()}
        grouped_parts: dict[tuple[int, ...], list[Part]] = {tuple(manifests): []}
        for part in sorted(set().union(*manifests.values())):
            grouped_parts.setdefault(
                tuple(
                    version
                    for version, manifest in manifests.items()
                    if part in manifest
                ),
                [],
            ).append(part)
        return grouped_parts

    def write(self, table: str, df: DataFrame) -> list[Part]:
        """Write rows for the next version, partitioned by season and, if present, by ``name_bucket``.

        The rows are not visible to readers until they are published.
        """
        output_path = f"{self.path}/{table}/written_by={max(self.versions(), default=0) + 1}/attempt={uuid4().hex}"
        schema = self.schemas[table]
        if NAME_BUCKET in df.columns:
            keyed_df = _with_season_key(df).to(
                with_bucket_column(schema).add(_SEASON_KEY_COLUMN, "string")
            )
            partition_columns = [_SEASON_KEY_COLUMN, NAME_BUCKET]
            writer = sort_for_partitioned_write(keyed_df).write.options(
                **NAME_CLUSTERED_FORMAT.write_options
            )
        else:
            writer = _with_season_key(df.to(schema)).write
            partition_columns = [_SEASON_KEY_COLUMN]
        writer.partitionBy(*partition_columns).parquet(output_path)
        written_paths = glob_paths(self.spark, f"{output_path}/{_SEASON_KEY_COLUMN}=*")
        _WRITTEN_IN_THIS_RUN.add(written_paths)
        return list(map(Part.at, written_paths))

    def publish(self, delivery: str, parts: Collection[Part]) -> None:
        """Publish the given partitions as the next version and expire those that no retained version references.

        Expired partitions written by this application are deleted. Those from earlier runs stay listed in ``expired``.
        """
        folders = F.lit([part.folder for part in parts]).cast("array<string>")
        self._lists.replace(
            self.spark.range(1, numPartitions=1).select(
                F.explode(folders).alias("folder")
            ),
            delivery,
        )
        _WRITTEN_IN_THIS_RUN.remove(self.spark, self.expired())

    def expired(self) -> list[str]:
        """Return the partition paths no retained version references, except those of a refresh that may still be running."""
        retained_versions = self.versions()
        referenced_parts = {
            part for version in retained_versions for part in self.parts(version)
        }
        pending_version = f"written_by={max(retained_versions, default=0) + 1}"
        stored_paths = glob_paths(
            self.spark, f"{self.path}/*/written_by=*/attempt=*/{_SEASON_KEY_COLUMN}=*"
        )
        return [
            path
            for path in stored_paths
            if Part.at(path) not in referenced_parts
            and Part.at(path).written_by != pending_version
        ]

    def _scan(
        self, table: str, parts: Collection[Part], name: Names | None = None
    ) -> DataFrame:
        schema = StructType(list(self.schemas[table])).add("written_by", "integer")
        schema = schema.add("attempt", "string").add(_SEASON_KEY_COLUMN, "string")
        folders = [
            f"{self.path}/{part.folder}" for part in parts if part.table == table
        ]
        if name is not None:
            folders = [
                bucket_folder
                for folder in folders
                for bucket_folder in find_bucket_folders(self.spark, folder, name)
            ]
        if not folders:
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", f"{self.path}/{table}")
            .parquet(*folders)
        )
