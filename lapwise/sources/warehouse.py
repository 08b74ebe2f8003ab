"""Layout of the tables that jobs write to an output directory."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lapwise import schemas
from lapwise.sources.buckets import RaceBuckets
from lapwise.sources.files import glob_paths
from lapwise.sources.name_buckets import NameStore
from lapwise.sources.round_index import RoundIndex
from lapwise.sources.seasons import SeasonTables
from lapwise.sources.store import (
    COMPRESSED,
    CSV,
    PARQUET,
    FileFormat,
    KeyedStore,
    Store,
)
from lapwise.sources.workspace import new_folder

DATASETS = ("full", "light")


class Warehouse:
    """Catalog of the tables under ``out_dir``, which defaults to a new directory on shared storage."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.path = (
            str(out_dir).rstrip("/") if out_dir else new_folder(spark, "warehouse")
        )

    def table(
        self, name: str, schema: StructType, file_format: FileFormat = PARQUET
    ) -> Store:
        """Return a table that supports replace and append."""
        return Store(self.spark, f"{self.path}/{name}", schema, file_format)

    def keyed_table(self, name: str, schema: StructType, *key: str) -> KeyedStore:
        """Return a table that supports upserts by ``key``."""
        return KeyedStore(self.spark, f"{self.path}/{name}", schema, key=key)

    def live_log(
        self, name: str, schema: StructType, cluster_by: Sequence[str]
    ) -> Store:
        """Return a table for micro-batch appends, clustered for lookups on ``cluster_by``."""
        return Store(
            self.spark, f"{self.path}/live/{name}", schema, cluster_by=cluster_by
        )

    def live_table(
        self, name: str, schema: StructType, *key: str, cluster_by: Sequence[str] = ()
    ) -> KeyedStore:
        """Return a table for micro-batch upserts by ``key``, clustered by some key columns (default: the first)."""
        return KeyedStore(
            self.spark,
            f"{self.path}/live/{name}",
            schema,
            cluster_by=cluster_by or key[:1],
            key=key,
        )

    def live_totals(
        self, name: str, schema: StructType, merge: Callable[[DataFrame], DataFrame]
    ) -> Store:
        """Return a table of partial aggregates that batches append to without reading. ``merge`` combines them."""
        return Store(self.spark, f"{self.path}/live/{name}", schema, merge=merge)

    def athlete_totals(
        self, name: str, schema: StructType, merge: Callable[[DataFrame], DataFrame]
    ) -> NameStore:
        """Return a table like ``live_totals`` that also supports lookups by athlete name."""
        sort_cols = [column for column in schema.names if column != "name"]
        return NameStore(
            self.spark,
            f"{self.path}/live/{name}",
            schema,
            merge=merge,
            sort_by=sort_cols,
        )

    def expired(self) -> list[str]:
        """List the directories, across all tables, that neither the current nor the previous table version needs."""
        patterns = (f"{self.path}/{'*/' * depth}[0-9]*-*/_SUCCESS" for depth in (1, 2))
        table_paths = {
            marker.rsplit("/", 2)[0]
            for pattern in patterns
            for marker in glob_paths(self.spark, pattern)
        }
        # Keep old versions of the season tables' manifest: they are tiny and record which deliveries have been applied.
        stores = [
            Store(self.spark, path, StructType())
            for path in table_paths
            if not path.endswith("/seasons/versions")
        ]
        expired_dirs = [
            directory
            for table in (*stores, self.seasons, self.race_buckets)
            for directory in table.expired()
        ]
        for (model_dir,) in self.saved_forests.rows_of(
            self.saved_forests.commits()[:-2]
        ).collect():
            expired_dirs += glob_paths(self.spark, f"{self.path}/{model_dir}")
        return sorted(expired_dirs)

    @property
    def saved_forests(self) -> Store:
        """Pointer to the ``folder`` with the current place forest models, committed only after all are saved."""
        return self.table("models/place_forests", schemas.schema_of("folder"))

    @property
    def seasons(self) -> SeasonTables:
        """The ingested results and splits and the two datasets derived from them, partitioned by season."""
        table_schemas = {"results": schemas.RESULTS, "splits": schemas.SPLITS}
        table_schemas |= {"combined": schemas.COMBINED, "laptimes": schemas.LAPTIMES}
        return SeasonTables(self.spark, f"{self.path}/seasons", table_schemas)

    @property
    def race_buckets(self) -> RaceBuckets:
        """Results and splits, bucketed for joining by race."""
        return RaceBuckets(self.spark, self.path)

    @property
    def round_index(self) -> RoundIndex:
        """Index of the rounds and pages in the results store."""
        return RoundIndex(self.results, f"{self.path}/round_index")

    @property
    def results(self) -> Store:
        """The results store, which rows parsed from pages and exports are appended to."""
        return self.table("results", schemas.RESULTS_STORE)

    @property
    def splits(self) -> Store:
        """The splits store, which rows parsed from pages are appended to."""
        return self.table("splits", schemas.SPLITS_STORE)

    @property
    def laptimes(self) -> KeyedStore:
        """The lap dataset, which supports full rebuilds and per-lap upserts."""
        return self.keyed_table("laptimes", schemas.LAPTIMES, "result_id", "lap")

    @property
    def archive(self) -> KeyedStore:
        """Raw HTML, keyed by page kind and file name and partitioned by kind."""
        path = f"{self.path}/archive"
        return KeyedStore(
            self.spark,
            path,
            schemas.ARCHIVE,
            COMPRESSED,
            ["kind"],
            key=["kind", "file_name"],
        )

    def quarantine(self, name: str) -> Store:
        """Return the quarantine table for the lines that a job rejected."""
        return self.table(f"quarantine/{name}", schemas.QUARANTINE)

    def combined_csv(self, dataset: str) -> Store:
        """Return the published combined CSV table of the full or light dataset."""
        return Store(
            self.spark, self._published(dataset, "combined"), schemas.COMBINED, CSV
        )

    def laptimes_csv(self, dataset: str) -> Store:
        """Return the published laptimes CSV table of a dataset."""
        return Store(
            self.spark, self._published(dataset, "laptimes"), schemas.LAPTIMES, CSV
        )

    def laptimes_snapshot(self, dataset: str) -> NameStore:
        """Return the compressed snapshot of a dataset's published laptimes, which supports lookups by athlete name."""
        return NameStore(
            self.spark, self._published(dataset, "laptimes_snapshot"), schemas.LAPTIMES
        )

    def races_snapshot(self, dataset: str) -> NameStore:
        """Return the equivalent snapshot of the combined table. Profiles only need its columns up to the first lap."""
        return NameStore(
            self.spark, self._published(dataset, "races_snapshot"), schemas.RACES
        )

    def _published(self, dataset: str, name: str) -> str:
        if dataset not in DATASETS:
            raise ValueError(f"Unknown data set {dataset!r}; choose from {DATASETS}.")
        return f"{self.path}/{dataset}/{name}"
