"""Tables bucketed by athlete name, so that looking up one athlete doesn't list or open every file.

Rows are partitioned into folders by a hash of the name::

    laptimes_snapshot/00000001-replace/name_bucket=5/part-....parquet

The bucket count grows with the table, which keeps the bucket size bounded. The count is a power of two, and a bucket's
id is ``count + hash % count``. Each name therefore has one candidate bucket per power of two, and readers don't need
to know which count the writer used. Within a bucket, Parquet indexes provide data skipping; see ``clustering``.
"""

import zlib
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapwise.operators.relational import (
    shuffle_with_packed_strings,
    get_shuffle_partitions,
)
from lapwise.sources.clustering import data_skipping_options
from lapwise.sources.files import glob_paths
from lapwise.sources.store import COMPRESSED, FileFormat, Store

NAME_BUCKET = "name_bucket"
NAME_CLUSTERED_FORMAT = COMPRESSED._replace(
    write_options={**COMPRESSED.write_options, **data_skipping_options("name")}
)

# Upper bound on the average rows per bucket: about 1 GB once results are exploded into laps.
BUCKET_ROWS = 10_000_000

_TASKS_PER_BUCKET = 16
# Results per task. Their laps take about 350 MB while being sorted for the partitioned write.
_LENGTHENED_PER_TASK = 100_000
_VALID_BUCKET_COUNTS = [1 << bits for bits in range(32)]
# Above this many names, a glob pattern is slower than listing all folders and filtering them.
_MAX_NAMES_IN_PATTERN = 16

# One athlete name or a small collection of them, such as the starters of a heat.
Names = str | Collection[str]


def _get_bucket_count(row_count: int) -> int:
    return 1 << (row_count // BUCKET_ROWS).bit_length()


def _bucket_id(bucket_count: Column) -> Column:
    return bucket_count + F.crc32(F.coalesce("name", F.lit(""))) % bucket_count


def name_bucket(row_count: int) -> Column:
    """Return the ``name_bucket`` expression for a table of about ``row_count`` rows."""
    return _bucket_id(F.lit(_get_bucket_count(row_count)))


def with_name_buckets(df: DataFrame, partition_column: str | None = None) -> DataFrame:
    """Add a ``name_bucket`` column, counting the rows to choose the number of buckets.

    If ``partition_column`` is given, the number of buckets is chosen separately for each of its values.
    """
    bucket_count = F.lit(1 if partition_column else _get_bucket_count(df.count()))
    if partition_column:
        for value, row_count in (
            df.groupBy(partition_column)
            .count()
            .filter(f"count >= {BUCKET_ROWS}")
            .collect()
        ):
            bucket_count = F.when(
                F.col(partition_column).eqNullSafe(value), _get_bucket_count(row_count)
            ).otherwise(bucket_count)
    return df.withColumn(NAME_BUCKET, _bucket_id(bucket_count))


def _sub_bucket_id() -> Column:
    return F.pmod(F.xxhash64("name"), F.lit(_TASKS_PER_BUCKET))


def repartition_by_name(df: DataFrame) -> DataFrame:
    """Add ``name_bucket`` and rebalance into evenly sized partitions. Only heavily skewed names span several."""
    bucketed_df = with_name_buckets(df).withColumn("_share", _sub_bucket_id())
    return shuffle_with_packed_strings(
        bucketed_df,
        lambda packed_df: packed_df.hint("rebalance", NAME_BUCKET, "_share"),
        ["name"],
    ).drop("_share")


def repartition_for_laps(results: DataFrame) -> DataFrame:
    """Repartition like ``repartition_by_name``, for stored results that are about to be exploded into laps.

    Adaptive query execution would size the partitions by the results, causing the laps to spill. The output is
    sorted within partitions, so the laps are already in order when they are sorted later.
    """
    row_count = results.count()
    num_partitions = max(
        row_count // _LENGTHENED_PER_TASK + 1,
        min(get_shuffle_partitions(results.sparkSession), _TASKS_PER_BUCKET),
    )

    def repartition_and_sort(df: DataFrame) -> DataFrame:
        partitioned_df = df.repartitionByRange(
            num_partitions, _sub_bucket_id(), NAME_BUCKET, "name", "result_id"
        )
        return partitioned_df.sortWithinPartitions(NAME_BUCKET, "name", "result_id")

    return shuffle_with_packed_strings(
        results.withColumn(NAME_BUCKET, name_bucket(row_count)),
        repartition_and_sort,
        ["name"],
    )


def with_bucket_column(schema: StructType) -> StructType:
    """Return the write schema: a copy of ``schema`` with the ``name_bucket`` column appended."""
    return StructType(list(schema)).add(NAME_BUCKET, "long")


def _to_name_list(name: Names) -> list[str]:
    return [name] if isinstance(name, str) else list(name)


def find_bucket_folders(spark: SparkSession, folder: str, name: Names) -> list[str]:
    """Return the distinct existing bucket folders that can contain the given names, at most one per name."""
    hashes = [zlib.crc32(athlete_name.encode()) for athlete_name in _to_name_list(name)]
    bucket_ids = {
        str(count + name_hash % count)
        for name_hash in hashes
        for count in _VALID_BUCKET_COUNTS
    }
    pattern = (
        f"{{{','.join(bucket_ids)}}}"
        if 0 < len(hashes) <= _MAX_NAMES_IN_PATTERN
        else "*"
    )
    paths = glob_paths(spark, f"{folder}/{NAME_BUCKET}={pattern}")
    return [path for path in paths if path.rpartition("=")[2] in bucket_ids]


def filter_by_name(df: DataFrame, name: Names | None) -> DataFrame:
    """Filter to the given athletes, or return all rows if ``name`` is None."""
    return df if name is None else df.filter(F.col("name").isin(_to_name_list(name)))


@dataclass
class NameStore(Store):
    """A stored table partitioned by name bucket.

    The output of ``repartition_by_name`` is not shuffled again, so results can be repartitioned before they are
    exploded into ten times as many laps. The ``sort_by`` columns order the rows within each name.
    """

    file_format: FileFormat = NAME_CLUSTERED_FORMAT
    partition_by: Sequence[str] = (NAME_BUCKET,)
    sort_by: Sequence[str] = ()

    def read(self, name: Names | None = None) -> DataFrame:
        """Read the current rows, optionally only those of the given athletes."""
        commits = self.live()
        if name is not None:
            bucket_paths = (
                (commit, path)
                for commit in commits
                for path in find_bucket_folders(self.spark, commit.path, name)
            )
            commits = [commit._replace(path=path) for commit, path in bucket_paths]
        return filter_by_name(self.rows_of(commits), name)

    def _on_disk(self, df: DataFrame, commit_number: int) -> DataFrame:
        bucketed_df = (
            df if NAME_BUCKET in df.columns else repartition_by_name(df.to(self.schema))
        )
        return bucketed_df.to(with_bucket_column(self.schema)).sortWithinPartitions(
            NAME_BUCKET, "name", *self.sort_by
        )
