"""Versioned tables with atomic replace, append and upsert on plain file storage.

A table is a directory of numbered commits, each written by one ordinary Spark job::

    laptimes/00000001-replace/   laptimes/00000002-append-batch7/   ...

A commit becomes visible once Spark has written its ``_SUCCESS`` marker, so an interrupted job leaves
the table unchanged. Nothing is overwritten or deleted, so earlier versions stay readable. A table
supports only one writer at a time.

Tables with many small writes use tiered compaction: every few writes are merged into a level 1 commit, every few
of those into a level 2 commit, and so on. A write therefore never rewrites the whole history. Each row is rewritten
once per level, and a reader opens a few commits per level.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from lapwise.operators.relational import (
    build_hash_filter,
    key_hash,
    lookup_join,
    empty_dataframe,
    apply_hash_filter,
    union_all,
)
from lapwise.sources.clustering import (
    build_pushdown_filter,
    clustered,
    data_skipping_options,
)
from lapwise.sources.files import glob_paths

WRITES_PER_COMPACTION = 8


class FileFormat(NamedTuple):
    """A Spark data source with its write and read options."""

    source: str
    write_options: Mapping[str, str | bool]
    read_options: Mapping[str, str | bool]


_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

PARQUET = FileFormat("parquet", {}, {})
COMPRESSED = FileFormat("parquet", {"compression": "zstd"}, {})
# Null is written as an empty field and the empty string as "". Spark only distinguishes them on read
# if nullValue is set to something else, here a code point that Unicode reserves as a non-character.
CSV = FileFormat(
    "csv", _CSV_DIALECT, {**_CSV_DIALECT, "multiLine": True, "nullValue": chr(0xFFFF)}
)


class Commit(NamedTuple):
    """A single commit directory of a table."""

    number: int
    action: str
    tag: str
    path: str

    @classmethod
    def at(cls, path: str) -> "Commit":
        number, action, *tag = path.rsplit("/", 1)[1].split("-", 2)
        return cls(int(number), action, "".join(tag), path)

    @property
    def level(self) -> int:
        """The compaction level, 0 for a regular write. A compaction supersedes all earlier lower-level commits."""
        return int(self.action.partition("compact")[2] or 0)


@dataclass
class Store:
    """A versioned table. Columns are matched to ``schema`` by name, and missing columns are filled with null.

    A write with a ``tag`` is idempotent, so it is safe to retry after a failure. Filters on the ``cluster_by``
    columns benefit from data skipping. ``merge`` combines the rows of several appends, for example into sums per
    key. Setting either ``cluster_by`` or ``merge`` enables automatic compaction.
    """

    spark: SparkSession
    path: str
    schema: StructType
    file_format: FileFormat = PARQUET
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        markers = glob_paths(self.spark, f"{self.path}/[0-9]*-*/_SUCCESS")
        return [Commit.at(marker.removesuffix("/_SUCCESS")) for marker in markers]

    def exists(self) -> bool:
        """Return whether the table has any completed commit."""
        return bool(self.commits())

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return any(commit.tag == tag for commit in self.commits())

    def live(self) -> list[Commit]:
        """Return the active commits, which make up the current version."""
        return _active_commits(self.commits())

    def rows_of(self, commits: list[Commit]) -> DataFrame:
        """Read the given commits and return their merged rows."""
        return self._standing(commits, self._load(commits))

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame with the same schema if the table doesn't exist."""
        return self.rows_of(self.live())

    def previous(self) -> DataFrame:
        """Read the version before the last write. Compactions change no rows and don't count as writes."""
        return self.rows_of(_active_commits(_commits_before_last_write(self.commits())))

    def as_of(self, tag: str) -> DataFrame:
        """Read the version as of a tagged write. Only valid if no expired commit has been deleted since."""
        return self.rows_of(self.live_after(tag))

    def live_after(self, tag: str) -> list[Commit]:
        """Return the commits that were active right after a tagged write."""
        commits = self.commits()
        return _active_commits(
            commits[: [commit.tag for commit in commits].index(tag) + 1]
        )

    def expired(self) -> list[str]:
        """List the commit directories that neither the current nor the previous version needs, for cleanup."""
        prior_commits = _commits_before_last_write(self.commits())
        return sorted(
            commit.path
            for commit in set(prior_commits) - set(_active_commits(prior_commits))
        )

    def replace(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Commit ``df`` as the new version of the table, and return the rows as stored."""
        return self.rows_of([self._commit(df, "replace", tag)])

    def append(self, df: DataFrame, tag: str = "", merged: bool = False) -> DataFrame:
        """Append ``df``, creating the table if needed, and return the appended rows as stored.

        Set ``merged`` to skip the ``merge`` function for rows that are already merged.
        """
        return self.rows_of(
            [
                self._commit(
                    self.merge(df) if self.merge and not merged else df, "append", tag
                )
            ]
        )

    def compact(self, max_level: int | None = None) -> None:
        """Compact the active commits up to ``max_level`` (default: all) into one commit to speed up reads."""
        if to_compact := [
            commit
            for commit in self.live()
            if max_level is None or commit.level <= max_level
        ]:
            self._commit(
                self._standing(to_compact, self._load(to_compact)),
                f"compact{to_compact[0].level + 1}",
            )

    def _commit(self, df: DataFrame, action: str, tag: str = "") -> Commit:
        if not re.fullmatch(r"[\w.-]*", tag, re.ASCII):
            raise ValueError(
                f"{tag!r} can't name a write; use letters, digits, dots and dashes."
            )
        commits = self.commits()
        if tag and (
            tagged_commits := [commit for commit in commits if commit.tag == tag]
        ):
            return tagged_commits[0]
        levels = [commit.level for commit in _active_commits(commits)]
        full_levels = [
            level for level in levels if levels.count(level) >= WRITES_PER_COMPACTION
        ]
        if (
            full_levels
            and (self.cluster_by or self.merge)
            and action in ("append", "upsert")
        ):
            self.compact(max(full_levels))
        # Incomplete commits keep their numbers, so a retry never has to delete a partial directory.
        existing_dirs = glob_paths(self.spark, f"{self.path}/[0-9]*-*")
        commit_number = Commit.at(existing_dirs[-1]).number + 1 if existing_dirs else 1
        commit_dir = f"{self.path}/{commit_number:08d}-{action}" + (
            f"-{tag}" if tag else ""
        )
        df = self._on_disk(df, commit_number)
        options = dict(self.file_format.write_options)
        if self.cluster_by:
            df = clustered(df, self.cluster_by)
            options = options | data_skipping_options(*self.cluster_by)
        (
            df.write.format(self.file_format.source)
            .options(**options)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .save(commit_dir, partitionBy=list(self.partition_by) or None)
        )
        return Commit.at(commit_dir)

    @property
    def _disk_schema(self) -> StructType:
        return self.schema

    def _on_disk(self, df: DataFrame, commit_number: int) -> DataFrame:
        return df.to(self.schema)

    def _standing(self, commits: list[Commit], df: DataFrame) -> DataFrame:
        """Reconcile the rows loaded from ``commits``, merging or dropping those that later commits supersede."""
        return self.merge(df).to(self.schema) if self.merge and len(commits) > 1 else df

    def _load(self, commits: list[Commit]) -> DataFrame:
        paths = [commit.path for commit in commits]
        if not paths:
            return empty_dataframe(self.spark, self._disk_schema)
        reader = self.spark.read.format(self.file_format.source).schema(
            self._disk_schema
        )
        reader = reader.options(**self.file_format.read_options)
        if self.partition_by:
            return union_all(reader.load(path) for path in paths).to(self._disk_schema)
        return reader.load(paths)


@dataclass
class KeyedStore(Store):
    """A merge-on-read table in which an upsert replaces all rows of the keys it contains. Key matching is null-safe.

    An upsert writes only the changed keys. Readers keep each key's rows from its latest commit.
    ``cluster_by`` must be a subset of the key columns.
    """

    key: Sequence[str] = field(kw_only=True)

    def upsert(
        self, df: DataFrame, cleared: DataFrame | None = None, tag: str = ""
    ) -> None:
        """Replace the rows of every key in ``df``, and delete the keys that appear only in ``cleared``."""
        if cleared is not None:
            df = union_all([df, cleared.selectExpr(*self.key, "true AS _cleared")])
        self._commit(df, "upsert", tag)

    def read_keys(self, keys_df: DataFrame, mostly_new: bool = False) -> DataFrame:
        """Read the current rows for the given keys.

        Set ``mostly_new`` if there are many keys but few are already stored. An extra pass over the stored keys then
        builds a hash filter that prunes both sides before the join.
        """
        active_commits = self.live()
        lookup_keys_df = keys_df.select(*self.key).distinct()
        df = self._load(active_commits).filter(
            build_pushdown_filter(self.cluster_by, keys_df)
            if self.cluster_by and active_commits
            else F.lit(True)
        )
        if mostly_new and active_commits:
            stored_hashes_df, lookup_hashes_df = (
                side.select(key_hash(self.key)).distinct() for side in (df, keys_df)
            )
            hash_filter = build_hash_filter(
                stored_hashes_df.intersect(lookup_hashes_df)
            )
            df, lookup_keys_df = (
                apply_hash_filter(df, hash_filter, self.key),
                apply_hash_filter(
                    keys_df.select(*self.key), hash_filter, self.key
                ).distinct(),
            )
        return self._visible(
            active_commits,
            lookup_join(df, lookup_keys_df, self.key, "left_semi", nulls_match=True),
        )

    def rows_of(self, commits: list[Commit]) -> DataFrame:
        return self._visible(commits, self._load(commits))

    @property
    def _disk_schema(self) -> StructType:
        metadata_fields = [
            StructField("_commit", IntegerType()),
            StructField("_cleared", BooleanType()),
        ]
        return StructType([*self.schema, *metadata_fields])

    def _on_disk(self, df: DataFrame, commit_number: int) -> DataFrame:
        return df.withColumn("_commit", F.lit(commit_number)).to(self._disk_schema)

    def _standing(self, commits: list[Commit], df: DataFrame) -> DataFrame:
        if len(commits) < 2:
            return df
        latest_df = (
            df.filter(f"_commit >= {commits[1].number}")
            .groupBy(*self.key)
            .agg(F.expr("max(_commit) AS _latest"))
        )
        return lookup_join(df, latest_df, self.key, "left", nulls_match=True).filter(
            "_latest IS NULL OR _commit = _latest"
        )

    def _visible(self, commits: list[Commit], df: DataFrame) -> DataFrame:
        return self._standing(commits, df).filter("_cleared IS NULL").to(self.schema)


def _commits_before_last_write(commits: list[Commit]) -> list[Commit]:
    return commits[
        : max(
            (index for index, commit in enumerate(commits) if commit.level == 0),
            default=0,
        )
    ]


def _active_commits(commits: list[Commit]) -> list[Commit]:
    """Return the commits from the last replace onward, excluding those superseded by a compaction."""
    active: list[Commit] = []
    for commit in commits:
        active = [
            prior
            for prior in active
            if prior.level >= commit.level and commit.action != "replace"
        ] + [commit]
    return active
