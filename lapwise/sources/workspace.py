"""Working directories and temporary tables on shared storage, so that losing an executor loses no data."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lapwise.sources.files import get_fs_and_path, get_size_bytes

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8
# Up to this size, processing a working table in a single task is faster than setting up a shuffle.
SINGLE_TASK_BYTES = 1 << 17

# Write options for a working table about as large as an input. Small row groups keep a file splittable across tasks.
LARGE_TABLE_OPTIONS = {"compression": "zstd", "parquet.block.row.count.limit": 50_000}
# Narrow rows take a few bytes on disk but about a hundred in a sort. Spark assigns a task at most a few dozen files,
# however small they are, so capping the records per file keeps each task within its memory.
_NARROW_TABLE_OPTIONS = {"maxRecordsPerFile": 150_000}

Result = TypeVar("Result")

# Maps each DataFrame returned by ``materialize`` to its backing directory.
_WORKING_TABLES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_STEP_TABLES: ContextVar[list[DataFrame]] = ContextVar("made_in_step")


class OwnedFolders:
    """Track directories newly created by this application. Only these and working tables are ever deleted."""

    def __init__(self):
        self._paths: set[str] = set()

    def add(self, paths: Iterable[str]) -> None:
        """Register directories right after writing them."""
        self._paths.update(paths)

    def remove(self, spark: SparkSession, paths: Iterable[str]) -> None:
        """Delete the registered directories among ``paths``. Unregistered paths are ignored."""
        for path in self._paths.intersection(paths):
            file_system, hadoop_path = get_fs_and_path(spark, path)
            file_system.delete(hadoop_path, True)
            self._paths.discard(path)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lapwise-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, purpose: str, options: Mapping[str, str | int] | None = None
) -> DataFrame:
    """Write ``rows`` to a temporary Parquet working table and return a DataFrame that reads it.

    This truncates the lineage like ``checkpoint()``, but the table is compressed, later steps benefit
    from column pruning, and the planner sees its actual size. The table is kept until it is released
    or the application exits.
    """
    spark = rows.sparkSession
    path = new_folder(spark, purpose)
    rows.write.options(**options or {}).parquet(path)
    file_system, hadoop_path = get_fs_and_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _WORKING_TABLES[materialized_df] = path
    _STEP_TABLES.get([]).append(materialized_df)
    return materialized_df


def materialize_compactly(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows``, coalescing small results (e.g. one athlete's) to one partition to avoid shuffles."""
    df = materialize(rows, purpose, _NARROW_TABLE_OPTIONS)
    return (
        df.coalesce(1)
        if get_size_bytes(rows.sparkSession, _WORKING_TABLES[df]) <= SINGLE_TASK_BYTES
        else df
    )


def release(*dfs: DataFrame) -> None:
    """Delete working tables that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _WORKING_TABLES.pop(df, None):
            file_system, hadoop_path = get_fs_and_path(df.sparkSession, path)
            file_system.cancelDeleteOnExit(hadoop_path)
            file_system.delete(hadoop_path, True)


def materialize_and_release(
    previous_df: DataFrame, rows: DataFrame, purpose: str
) -> DataFrame:
    """Materialize ``rows``, then release ``previous_df``, the working table that they replace."""
    materialized_df = materialize(rows, purpose)
    release(previous_df)
    return materialized_df


@contextmanager
def releasing_working_tables() -> Iterator[None]:
    """On exit, release the working tables created inside the block. Its results must be stored elsewhere."""
    step_tables: list[DataFrame] = []
    token = _STEP_TABLES.set(step_tables)
    try:
        yield
    finally:
        _STEP_TABLES.reset(token)
        release(*step_tables)


def materialize_step(step: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Materialize the result of ``step``, and release the intermediate working tables it created."""
    outer_context = copy_context()
    with releasing_working_tables():
        return outer_context.run(materialize, step(), purpose)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` inside the context so that several actions can reuse them. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
