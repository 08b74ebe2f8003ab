"""Helpers for measuring job cost: physical plans, scanned row counts, shuffle metrics and file I/O."""

from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Vectored reads bypass Hadoop's file system counters.
_VECTORED_READS = "parquet.hadoop.vectored.io.enabled"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def listed_folders(df: DataFrame) -> set[str]:
    """Return the parent directories of the DataFrame's input files."""
    return {file.rpartition("/")[0] for file in df.inputFiles()}


def count_scanned_rows(filtered_df: DataFrame) -> int:
    """Execute the query and return the number of rows the Parquet scan outputs before Spark's filter."""
    filtered_df.collect()
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def get_shuffle_metric(df: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    """Execute the query and sum a metric over its shuffles: records written by default, or bytes with 'dataSize'."""

    def sum_metric(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_metric(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_metric(node.plan())
        node_value = node.metrics().apply(metric).value() if name == "Exchange" else 0
        children = node.children()
        return node_value + sum(
            sum_metric(children.apply(index)) for index in range(children.size())
        )

    df.collect()
    return sum_metric(df._jdf.queryExecution().executedPlan())


@contextmanager
def shuffled_by_writes(
    spark: SparkSession, metric: str = "shuffleRecordsWritten"
) -> Iterator[list[int]]:
    """Record ``get_shuffle_metric`` for each DataFrame written inside the context."""
    metric_values = []
    patched_write = property(
        lambda df: metric_values.append(get_shuffle_metric(df, metric))
        or DataFrameWriter(df)
    )
    with patch.object(type(spark.range(0)), "write", patched_write):
        yield metric_values


def without_broadcasts(spark: SparkSession) -> SparkSession:
    """Return a session with automatic broadcast joins disabled to mimic large tables; broadcast hints still apply."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@contextmanager
def file_traffic(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Measure the table bytes ``read`` and ``written`` inside the context. Requires a local session."""

    def read_counters() -> list[int]:
        local_fs_stats = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
                "file"
            )
        )
        return [
            local_fs_stats.getLong(counter) for counter in ("bytesRead", "bytesWritten")
        ]

    spark.conf.set(_VECTORED_READS, False)
    io_stats = SimpleNamespace()
    baseline = read_counters()
    try:
        yield io_stats
    finally:
        spark.conf.unset(_VECTORED_READS)
    io_stats.read, io_stats.written = (
        after - before for after, before in zip(read_counters(), baseline)
    )
