"""Assign consecutive ranks within groups of any size.

A window over a whole group would run in a single task. Instead, the caller splits each group into ``bucket``s that
follow the sort order. A row's rank is the number of rows in earlier buckets plus its rank within its own bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapwise.operators.relational import get_shuffle_partitions

# Enough buckets per shuffle partition for hash partitioning to distribute them evenly.
_BUCKETS_PER_PARTITION = 8


def get_bucket_bits(spark: SparkSession) -> int:
    """Return the base-2 logarithm of the number of buckets per group. Ranks don't depend on it."""
    return (_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)).bit_length()


def hash_bucket(spark: SparkSession, hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniformly distributed bucket, preserving sort order."""
    return F.shiftright(hash_value, 64 - get_bucket_bits(spark))


def content_hash(row: Column) -> Column:
    """Hash a row for use as a final tiebreaker, so the sort order is deterministic across task retries."""
    return F.xxhash64(F.to_json(row))


def compute_bucket_offsets(df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Return each group and bucket with its row ``count``, the rank of its ``first`` row, and the group's ``total``."""
    group_window = Window.partitionBy(*group_columns).orderBy("bucket")
    preceding = group_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.groupBy(*group_columns, "bucket")
        .count()
        .withColumns(
            {
                "first": F.coalesce(F.sum("count").over(preceding), F.lit(0)),
                "total": F.sum("count").over(unbounded),
            }
        )
    )


def with_ranks(
    df: DataFrame,
    offsets: DataFrame,
    group_columns: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Replace ``bucket`` with each row's zero-based ``rank`` in its group and the group's ``total`` row count."""
    rank_in_bucket = (
        F.row_number().over(
            Window.partitionBy(*group_columns, "bucket").orderBy(*order_by)
        )
        - 1
    )
    return (
        df.withColumn("rank", rank_in_bucket)
        .join(offsets.drop("count"), [*group_columns, "bucket"])
        .withColumn("rank", F.col("first") + F.col("rank"))
        .drop("bucket", "first")
    )
