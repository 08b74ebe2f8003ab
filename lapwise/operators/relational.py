"""Joins and projections that stay efficient under key skew."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lapwise.functions.text import FIELD_DELIMITER, concat_fields_sql, restored
from lapwise.sources.workspace import materialize

BROADCAST_BYTES = 32 << 20

TILE_KEY = ("left_part", "right_part")

KEY_HASH = "_key_hash"

# With fewer string columns than this, packing them for a shuffle is not worth the overhead.
_MIN_PACKED_STRING_COLUMNS = 6


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, in a way that lets Spark split a hot key.

    Adaptive query execution (AQE) splits a skewed partition only when both sides come directly from a shuffle,
    which an aggregate on the same keys does not. Adding the key hash to the join condition forces that
    shuffle, and lets the sort compare one number instead of long, nearly identical strings.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    conditions = [
        f"xxhash64({', '.join(key_aliases)}) = xxhash64({', '.join(key_aliases.values())})",
        *(f"{key} {equality_op} {alias}" for key, alias in key_aliases.items()),
    ]
    joined = rows.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*key_aliases.values())


def in_tiles(
    left: DataFrame, right: DataFrame, key: str, left_rows: int, right_rows: int
) -> list[DataFrame]:
    """Salt both sides of a many-to-many join and repartition them by ``key`` and the ``TILE_KEY`` columns.

    Each key's rows are split into buckets of about the given sizes and replicated, so that every pair of left and right
    buckets forms its own tile. AQE only considers input size, which does not reflect how many pairs the join produces.
    Rows whose key is missing from the other side are dropped. Both sides are read twice.
    """
    sides = dict(zip(TILE_KEY, (left, right)))
    side_counts = [
        df.groupBy(key).agg(F.expr(f"ceil(count(*) / {bucket_size}) AS {salt_col}s"))
        for (salt_col, df), bucket_size in zip(sides.items(), (left_rows, right_rows))
    ]
    bucket_counts = broadcast_if_small(
        materialize(side_counts[0].join(side_counts[1], key), "tiles"), 48
    )
    return [
        sides[salt_col]
        .join(bucket_counts, key)
        .select(
            *sides[salt_col].columns,
            F.pmod(F.xxhash64(*sides[salt_col].columns), f"{salt_col}s").alias(
                salt_col
            ),
            F.expr(f"explode(sequence(0, {other_salt_col}s - 1)) AS {other_salt_col}"),
        )
        .repartition(get_shuffle_partitions(left.sparkSession), key, *TILE_KEY)
        for salt_col, other_salt_col in (TILE_KEY, TILE_KEY[::-1])
    ]


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Catalyst inlines a plain projection into every filter that references it. It cannot do that with
    the output of a generator.
    """
    return rows.select(
        "*", F.inline(F.array(F.struct(*columns.values()))).alias(*columns)
    )


def shuffle_with_packed_strings(
    rows: DataFrame, shuffle_fn: Callable[[DataFrame], DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Apply a shuffle or sort with the non-key string columns packed into one. ``shuffle_fn`` must not use them."""
    string_cols = [
        field.name
        for field in rows.schema
        if field.dataType == StringType() and field.name not in keys
    ]
    if len(string_cols) < _MIN_PACKED_STRING_COLUMNS:
        return shuffle_fn(rows)
    shuffled = shuffle_fn(
        rows.withColumn("_texts", F.expr(concat_fields_sql(string_cols))).drop(
            *string_cols
        )
    )
    shuffled = with_columns_once(shuffled, _pieces=F.split("_texts", FIELD_DELIMITER))
    # One expression per column gets codegen, whereas a lambda over the array would be interpreted.
    unpacked_cols = {
        col_name: restored(F.get("_pieces", index))
        for index, col_name in enumerate(string_cols)
    }
    return shuffled.withColumns(unpacked_cols).select(*rows.columns)


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a materialized table if its estimated size is at most ``BROADCAST_BYTES``.

    This avoids shuffling the large side of the join. A bigger table is returned unchanged and uses a shuffle join.
    """
    total_bytes = df.select(F.sum(F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(df) if total_bytes <= BROADCAST_BYTES else df


def key_hash(keys: Sequence[str]) -> Column:
    """Return the ``KEY_HASH`` column, an eight-byte hash of a wide key."""
    return F.xxhash64(*keys).alias(KEY_HASH)


def build_hash_filter(hashed_df: DataFrame) -> DataFrame:
    """Materialize the distinct ``KEY_HASH`` values for ``apply_hash_filter``, with a broadcast hint if they are few."""
    return broadcast_if_small(
        materialize(hashed_df.select(KEY_HASH).distinct(), "key-hashes"), 16
    )


def apply_hash_filter(
    rows: DataFrame, hash_filter: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose key hash is in ``hash_filter``, or drop them with 'left_anti'. Hash collisions are possible."""
    return rows.join(hash_filter, F.xxhash64(*keys) == F.col(KEY_HASH), how)


def with_default_weight(rows: DataFrame) -> DataFrame:
    """Add the weight column ``n`` with a value of 1, unless it already exists."""
    return rows if "n" in rows.columns else rows.selectExpr("*", "1L AS n")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that joins with it are optimized away."""
    return spark.range(1).limit(0).to(schema)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return enough tasks to average at most ``rows_per_task`` rows each, or more if cores would otherwise be idle."""
    return max(
        rows // rows_per_task + 1,
        min(rows * 20 // rows_per_task, spark.sparkContext.defaultParallelism),
    )
