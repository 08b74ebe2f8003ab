"""Distributed row numbers, prefix sums and permutations. A global window would move all rows into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.operators.relational import lookup_join
from lapwise.sources.workspace import materialize

# ``monotonically_increasing_id`` stores the row offset in this many low bits, and the partition id above them.
_ROW_OFFSET_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str = "row_no"
) -> DataFrame:
    """Add consecutive row numbers starting at 0. ``order_by`` must not tie on any two different rows.

    The rows are range-partitioned, sorted and materialized once. A row's number is its offset in its range plus the
    sizes of all preceding ranges. There is one range per shuffle partition.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(
            output_column, F.monotonically_increasing_id()
        ),
        "numbered",
    )
    sorted_df = sorted_df.withColumn(
        "_range", F.shiftright(output_column, _ROW_OFFSET_BITS)
    )
    preceding_count_sql = "sum(count) OVER (ORDER BY _range) - count"
    offsets = (
        sorted_df.groupBy("_range")
        .count()
        .selectExpr(
            "_range",
            f"{preceding_count_sql} - (_range << {_ROW_OFFSET_BITS}) AS _shift",
        )
    )
    joined = sorted_df.join(F.broadcast(offsets), "_range")
    return joined.select(
        *df.columns, (F.col(output_column) + F.col("_shift")).alias(output_column)
    )


def with_prefix_sums(
    df: DataFrame, keys: Sequence[str], order_by: str, **weights: Column
) -> DataFrame:
    """Add the exclusive prefix sum of each named weight within each ``keys`` group; ``order_by`` must have no ties.

    The rows are range-partitioned evenly, so a large group is summed by many tasks. Only a range's first group can have
    started in an earlier range, which leaves at most one row per shuffle partition to carry over.
    """

    def sum_preceding(
        weight: Column | str, partition_columns: Sequence[str], sort_column: str
    ) -> Column:
        return F.sum(weight).over(
            Window.partitionBy(*partition_columns)
            .orderBy(sort_column)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    range_keys = ["_range", *keys]
    carry_weights = {f"_carried_{name}": weight for name, weight in weights.items()}
    partitioned = df.repartitionByRange(*keys, order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = partitioned.withColumns(
        {
            name: sum_preceding(weight, range_keys, order_by)
            for name, weight in weights.items()
        }
    )
    partitioned = materialize(partitioned, "running-totals")

    range_totals = partitioned.groupBy(*range_keys).agg(
        *(F.sum(weight).alias(carry) for carry, weight in carry_weights.items())
    )
    offsets = range_totals.withColumns(
        {carry: sum_preceding(carry, keys, "_range") for carry in carry_weights}
    )
    joined = lookup_join(
        partitioned,
        F.broadcast(offsets.dropna("all", subset=list(carry_weights))),
        range_keys,
        "left",
        nulls_match=True,
    )
    prefix_sums = (
        (F.zeroifnull(name) + F.zeroifnull(carry)).alias(name)
        for name, carry in zip(weights, carry_weights)
    )
    return joined.select(*df.columns, *prefix_sums)


def with_permuted_values(
    df: DataFrame, id_column: str, values: Column, seed: int = 0
) -> DataFrame:
    """Add the array ``shuffled``: ``values`` with each array position independently permuted across all rows.

    Every position has its own uniformly random permutation: its values are sorted by a hash keyed on the position
    and assigned to the rows in id order. The result depends on the ids, which must be unique, and on ``seed``,
    not on the partitioning. ``values`` must have the same length in all rows.
    """
    numbered = with_row_number(df, [id_column], "_turn")
    exploded = df.select(id_column, F.posexplode(values).alias("place", "value"))
    permuted = with_row_number(
        exploded, ["place", F.xxhash64(F.lit(seed), "place", id_column), id_column]
    )
    permuted_arrays = permuted.groupBy(
        (F.col("row_no") % max(numbered.count(), 1)).alias("_turn")
    ).agg(
        F.sort_array(F.collect_list(F.struct("place", "value")))["value"].alias(
            "shuffled"
        )
    )
    return numbered.join(permuted_arrays, "_turn").drop("_turn")
