"""Per-group histograms for any number of groups.

The input has the grouping ``keys``, a ``value`` column and an optional frequency column ``n``; nulls are dropped.
Rows are pre-aggregated to counts per distinct value before being partitioned by group, so a skewed group with a
third of all rows costs no more than any other. The output has one row per bin, including empty bins:
``bin``, ``bin_start``, ``bin_end``, ``n``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.functions.exact import TICKS_PER_UNIT, to_ticks
from lapwise.operators.quantiles import (
    value_counts,
    full_group_window_sql,
    with_quartiles,
)
from lapwise.operators.relational import get_shuffle_partitions

_MAX_BINS = 2**31 - 1
_BINS_PER_BLOCK = 1 << 16

# The larger of the Sturges and Freedman-Diaconis bin counts. Using the bit length
# gives ceil(log2(total)) without floating-point error.
_AUTO_BIN_COUNT_SQL = """
    if(smallest = largest, 1, greatest(
        length(bin(total - 1)) + 1,
        ceil(try_divide((largest - smallest) * cbrt(total), 2 * (q3 - q1)))
    ))"""


def histogram(
    df: DataFrame, keys: Sequence[str], num_bins: int | None = None
) -> DataFrame:
    """Compute equal-width bins from each group's minimum to its maximum, numbered from 1.

    If ``num_bins`` is omitted, the bin count is chosen per group. Bins are half-open, except that the last also
    includes its upper edge. A constant group's range is padded by half a unit on each side. A bin count that
    overflows an int raises an error identifying the group.
    """
    counts = value_counts(df, keys).withColumn("value", to_ticks(F.col("value")))
    if num_bins is None:
        counts = with_quartiles(counts, keys)
    padding_sql = f"if(smallest = largest, {TICKS_PER_UNIT / 2}D, 0D)"
    group_json_sql = f"to_json(struct({', '.join(keys)}))"
    overflow_error_sql = f"raise_error(concat('Too many bins for ', {group_json_sql}, ': a value lies far out'))"
    non_empty_bins = (
        counts.selectExpr(
            "*",
            f"min(value) {full_group_window_sql(keys)} AS smallest",
            f"max(value) {full_group_window_sql(keys)} AS largest",
        )
        .withColumn("bins", F.expr(str(num_bins or _AUTO_BIN_COUNT_SQL)))
        .selectExpr(
            *keys,
            "value",
            "n",
            f"if(bins <= {_MAX_BINS}, int(bins), {overflow_error_sql}) AS bins",
            f"smallest - {padding_sql} AS low",
            f"largest - smallest + 2 * {padding_sql} AS span",
        )
        .withColumn(
            "bin", F.expr("int(least(floor((value - low) * bins / span) + 1, bins))")
        )
        .groupBy(*keys, "bins", "low", "span", "bin")
        .agg(F.expr("sum(n) AS n"))
    )
    return _fill_empty_bins(non_empty_bins, keys, first="1", last="bins").selectExpr(
        *keys,
        "bin",
        f"(low * bins + (bin - 1) * span) / (bins * {TICKS_PER_UNIT}D) AS bin_start",
        f"(low * bins + bin * span) / (bins * {TICKS_PER_UNIT}D) AS bin_end",
        "n",
    )


def discrete_histogram(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute one bin centred on each integer from a group's minimum to its maximum, with its ``probability``."""
    non_empty_bins = value_counts(df, keys).selectExpr(*keys, "int(value) AS bin", "n")
    non_empty_bins = non_empty_bins.selectExpr(
        "*", f"sum(n) {full_group_window_sql(keys, 'bin')} AS total"
    )
    return _fill_empty_bins(non_empty_bins, keys, first="bin", last="bin").selectExpr(
        *keys,
        "bin",
        "bin - 0.5D AS bin_start",
        "bin + 0.5D AS bin_end",
        "n",
        "n / total AS probability",
    )


def _fill_empty_bins(
    non_empty_bins: DataFrame, keys: Sequence[str], first: str, last: str
) -> DataFrame:
    """Add zero-count rows for the gap after each non-empty bin, and for the gap before the first in each group.

    Gaps are split into blocks and repartitioned across tasks before being exploded into rows.
    """
    bin_window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY bin)"
    return (
        non_empty_bins.selectExpr(
            "*",
            f"if(lag(bin) {bin_window} IS NULL, {first}, bin) AS from_bin",
            f"coalesce(lead(bin) {bin_window} - 1, {last}) AS to_bin",
        )
        .selectExpr(
            "*",
            f"explode(sequence(bigint(from_bin), to_bin, {_BINS_PER_BLOCK})) AS block",
        )
        .repartition(
            get_shuffle_partitions(non_empty_bins.sparkSession),
            *keys,
            F.expr(f"block DIV {_BINS_PER_BLOCK}"),
        )
        .selectExpr(
            "*", f"int(least(block + {_BINS_PER_BLOCK - 1}, to_bin)) AS block_end"
        )
        .selectExpr("*", "explode(sequence(int(block), block_end)) AS each_bin")
        .withColumns(
            {"n": F.expr("if(each_bin = bin, n, 0)"), "bin": F.col("each_bin")}
        )
    )
