"""Exact Kendall's tau-b and Spearman's rho per group, for any number and size of groups.

Each group is aggregated into cells (a count per distinct (x, y)), and its distinct x values get ordered integer codes.
Each bit splits every block of cells sharing the higher bits into a low and a high side, so two rows with different x
are compared exactly once, at the most significant bit where their codes differ. Prefix sums over y then give each cell
the number of rows on the opposite side with a smaller y. This needs log2(distinct x) rows per cell, never enumerates
row pairs, and never requires a single task to hold an entire group.

To correlate many columns over a single population, use ``rank_correlation`` instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.operators.ordering import with_prefix_sums
from lapwise.operators.relational import lookup_join, get_shuffle_partitions
from lapwise.sources.workspace import materialize, materialize_step


def _exact_product_sql(*factors: str) -> str:
    """Build SQL for a product of up to three counts that remains exact for groups of a trillion rows."""
    return " * ".join(f"CAST({factor} AS DECIMAL(19))" for factor in factors)


def _rank_cells(observations: DataFrame) -> DataFrame:
    """Aggregate into cells and add, per axis, a zero-based ``code``, ``ties`` and ``rank`` (2 * average rank - 1)."""
    ranked_cells = cells = materialize(
        observations.groupBy("subject", "x", "y").agg(F.expr("count(*) AS n")), "cells"
    )
    for axis in "xy":
        tie_counts = cells.groupBy("subject", axis).agg(F.expr("sum(n) AS ties"))
        ranks = with_prefix_sums(
            tie_counts, ["subject"], axis, below=F.col("ties"), code=F.lit(1)
        ).selectExpr(
            "subject",
            axis,
            f"code AS code_{axis}",
            f"ties AS ties_{axis}",
            f"2 * below + ties AS rank_{axis}",
        )
        ranked_cells = lookup_join(ranked_cells, ranks, ["subject", axis])
    return ranked_cells


def _aggregate_rank_sums(cells: DataFrame) -> DataFrame:
    """Compute each group's row count, sums of centred rank products, and number of untied ordered pairs per axis."""
    n_squared = _exact_product_sql("sum(n)", "sum(n)")
    n_cubed = _exact_product_sql("sum(n)", "sum(n)", "sum(n)")
    agg_exprs = {
        "n": "sum(n)",
        "distinct_x": "max(code_x) + 1",
        "joint": f"double(sum({_exact_product_sql('n', 'rank_x', 'rank_y')}) - {n_cubed})",
        **{
            f"spread_{axis}": f"double(sum({_exact_product_sql('n', *[f'rank_{axis}'] * 2)}) - {n_cubed})"
            for axis in "xy"
        },
        **{
            f"differing_{axis}": f"double({n_squared} - sum({_exact_product_sql('n', f'ties_{axis}')}))"
            for axis in "xy"
        },
    }
    return cells.groupBy("subject").agg(
        *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
    )


def _with_distinct_x(cells: DataFrame, rank_sums: DataFrame) -> DataFrame:
    """Add ``distinct_x`` to each cell, using a broadcast join for skewed groups to avoid shuffling their cells.

    A group is skewed if it exceeds the average shuffle partition size, so there are fewer of them than partitions.
    """
    avg_partition_rows = rank_sums.select(F.sum("n")).scalar() / get_shuffle_partitions(
        cells.sparkSession
    )
    skewed_groups = F.broadcast(
        rank_sums.filter(F.col("n") > avg_partition_rows).select(
            "subject", "distinct_x"
        )
    )
    unskewed_cells = lookup_join(
        cells.join(skewed_groups, "subject", "left_anti"),
        rank_sums.select(*skewed_groups.columns),
        ["subject"],
    )
    return cells.join(skewed_groups, "subject").unionByName(unskewed_cells)


def _compute_net_concordance(cells: DataFrame, rank_sums: DataFrame) -> DataFrame:
    """Count concordant minus discordant row pairs for each group with more than one distinct x."""
    side_counts = (
        _with_distinct_x(cells, rank_sums)
        .filter("distinct_x > 1")
        .selectExpr("*", "explode(sequence(0, length(bin(distinct_x - 1)) - 1)) AS bit")
        .groupBy("subject", "bit", F.expr("shiftright(code_x, bit + 1) AS block"), "y")
        .agg(
            F.expr("sum(n * (1 - getbit(code_x, bit))) AS low"),
            F.expr("sum(n * getbit(code_x, bit)) AS high"),
        )
    )
    prefix_sums = with_prefix_sums(
        side_counts,
        ["subject", "bit", "block"],
        "y",
        lows=F.col("low"),
        highs=F.col("high"),
    )
    concordance_sql = f"double(sum({_exact_product_sql('high', 'lows')} - {_exact_product_sql('low', 'highs')})) AS agreement"
    return prefix_sums.groupBy("subject").agg(F.expr(concordance_sql))


def rank_correlations_by(
    df: DataFrame, keys: Sequence[str], x: str, y: str
) -> DataFrame:
    """Group by ``keys`` and compute the row count ``n``, ``distinct_x``, ``spearman``, ``kendall`` and ``z_score``.

    ``x`` and ``y`` can be of any orderable type; it is cheaper to pass the lower-cardinality column as ``x``. Rows
    where either is null or NaN are dropped, and null keys are treated as equal. ``z_score`` standardizes tau against
    its distribution over all permutations of y, corrected for ties (Daniels, 1944); if x is time, it is the
    Mann-Kendall trend test statistic. The last three columns are null if x or y is constant within the group.
    """
    observations = df.select(
        F.struct(*keys).alias("subject"), F.col(x).alias("x"), F.col(y).alias("y")
    ).dropna()

    def compute_group_stats() -> DataFrame:
        cells = materialize_step(lambda: _rank_cells(observations), "ranked-cells")
        rank_sums = materialize(_aggregate_rank_sums(cells), "rank-sums")
        return rank_sums.join(
            _compute_net_concordance(cells, rank_sums), "subject", "left"
        )

    triples_term_sql = (
        "try_divide((spread_x - differing_x) * (spread_y - differing_y), n - 2)"
    )
    variance_sql = f"(coalesce({triples_term_sql}, 0) + differing_x * differing_y / 2) / n / greatest(n - 1, 1)"
    return materialize_step(compute_group_stats, "rank-agreements").selectExpr(
        "subject.*",
        "n",
        "distinct_x",
        "try_divide(joint, sqrt(spread_x * spread_y)) AS spearman",
        "try_divide(2 * agreement, sqrt(differing_x * differing_y)) AS kendall",
        f"try_divide(agreement, sqrt({variance_sql})) AS z_score",
    )
