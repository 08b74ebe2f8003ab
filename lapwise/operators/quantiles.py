"""Exact quantiles from value counts, without collecting a group's values in memory.

Spark's ``percentile`` keeps every distinct value of a group in one buffer. Here rows are first
aggregated to counts per value, and the target ranks are located with cumulative sums.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.operators.relational import lookup_join, with_default_weight

DEFAULT_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Order-preserving log-scale buckets, each about 0.1% wide.
_LOG_BUCKET_SQL = "signum({0}) * floor(log1p(abs({0})) * 1000)"


def value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each non-null ``value`` per group as ``n``. An existing ``n`` column is used as the row weight."""
    return (
        with_default_weight(df)
        .filter("value IS NOT NULL")
        .groupBy(*keys, "value")
        .agg(F.expr("sum(n) AS n"))
    )


def full_group_window_sql(keys: Sequence[str], order_by: str = "value") -> str:
    """Return SQL for a window over the whole group that reuses the sort of the cumulative sums."""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by} {frame})"


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], order_by: str = "value"
) -> DataFrame:
    """Add ``below``, the sum of ``n`` over the group's preceding rows, and ``total``, the sum over the whole group."""
    running_window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    return counts.selectExpr(
        "*",
        f"sum(n) {running_window} - n AS below",
        f"sum(n) {full_group_window_sql(keys, order_by)} AS total",
    )


def _interpolated_quantile_sql(probability: float, window: str = "") -> str:
    """Return SQL for the value at rank ``probability * (total - 1)``, as an aggregate or over a window."""
    rank = f"({probability}D * (total - 1))"
    lower, upper = (
        f"max(if(below <= {round_fn}({rank}), value, NULL)) {window}"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({rank} % 1) * ({upper} - {lower})"


def with_quartiles(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each group's ``total``, ``q1`` and ``q3`` to its value counts.

    Intended for many groups of discrete values, such as one athlete's positions or start times: a task
    processes one row per distinct value, regardless of the group's original size.
    """
    window = full_group_window_sql(keys)
    return with_cumulative_counts(counts, keys).selectExpr(
        "*",
        f"{_interpolated_quantile_sql(0.25, window)} AS q1",
        f"{_interpolated_quantile_sql(0.75, window)} AS q3",
    )


def exact_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    scale_sql: str = "value",
) -> DataFrame:
    """Return one row per group with its ``total`` and a linearly interpolated quantile per named probability.

    Scales to groups of any size. Cumulative counts are computed over narrow value buckets, and only the few buckets
    that contain a target rank are expanded. ``counts`` is read twice; materialize it if it is expensive. For values
    clustered far from zero, such as timestamps, pass an order-preserving ``scale_sql`` to spread them over more buckets.
    """
    bucketed = counts.withColumn("band", F.expr(_LOG_BUCKET_SQL.format(scale_sql)))
    bucket_keys = [*keys, "band"]
    contains_target_rank = " OR ".join(
        f"(below <= ceil({probability}D * (total - 1)) AND below + n > floor({probability}D * (total - 1)))"
        for probability in probabilities.values()
    )
    target_buckets = (
        with_cumulative_counts(
            bucketed.groupBy(*bucket_keys).agg(F.expr("sum(n) AS n")), keys, "band"
        )
        .filter(contains_target_rank)
        .selectExpr(*bucket_keys, "below AS below_band", "total AS group_total")
    )
    return (
        with_cumulative_counts(
            lookup_join(bucketed, target_buckets, bucket_keys, nulls_match=True),
            bucket_keys,
        )
        .selectExpr(
            *keys, "value", "below_band + below AS below", "group_total AS total"
        )
        .groupBy(*keys, "total")
        .agg(
            *(
                F.expr(f"{_interpolated_quantile_sql(probability)} AS {name}")
                for name, probability in probabilities.items()
            )
        )
    )
