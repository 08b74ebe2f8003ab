"""Feature engineering for the finishing place models: position series, holdout splits and interval statistics."""

import random
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.functions import series

SEED = 0
MISSING_POSITION = -1

# About one in this many rows or races is held out for testing.
HOLDOUT_MODULUS = 5

INTERVAL_STATISTICS = {
    "mean": series.mean,
    "stddev": series.stddev,
    "slope": series.slope,
}

Interval = tuple[int, int]


def with_series(lap_series: DataFrame) -> DataFrame:
    """Add the model input ``series`` to ``laps.lap_series`` rows: the start lane followed by every position."""
    series_sql = f"transform(concat(array(start_pos), position_series), held -> coalesce(held, {MISSING_POSITION}))"
    return lap_series.withColumn("series", F.expr(series_sql))


def get_labelled_series(lap_series: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``place``, with the ``series`` column added."""
    return with_series(lap_series.filter("place IS NOT NULL"))


def with_holdout(
    df: DataFrame, group_columns: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Flag about 20% of rows as ``is_test``, keeping rows with the same ``group_columns`` values in the same split.

    The split is based on a hash of those columns, so it is independent of partitioning and row order, and
    stays stable as new data arrives.
    """
    return df.withColumn(
        "is_test",
        F.expr(
            f"pmod(xxhash64({seed}, {', '.join(group_columns)}), {HOLDOUT_MODULUS}) = 0"
        ),
    )


def all_intervals(n_steps: int) -> list[Interval]:
    """Return the first and last step of every interval of two or more steps in a series of length ``n_steps``."""
    return list(combinations(range(n_steps), 2))


def race_phases(n_laps: int) -> dict[str, Interval]:
    """Return the intervals of the start lane and each third of a race of 3+ laps; later thirds are never shorter."""
    thirds = enumerate(("opening", "middle", "closing"))
    return {"lane": (0, 0)} | {
        phase: (third * n_laps // 3 + 1, (third + 1) * n_laps // 3)
        for third, phase in thirds
    }


def sample_intervals(n_steps: int, count: int, seed: int = SEED) -> list[Interval]:
    """Return a reproducible sample of ``count`` distinct intervals, or all of them if there are fewer."""
    intervals = all_intervals(n_steps)
    return sorted(random.Random(seed).sample(intervals, min(count, len(intervals))))


def _compute_interval_statistics(intervals: Sequence[Interval]) -> Column:
    """Return a nested array with one array of statistics per interval of ``series``."""
    slices_sql = ", ".join(
        f"slice(series, {first + 1}, {last - first + 1})" for first, last in intervals
    )
    return F.transform(
        F.expr(f"array({slices_sql})"),
        lambda values: F.array(
            *(statistic(values) for statistic in INTERVAL_STATISTICS.values())
        ),
    )


def build_interval_vector(intervals: Sequence[Interval]) -> Column:
    """Concatenate the statistics of each interval of ``series`` into a flat feature array, in interval order."""
    return F.flatten(_compute_interval_statistics(intervals))


def build_interval_table(df: DataFrame, intervals: Sequence[Interval]) -> DataFrame:
    """Return one row per result and interval, with the statistics of that slice of its ``series``."""
    first_steps_sql, last_steps_sql = (
        f"array({', '.join(map(str, steps))})" for steps in zip(*intervals)
    )
    return df.select(
        "result_id",
        F.posexplode(_compute_interval_statistics(intervals)).alias(
            "interval_no", "summary"
        ),
    ).selectExpr(
        "result_id",
        f"{first_steps_sql}[interval_no] AS first_step",
        f"{last_steps_sql}[interval_no] AS last_step",
        *(
            f"summary[{index}] AS {statistic}"
            for index, statistic in enumerate(INTERVAL_STATISTICS)
        ),
    )
