"""Estimate win probability after each lap from smoothed empirical win rates.

A racer's state is the lap, the current position and the previous known position. The estimate for a
state is its training win rate, shrunk towards the rate for the lap and position, which is in turn shrunk
towards the rate for the lap. Fitting is a single aggregation, and the model size doesn't grow with the data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.domain import MAX_LANES
from lapwise.operators.field import is_win

# Weight of the prior (the lap-and-position estimate), as a pseudo-count of results.
PRIOR_RESULTS = 20

_STATE_COLUMNS = ["after_lap", "now", "before"]


def _encode_position(position: str) -> str:
    """Return SQL that maps a position to one of 14 codes: itself, 0 if null, or 13 if out of range."""
    return f"if({position} NOT BETWEEN 1 AND {MAX_LANES}, {MAX_LANES + 1}, coalesce({position}, 0))"


def build_race_states(lap_series: DataFrame) -> DataFrame:
    """Return one row per result and lap, excluding the last lap, with its state and the ``won`` label."""
    previous_positions_sql = "array_compact(concat(array(start_pos), slice(position_series, 1, after_lap - 1)))"
    return (
        lap_series.withColumn("won", is_win())
        .selectExpr("*", "explode(sequence(1, size(position_series) - 1)) AS after_lap")
        .selectExpr(
            "*",
            "position_series[after_lap - 1] AS held",
            f"try_element_at({previous_positions_sql}, -1) AS last_known",
        )
        .selectExpr(
            "result_id",
            "after_lap",
            "won",
            "is_test",
            f"{_encode_position('held')} AS now",
            f"{_encode_position('last_known')} AS before",
        )
    )


def with_win_probability(states: DataFrame) -> DataFrame:
    """Add ``win_probability`` to the output of ``build_race_states``, fitted on the rows where ``is_test`` is false."""

    def smoothed_rate_sql(partition_by: str, prior: str, prior_weight: int) -> str:
        window = f"OVER (PARTITION BY {partition_by})"
        return f"(sum(wins) {window} + {prior_weight} * {prior}) / (sum(starts) {window} + {prior_weight})"

    model = (
        states.groupBy(*_STATE_COLUMNS)
        .agg(
            F.expr("count_if(NOT is_test) AS starts"),
            F.expr("count_if(won AND NOT is_test) AS wins"),
        )
        .selectExpr("*", f"{smoothed_rate_sql('after_lap', '0.5D', 2)} AS by_lap")
        .selectExpr(
            "*", f"{smoothed_rate_sql('after_lap, now', 'by_lap', 2)} AS by_position"
        )
        .selectExpr(
            *_STATE_COLUMNS,
            f"(wins + {PRIOR_RESULTS} * by_position) / (starts + {PRIOR_RESULTS}) AS win_probability",
        )
    )
    # Safe to broadcast: at most 14 * 14 states per lap.
    return states.join(F.broadcast(model), _STATE_COLUMNS).select(
        "result_id", "after_lap", "won", "is_test", "win_probability"
    )
