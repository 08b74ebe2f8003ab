"""Statistics across all athletes: lane advantage, season trends, winning patterns and lap time distributions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.domain import IMPLAUSIBLE_LAPTIME
from lapwise.functions.events import is_full_lap, is_individual
from lapwise.functions.numbers import whole_number
from lapwise.operators.laps import HAS_LANE
from lapwise.operators.quantiles import DEFAULT_QUANTILES, exact_quantiles
from lapwise.operators.relational import lookup_join
from lapwise.sources.workspace import materialize

LAP_GROUP_KEY = ("event", "gender", "lap")

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Well below timer resolution; prevents floating-point error in the mean from flagging identical times as outliers.
_DEVIATION_EPSILON = 1e-10


def is_win() -> Column:
    """Return whether ``place`` is 1. Null and unparseable values evaluate to false."""
    return whole_number(F.col("place")).eqNullSafe(1)


def filter_complete_series(series: DataFrame) -> DataFrame:
    """Return the rows of ``laps.lap_series`` that have a non-null position on every lap."""
    return series.filter(
        "forall(position_series, place_held -> place_held IS NOT NULL)"
    )


def compute_lane_advantage(first_laps: DataFrame) -> DataFrame:
    """Compute win rate and first-lap position statistics per individual event, gender and start lane."""
    return (
        first_laps.filter(is_individual() & F.expr(HAS_LANE))
        .withColumn("won", is_win())
        .groupBy("event", "gender", "start_pos")
        .agg(
            F.expr("count(*) AS starts"),
            F.expr("count_if(won) AS wins"),
            F.expr("avg(int(won)) AS win_rate"),
            F.expr("count(lap_end_position) AS timed_starts"),
            F.expr("avg(lap_end_position) AS mean_first_position"),
            F.expr("avg(int(lap_end_position = 1)) AS lead_rate"),
        )
    )


def count_deciding_laps(winner_laptimes: DataFrame) -> DataFrame:
    """Count winners per event by the lap on which they last took the lead."""
    return (
        winner_laptimes.filter("lap_start_position > 1 AND lap_end_position = 1")
        .groupBy("result_id", "event")
        .agg(F.expr("max(lap) AS lap"))
        .groupBy("event", "lap")
        .agg(F.expr("count(*) AS winners"))
        .selectExpr(
            "*",
            "winners / sum(winners) OVER (PARTITION BY event) AS share",
            "winners = max(winners) OVER (PARTITION BY event) AS most_frequent",
        )
    )


def find_winning_patterns(series: DataFrame) -> DataFrame:
    """Return each event's position sequences (e.g. '3-2-1') with at least one win, and their win rates."""
    collapsed_positions_sql = "filter(position_series, (held, lap) -> lap = 0 OR held != position_series[lap - 1])"
    patterns = (
        filter_complete_series(series)
        .groupBy(
            "event", F.expr(f"array_join({collapsed_positions_sql}, '-') AS pattern")
        )
        .agg(F.expr("count(*) AS starts"), F.count_if(is_win()).alias("wins"))
        .filter("wins > 0")
    )
    patterns = materialize(patterns, "winning-patterns")
    event_totals = patterns.groupBy("event").agg(F.expr("sum(wins) AS event_wins"))
    return lookup_join(patterns, event_totals, ["event"]).selectExpr(
        *patterns.columns,
        "wins / starts AS win_rate",
        "wins / event_wins AS share_of_wins",
    )


def compute_season_trends(laptimes: DataFrame) -> DataFrame:
    """Compute best and median lap time and pass rate per event, gender and season, with the previous median."""
    keys = ["event", "gender", "season"]
    counts = laptimes.groupBy(*keys, F.expr("laptime AS value")).agg(
        F.expr("count(*) AS n"),
        F.expr("count(position_change) AS tracked"),
        F.expr("count_if(position_change > 0) AS passes"),
    )
    counts = materialize(counts, "season-laptimes")
    season_stats = counts.groupBy(*keys).agg(
        F.expr("min(value) AS best_laptime"),
        F.expr("try_divide(sum(passes), sum(tracked)) AS pass_rate"),
    )
    medians = exact_quantiles(counts, keys, {"median_laptime": 0.5})
    season_window = "OVER (PARTITION BY event, gender ORDER BY season)"
    return lookup_join(season_stats, medians, keys, nulls_match=True).selectExpr(
        *keys,
        "total AS laps",
        "best_laptime",
        "median_laptime",
        "pass_rate",
        f"lag(season) {season_window} AS previous_season",
        f"lag(median_laptime) {season_window} AS previous_median",
    )


def compute_laptime_quantiles(laptimes: DataFrame) -> DataFrame:
    """Compute approximate lap time quantiles per event, gender and lap using mergeable sketches."""
    quantiles_sql = ", ".join(map(str, DEFAULT_QUANTILES.values()))
    return (
        laptimes.groupBy(*LAP_GROUP_KEY)
        .agg(
            F.expr("count(*) AS laps"),
            F.expr(
                f"percentile_approx(laptime, array({quantiles_sql}), {QUANTILE_ACCURACY}) AS bands"
            ),
        )
        .selectExpr(
            *LAP_GROUP_KEY,
            "laps",
            *(f"bands[{i}] AS {name}" for i, name in enumerate(DEFAULT_QUANTILES)),
        )
    )


def flag_laptime_outliers(
    skated_laps: DataFrame, num_stddevs: float = 3.0
) -> DataFrame:
    """Flag whether each timed full lap is within ``num_stddevs`` of the mean for its event, gender and lap.

    ``kept_by_limit`` reports the fixed-threshold check for comparison. Group statistics are materialized before
    the join so the planner knows their actual size and, if they are small, can avoid shuffling the laps.
    """
    timed_laps = skated_laps.filter(
        is_full_lap() & F.col("laptime").isNotNull()
    ).select("result_id", *LAP_GROUP_KEY, "laptime")
    timed_laps = materialize(timed_laps, "timed-laps")
    group_stats = timed_laps.groupBy(*LAP_GROUP_KEY).agg(
        F.expr("avg(laptime) AS group_mean"),
        F.expr("stddev_samp(laptime) AS group_stddev"),
    )
    max_deviation_sql = f"{num_stddevs} * group_stddev + {_DEVIATION_EPSILON}"
    return lookup_join(
        timed_laps,
        materialize(group_stats, "lap-groups"),
        LAP_GROUP_KEY,
        nulls_match=True,
    ).selectExpr(
        "result_id",
        "lap",
        "laptime",
        "group_mean",
        "group_stddev",
        f"coalesce(abs(laptime - group_mean) <= {max_deviation_sql}, true) AS kept_by_deviation",
        f"laptime > {IMPLAUSIBLE_LAPTIME} AS kept_by_limit",
    )
