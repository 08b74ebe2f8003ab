"""Per-athlete metrics, computed for all athletes at once. Athletes are identified by exact ``name``.

``laptimes`` arguments are rows of ``laps.laptimes``; ``first_laps`` are lap 1 of each result, whether or not it
is a half lap. Either may be pre-aggregated, with the number of identical laps in the weight column ``n``. For a
single athlete, filter the results first: the predicate is pushed down to the scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.functions.events import is_individual
from lapwise.functions.exact import TICKS_PER_UNIT, exact_mean, to_ticks
from lapwise.operators.quantiles import (
    value_counts,
    full_group_window_sql,
    with_quartiles,
    with_cumulative_counts,
)
from lapwise.operators.relational import lookup_join, with_default_weight
from lapwise.operators.tallies import LapTallies, paced_laps
from lapwise.sources.workspace import materialize

TOP_LAPS = 25
ROLE_SQL = "if(lap_end_position = 1, 'leading', 'following')"

TIME_METRICS = ("half_lap_mean", "fastest_leading", "fastest_following", "leading_pace")
PROFILE_METRICS = (*TIME_METRICS, "pace_instigation")


def filter_named(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null athlete or team name."""
    return df.filter("name IS NOT NULL")


def filter_individual_races(results: DataFrame) -> DataFrame:
    """Keep individual-event results with a non-null name."""
    return filter_named(results).filter(is_individual())


def count_races(results: DataFrame) -> DataFrame:
    """Count each athlete's individual ``races``."""
    return (
        filter_individual_races(results)
        .groupBy("name")
        .agg(F.expr("count(*) AS races"))
    )


def rank_by_races(results: DataFrame) -> DataFrame:
    """Return ``count_races`` with a ``race_rank`` column: 1 for the most races, with ties sharing a rank.

    Only the distinct counts go through the single-partition window, and n results have fewer than sqrt(2n) of those.
    """
    counts = count_races(results)
    ranks = (
        counts.groupBy("races")
        .agg(F.expr("count(*) AS athletes"))
        .selectExpr(
            "races",
            "sum(athletes) OVER (ORDER BY races DESC) - athletes + 1 AS race_rank",
        )
    )
    return lookup_join(counts, ranks, ["races"])


def get_fastest_laps(laptimes: DataFrame, limit: int = TOP_LAPS) -> DataFrame:
    """Return each athlete's fastest laps per ``role``, ranked by ``lap_rank``. A null position counts as following.

    Spark also applies the limit map-side, so each task shuffles at most ``limit`` laps per athlete and role.
    """
    rank_sql = "row_number() OVER (PARTITION BY name, role ORDER BY laptime, result_id, lap) AS lap_rank"
    return (
        filter_named(laptimes)
        .withColumn("role", F.expr(ROLE_SQL))
        .selectExpr("*", rank_sql)
        .filter(f"lap_rank <= {limit}")
    )


def top_speeds(laptimes: DataFrame) -> DataFrame:
    """Compute the mean time of each athlete's fastest laps when leading and when following."""
    roles = ("leading", "following")
    running_count_sql = "sum(n) OVER (PARTITION BY name, role ORDER BY laptime, result_id, lap ROWS UNBOUNDED PRECEDING)"
    capped_weight_sql = (
        f"greatest(0, least(n, {TOP_LAPS} - {running_count_sql} + n)) AS n"
    )
    return (
        get_fastest_laps(with_default_weight(laptimes))
        .selectExpr(
            "name",
            capped_weight_sql,
            *(f"if(role = '{role}', laptime, NULL) AS {role}_time" for role in roles),
        )
        .groupBy("name")
        .agg(
            *(
                exact_mean(f"{role}_time", 3, weight="n").alias(f"fastest_{role}")
                for role in roles
            )
        )
    )


def compute_start_speeds(first_laps: DataFrame) -> DataFrame:
    """Compute each athlete's mean time for the opening half lap of the 500m."""
    starts = with_default_weight(filter_named(first_laps)).filter("event = '500m'")
    return starts.groupBy("name").agg(
        exact_mean("laptime", 3, weight="n").alias("half_lap_mean")
    )


def compute_early_pace(laptimes: DataFrame) -> DataFrame:
    """Compute early-lap pace metrics for each athlete with 1500m laps.

    ``leading_pace`` is the mean time of the early laps led from start to end. ``passes`` counts early
    passes into the lead and ``matched`` those whose previous lap is known; if the athlete has duplicate
    entries in a race, the first entry with that lap is used. ``speed_up`` is the mean time those passes
    gained over their previous lap, or 0 if there are none.
    """
    return _aggregate_pace_metrics(paced_laps(laptimes))


def _aggregate_pace_metrics(early_laps: DataFrame) -> DataFrame:
    return early_laps.groupBy("name").agg(
        F.expr("sum(if(is_pass, n, 0)) AS passes"),
        F.expr("sum(if(gain IS NULL, 0, n)) AS matched"),
        F.coalesce(exact_mean("gain", 3, weight="n"), F.lit(0.0)).alias("speed_up"),
        exact_mean("led_time", 2, weight="n").alias("leading_pace"),
    )


def profiles(results: DataFrame, tallies: LapTallies) -> DataFrame:
    """Return one row per individual-event athlete with their ``races`` and the ``PROFILE_METRICS``."""
    profiles_df = count_races(results)
    for metrics_df in (
        compute_start_speeds(tallies.starts),
        top_speeds(tallies.speeds),
        _aggregate_pace_metrics(tallies.early),
    ):
        profiles_df = profiles_df.join(metrics_df, "name", "left")
    return profiles_df.selectExpr(
        "name", "races", *TIME_METRICS, "coalesce(speed_up, 0D) AS pace_instigation"
    )


def compare_to_field(results: DataFrame, athlete_profiles: DataFrame) -> DataFrame:
    """Compare each athlete's time metrics with those of all athletes of the same gender.

    An athlete's gender is the mode across their results. Metrics are rounded, so each group is ranked
    over its few thousand distinct values rather than over individual athletes.
    """
    genders = (
        filter_individual_races(results)
        .groupBy("name")
        .agg(F.mode("gender", True).alias("gender"))
    )
    metrics_df = athlete_profiles.join(genders, "name").unpivot(
        ["name", "gender"], TIME_METRICS, "metric", "value"
    )
    metrics_df = materialize(metrics_df.filter("value IS NOT NULL"), "athlete-figures")
    group_cols = ["metric", "gender"]
    field_stats = with_cumulative_counts(
        value_counts(metrics_df, group_cols), group_cols
    ).selectExpr(
        *group_cols,
        "value",
        "total AS field_size",
        f"sum(value * n) {full_group_window_sql(group_cols)} / total AS field_mean",
        "below / greatest(total - 1, 1) AS share_faster",
    )
    return lookup_join(
        metrics_df, field_stats, [*group_cols, "value"], nulls_match=True
    ).select(
        "name", "metric", "gender", "value", "field_size", "field_mean", "share_faster"
    )


def compute_robust_start_speeds(first_laps: DataFrame) -> DataFrame:
    """Compute each athlete's mean 500m half-lap time with and without the outliers beyond Tukey's fences."""

    def to_seconds(ticks_sql: str, alias: str) -> Column:
        return F.expr(f"{ticks_sql} / {TICKS_PER_UNIT}D AS {alias}")

    starts = (
        filter_named(first_laps)
        .filter("event = '500m'")
        .select("name", to_ticks(F.col("laptime")).alias("value"))
    )
    return (
        with_quartiles(value_counts(starts, ["name"]), ["name"])
        .withColumn(
            "kept",
            F.expr(
                "if(value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1), n, 0)"
            ),
        )
        .groupBy("name")
        .agg(
            F.expr("sum(n) AS starts"),
            F.expr("sum(n - kept) AS outliers"),
            to_seconds("min(q1)", "q1"),
            to_seconds("min(q3)", "q3"),
            to_seconds("sum(value * n) / sum(n)", "raw_mean"),
            to_seconds("try_divide(sum(value * kept), sum(kept))", "robust_mean"),
        )
    )
