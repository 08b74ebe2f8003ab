"""Rank-based trends, which are robust to outliers such as falls and timing errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.functions.numbers import whole_number
from lapwise.operators.field import LAP_GROUP_KEY
from lapwise.operators.grouped_ranks import rank_correlations_by

# Two-sided critical z-value at the 5% significance level.
SIGNIFICANT_Z = 1.96


def compute_form_trends(laptimes: DataFrame) -> DataFrame:
    """Compute the rank correlation between season and each race's best lap, and its significance, per name and event.

    Laps within a race are correlated, so each result contributes only its best. Seasons are sorted as strings. ``trend``
    is 'faster', 'slower' or 'steady'. It and the coefficients are null if all races have the same season or time.
    """
    best_laps = laptimes.groupBy("name", "event", "season", "result_id").agg(
        F.expr("min(laptime) AS best_lap")
    )
    direction_sql = f"CASE WHEN z_score < -{SIGNIFICANT_Z} THEN 'faster' WHEN z_score > {SIGNIFICANT_Z} THEN 'slower'"
    return (
        rank_correlations_by(best_laps, ["name", "event"], "season", "best_lap")
        .withColumnsRenamed({"n": "races", "distinct_x": "seasons"})
        .selectExpr(
            "*", f"{direction_sql} WHEN z_score IS NOT NULL THEN 'steady' END AS trend"
        )
    )


def correlate_position_with_place(lap_cells: DataFrame) -> DataFrame:
    """Compute the rank correlation between end-of-lap position and numeric finishing place per event, gender and lap."""
    finisher_laps = lap_cells.withColumn("place", whole_number(F.col("place"))).filter(
        "place >= 1"
    )
    return rank_correlations_by(
        finisher_laps, LAP_GROUP_KEY, "place", "lap_position"
    ).drop("distinct_x")
