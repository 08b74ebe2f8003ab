"""Trends across all athletes."""

from pyspark.sql import DataFrame, SparkSession

from lapwise.functions.events import is_individual
from lapwise.operators import field, laps, trends
from lapwise.sources.tables import Inputs


def start_lane_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the advantage of each start lane after the first lap and at the finish."""
    return field.compute_lane_advantage(
        Inputs(spark, data_dir).by_race(laps.first_laps)
    )


def winner_pass_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wins per event by the lap on which the winner last took the lead."""
    return field.count_deciding_laps(
        Inputs(spark, data_dir).by_race(laps.laptimes, field.is_win())
    )


def winner_position_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the position sequences that lead to wins, with their win rates."""
    return field.find_winning_patterns(Inputs(spark, data_dir).by_race(laps.lap_series))


def lap_order_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlation of each lap's positions with finishing places, showing how early races are decided."""
    return trends.correlate_position_with_place(
        Inputs(spark, data_dir).by_race(laps.lap_cells, is_individual())
    )


def season_pace_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lap speed and passing metrics per event, gender and season, compared with the previous season."""
    return field.compute_season_trends(Inputs(spark, data_dir).by_race(laps.laptimes))


def approx_laptime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lap time quantiles per event, gender and lap, for classifying laps as fast or slow."""
    return field.compute_laptime_quantiles(
        Inputs(spark, data_dir).by_race(laps.laptimes)
    )


def laptime_deviation_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers among all timed laps using both the three-sigma rule and the fixed threshold, for comparison."""
    return field.flag_laptime_outliers(
        Inputs(spark, data_dir).by_race(laps.skated_laps)
    )
