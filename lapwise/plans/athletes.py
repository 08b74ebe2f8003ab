"""Per-athlete metrics and chart data, for all athletes or filtered to one by ``name``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.functions.events import is_individual
from lapwise.operators import athletes, charts, finishes, laps, trends
from lapwise.operators.histograms import discrete_histogram, histogram
from lapwise.operators.merging import RaceSet
from lapwise.operators.tallies import tally_skated
from lapwise.sources.buckets import RaceOperator
from lapwise.sources.name_buckets import filter_by_name
from lapwise.sources.tables import Inputs


def _load_results(spark: SparkSession, data_dir: str, name: str | None) -> DataFrame:
    return filter_by_name(Inputs(spark, data_dir).results, name)


def _apply_by_race(
    operator: RaceOperator,
    spark: SparkSession,
    data_dir: str,
    name: str | None,
    only: Column | None = None,
) -> DataFrame:
    """Run ``Inputs.by_race``, optionally filtered to one athlete's results and the splits of their races."""

    def apply_to_athlete(results: DataFrame, splits: DataFrame) -> DataFrame:
        athlete_results = filter_by_name(results, name)
        return operator(athlete_results, RaceSet(athlete_results).within(splits))

    return Inputs(spark, data_dir).by_race(
        operator if name is None else apply_to_athlete, only
    )


def athlete_profile(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Compute each athlete's start speed, top speed leading and following, early pace and pace instigation."""
    skated_laps = _apply_by_race(laps.skated_laps, spark, data_dir, name)
    return athletes.profiles(
        _load_results(spark, data_dir, name),
        tally_skated(skated_laps, ["starts", "speeds", "early"]),
    )


def athlete_vs_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each athlete's profile metrics with those of all athletes of the same gender."""
    return athletes.compare_to_field(
        Inputs(spark, data_dir).results, athlete_profile(spark, data_dir)
    )


def athlete_form_trends(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Detect whether each athlete got faster or slower across seasons, per event, using a rank-based test."""
    return trends.compute_form_trends(
        athletes.filter_named(
            _apply_by_race(laps.laptimes, spark, data_dir, name, is_individual())
        )
    )


def athlete_trend_report(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Build ten-bin histograms of each athlete's starts, passing laps and advancing places, per event."""
    races = athletes.filter_individual_races(_load_results(spark, data_dir, name))
    tallies = tally_skated(
        _apply_by_race(laps.skated_laps, spark, data_dir, name, is_individual()),
        ["starts", "moves"],
    )
    return charts.build_trend_report(races, tallies.starts, tallies.moves)


def races_per_athlete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank athletes by their number of individual races."""
    return athletes.rank_by_races(Inputs(spark, data_dir).results)


def athlete_season_bests(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Compute each athlete's best finish time per event and season, and their personal best progression."""
    results = _load_results(spark, data_dir, name)
    return finishes.compute_season_bests(results)


def fastest_laps_top25(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Return each athlete's 25 fastest laps in the lead and 25 fastest in the pack, with race details."""
    fastest_laps = athletes.get_fastest_laps(
        _apply_by_race(laps.laptimes, spark, data_dir, name)
    )
    return fastest_laps.select(
        "name",
        "role",
        "lap_rank",
        "laptime",
        "result_id",
        "lap",
        "season",
        "competition",
        "event",
    )


def pace_instigation_1500m(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Compute how much each athlete increases the pace when taking the lead early in a 1500m race."""

    def compute_1500m_laptimes(*tables: DataFrame) -> DataFrame:
        return laps.laptimes(*(df.filter("event = '1500m'") for df in tables))

    early_pace = athletes.compute_early_pace(
        _apply_by_race(compute_1500m_laptimes, spark, data_dir, name)
    )
    return early_pace.select("name", "passes", "matched", "speed_up")


def robust_start_times(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Compute each athlete's mean 500m start time, excluding outliers such as falls and timing errors."""
    return athletes.compute_robust_start_speeds(
        _apply_by_race(laps.first_laps, spark, data_dir, name)
    )


def first_lap_position_hist(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Compute the distribution of each athlete's position after lap 1, per event and overall."""
    positions = charts.first_lap_positions(
        _apply_by_race(laps.first_laps, spark, data_dir, name)
    )
    return discrete_histogram(charts.with_all_events(positions), ["name", "event"])


def half_lap_500m_hist(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Compute the distribution of each athlete's 500m start times."""
    return histogram(
        charts.half_lap_times(_apply_by_race(laps.first_laps, spark, data_dir, name)),
        ["name"],
    )


def start_performance_500m(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Compute the distribution of each athlete's position after the 500m start, per start lane."""
    positions = charts.positions_by_lane(
        _apply_by_race(laps.first_laps, spark, data_dir, name)
    )
    return histogram(positions, ["name", "subgroup"]).withColumnRenamed(
        "subgroup", "start_pos"
    )


def likely_lap_to_pass(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Compute a histogram of laps per athlete, event and position change. 'All' includes relays and long races."""
    passing_laps = charts.with_all_events(
        charts.passing_laps(_apply_by_race(laps.laptimes, spark, data_dir, name))
    )
    return histogram(passing_laps, ["name", "event", "subgroup"]).withColumnRenamed(
        "subgroup", "position_change"
    )


def advancing_place_hist(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Compute the distribution of the places in which each athlete advances, per event and overall."""
    results = _load_results(spark, data_dir, name)
    return histogram(
        charts.with_all_events(charts.advancing_places(results)), ["name", "event"]
    )
