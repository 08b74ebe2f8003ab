"""Build the data for the athlete charts.

All charts share one schema (``name``, ``event``, ``subgroup``, ``value`` and its count ``n``), so they
can be unioned and binned together.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.domain import ADVANCING_MARKS, ALL_EVENTS
from lapwise.functions.events import is_individual
from lapwise.functions.numbers import whole_number
from lapwise.operators.athletes import filter_named
from lapwise.operators.histograms import histogram
from lapwise.operators.relational import union_all, with_default_weight

CHART_KEY = ("name", "chart", "event", "subgroup")

# A half lap of this many seconds or more indicates a fall or a timing error.
SLOW_HALF_LAP_SECONDS = 9

TREND_BINS = 10


def _select_chart_values(
    df: DataFrame, value: Column, subgroup: str = "0"
) -> DataFrame:
    return with_default_weight(filter_named(df)).select(
        "name", "event", F.expr(f"{subgroup} AS subgroup"), value.alias("value"), "n"
    )


def first_lap_positions(first_laps: DataFrame) -> DataFrame:
    """Return the positions after the first lap of individual races."""
    return _select_chart_values(
        first_laps.filter(is_individual()), F.col("lap_end_position")
    )


def half_lap_times(first_laps: DataFrame) -> DataFrame:
    """Return the opening half-lap times of the 500m, excluding falls."""
    return _select_chart_values(
        first_laps.filter(f"event = '500m' AND laptime < {SLOW_HALF_LAP_SECONDS}"),
        F.col("laptime"),
    )


def positions_by_lane(first_laps: DataFrame) -> DataFrame:
    """Return the positions after the opening half lap of the 500m, with the start lane as the subgroup."""
    return _select_chart_values(
        first_laps.filter("event = '500m'"), F.col("lap_end_position"), "start_pos"
    )


def passing_laps(laptimes: DataFrame) -> DataFrame:
    """Return lap numbers for all events, with the number of positions gained on the lap as the subgroup."""
    return _select_chart_values(
        laptimes.filter("position_change IS NOT NULL"), F.col("lap"), "position_change"
    )


def advancing_places(results: DataFrame) -> DataFrame:
    """Return the finishing places of athletes who advanced in individual races."""
    advanced = results.filter(is_individual() & F.col("qual").isin(*ADVANCING_MARKS))
    return _select_chart_values(advanced, whole_number(F.col("place")))


def with_all_events(chart_df: DataFrame) -> DataFrame:
    """Emit each row under the 'All' rollup event, and also under its own event if that is an individual one."""
    all_events = F.lit(ALL_EVENTS)
    events = F.when(is_individual(), F.array("event", all_events)).otherwise(
        F.array(all_events)
    )
    return chart_df.withColumn("event", F.explode(events))


def union_charts(charts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the data of several charts, tagging each row with its ``chart`` name."""
    return union_all(
        chart_df.withColumn("chart", F.lit(chart_name))
        for chart_name, chart_df in charts.items()
    )


def build_trend_report(
    results: DataFrame, first_laps: DataFrame, laptimes: DataFrame
) -> DataFrame:
    """Build ten-bin histograms of all five charts for each athlete and individual event."""
    charts = {
        "first_lap": first_lap_positions(first_laps),
        "start_time": half_lap_times(first_laps),
        "start_lane": positions_by_lane(first_laps),
        "advancing": advancing_places(results),
        "pass_lap": passing_laps(laptimes.filter(is_individual())),
    }
    return histogram(union_charts(charts), CHART_KEY, TREND_BINS)
