"""Batch operators for the athlete dashboard: filter options, request resolution and metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.domain import ALL_EVENTS, RACE_KEY
from lapwise.operators import charts
from lapwise.operators.athletes import (
    PROFILE_METRICS,
    filter_individual_races,
    profiles,
)
from lapwise.operators.histograms import discrete_histogram, histogram
from lapwise.operators.relational import broadcast_if_small, lookup_join, union_all
from lapwise.operators.tallies import LapTallies
from lapwise.sources.workspace import (
    run_concurrently,
    materialize,
    materialize_compactly,
)

DEFAULT_DATASET = "full"

# Dashboard filters and the defaults used when a requested value is not available.
DEFAULT_CHOICES = {"event": ALL_EVENTS, "start_pos": 1, "position_change": 1}
SELECTION_KEY = ("name", *DEFAULT_CHOICES)

OPTION_KEY = ("name", "list_name", "option_value")

# Columns that identify a chart view, independent of the athlete.
_VIEW_KEY = ["chart", "event", "subgroup"]

# SQL expressions that derive each panel's event and subgroup from a selection.
_PANELS = {
    "figures": (f"'{ALL_EVENTS}'", "0"),
    "first_lap_position_hist": ("event", "0"),
    "half_lap_500m_hist": ("'500m'", "0"),
    "start_performance_500m": ("'500m'", "start_pos"),
    "likely_lap_to_pass": ("event", "position_change"),
    "advancing_place_hist": ("event", "0"),
}


def filter_by_athletes(df: DataFrame, athletes: DataFrame) -> DataFrame:
    """Return the rows whose ``name`` appears in ``athletes``."""
    return lookup_join(df, athletes.select("name").distinct(), ["name"], "left_semi")


def options(results: DataFrame, laptimes: DataFrame | None = None) -> DataFrame:
    """Return each athlete's distinct events, start lanes and, if ``laptimes`` is given, position changes.

    Sorting by ``first_seen`` orders the options by first appearance, with 'All' after the actual events.
    """
    option_rows = filter_individual_races(results).selectExpr(
        "name",
        "result_id",
        "0 AS lap",
        f"stack(3, 'event', event, 'event', '{ALL_EVENTS}', 'start_pos', string(start_pos)) "
        "AS (list_name, option_value)",
    )
    if laptimes is not None:
        position_changes = laptimes.selectExpr(
            "name",
            "result_id",
            "lap",
            "'position_change' AS list_name",
            "string(position_change) AS option_value",
        )
        option_rows = option_rows.unionByName(position_changes)
    first_seen_sql = f"struct(option_value <=> '{ALL_EVENTS}', min(struct(result_id, lap))) AS first_seen"
    return option_rows.groupBy(*OPTION_KEY).agg(F.expr(first_seen_sql))


def build_choice_lists(athlete_options: DataFrame) -> DataFrame:
    """Number the entries of each list from ``options``, excluding names with no individual races."""
    option_no_sql = "row_number() OVER (PARTITION BY name, list_name ORDER BY first_seen) AS option_no"
    return (
        athlete_options.selectExpr(
            "*", "bool_or(list_name = 'event') OVER (PARTITION BY name) AS is_athlete"
        )
        .filter("is_athlete")
        .selectExpr("name", "list_name", option_no_sql, "option_value")
    )


def resolve_requests(
    requests: DataFrame, athlete_options: DataFrame, featured: DataFrame
) -> DataFrame:
    """Return one row per request with its effective choices and whether the athlete is ``found`` in the dataset.

    Each request expands to five lookups against a single options table: whether the athlete is featured,
    whether they have raced, and whether each of the three choices is available for them.
    """
    lookup_exprs = [
        "'featured', 'dataset', 'light'",
        f"'raced', 'event', '{ALL_EVENTS}'",
        *(f"'{choice}', '{choice}', string({choice})" for choice in DEFAULT_CHOICES),
    ]
    lookups = requests.selectExpr(
        "request_id",
        f"coalesce(dataset, '{DEFAULT_DATASET}') AS dataset",
        *SELECTION_KEY,
        f"stack({len(lookup_exprs)}, {', '.join(lookup_exprs)}) AS (question, list_name, option_value)",
    )
    light_options = featured.selectExpr(
        "name", "'dataset' AS list_name", "'light' AS option_value"
    )
    available_options = (
        athlete_options.select(*OPTION_KEY)
        .unionByName(light_options)
        .withColumn("offered", F.lit(True))
    )

    def has_match_sql(lookup_name: str) -> str:
        return f"count_if(offered AND question = '{lookup_name}') > 0"

    return (
        lookup_join(lookups, available_options, OPTION_KEY, "left")
        .groupBy("request_id", "dataset", *SELECTION_KEY)
        .agg(
            F.expr(
                f"{has_match_sql('raced')} AND (dataset = 'full' OR dataset = 'light' AND {has_match_sql('featured')}) AS found"
            ),
            *(
                F.expr(f"{has_match_sql(choice)} AS has_{choice}")
                for choice in DEFAULT_CHOICES
            ),
        )
        .selectExpr(
            "request_id",
            "name",
            "dataset",
            "found",
            *(
                f"if(found, if(has_{choice}, {choice}, {default!r}), NULL) AS {choice}"
                for choice, default in DEFAULT_CHOICES.items()
            ),
        )
    )


def compute_metrics_long(results: DataFrame, tallies: LapTallies) -> DataFrame:
    """Unpivot athlete profiles to one row per athlete and metric, with ``metric`` and ``value`` columns."""
    return profiles(results, tallies).unpivot(
        "name", PROFILE_METRICS, "metric", "value"
    )


def _metrics_as_bins(results: DataFrame, tallies: LapTallies) -> DataFrame:
    """Add constant chart and bin columns to ``compute_metrics_long`` so it can be unioned with chart bins."""
    constant_cols = (
        "'figures' AS chart",
        f"'{ALL_EVENTS}' AS event",
        "0 AS subgroup",
        "0 AS bin",
    )
    return compute_metrics_long(results, tallies).selectExpr("*", *constant_cols)


def _compute_chart_bins(
    results: DataFrame, tallies: LapTallies, panels: DataFrame
) -> DataFrame:
    """Return one row per bin for only the charts in ``panels``. Unrequested views are dropped before the shuffle."""
    views = broadcast_if_small(
        materialize(panels.select(*_VIEW_KEY).distinct(), "chart-views"), 64
    )

    def filter_requested(chart_inputs: dict[str, DataFrame]) -> DataFrame:
        view_rows = charts.union_charts(chart_inputs).join(
            views, _VIEW_KEY, "left_semi"
        )
        return view_rows.join(panels, list(charts.CHART_KEY), "left_semi")

    count_charts = {
        "half_lap_500m_hist": charts.half_lap_times(tallies.starts),
        "start_performance_500m": charts.positions_by_lane(tallies.starts),
        "likely_lap_to_pass": charts.with_all_events(
            charts.passing_laps(tallies.moves)
        ),
        "advancing_place_hist": charts.with_all_events(
            charts.advancing_places(results)
        ),
    }
    probability_charts = {
        "first_lap_position_hist": charts.with_all_events(
            charts.first_lap_positions(tallies.starts)
        )
    }
    bin_cols = [*charts.CHART_KEY, "chart AS metric", "bin", "bin_start", "bin_end"]
    counts = histogram(filter_requested(count_charts), charts.CHART_KEY).selectExpr(
        *bin_cols, "double(n) AS value"
    )
    probabilities = discrete_histogram(
        filter_requested(probability_charts), charts.CHART_KEY
    ).selectExpr(*bin_cols, "probability AS value")
    return counts.unionByName(probabilities)


def _get_requested_panels(resolved_requests: DataFrame) -> DataFrame:
    """Return one row per distinct ``selection`` and dashboard panel."""
    stack_args = ", ".join(
        f"'{chart}', {event}, {subgroup}"
        for chart, (event, subgroup) in _PANELS.items()
    )
    return (
        resolved_requests.filter("found")
        .groupBy(*SELECTION_KEY)
        .agg(F.expr("count(*) AS requests"))
        .selectExpr(
            "struct(*) AS selection",
            "name",
            f"stack({len(_PANELS)}, {stack_args}) AS (chart, event, subgroup)",
        )
    )


def build_dashboards(
    requests: DataFrame, results: DataFrame, tallies: LapTallies, featured: DataFrame
) -> DataFrame:
    """Compute the ten dashboard metrics for each distinct selection, with its request count in ``requests``."""

    def build_requested_charts() -> tuple[DataFrame, DataFrame]:
        resolved_requests = resolve_requests(
            requests, options(results, tallies.moves), featured
        )
        panels = materialize_compactly(
            _get_requested_panels(resolved_requests), "panels"
        )
        return panels, materialize(
            _compute_chart_bins(results, tallies, panels), "chart-bins"
        )

    steps = [
        build_requested_charts,
        lambda: materialize(_metrics_as_bins(results, tallies), "figures"),
    ]
    (requested_panels, chart_bins), profile_metrics = run_concurrently(
        requests.sparkSession, steps
    )
    dashboards = union_all([profile_metrics, chart_bins]).join(
        requested_panels, list(charts.CHART_KEY)
    )
    return dashboards.select(
        "selection.*", "metric", "bin", "bin_start", "bin_end", "value"
    )


def build_all_dashboards(
    races: DataFrame, tallies: LapTallies, **choices: str | int
) -> DataFrame:
    """Compute the ten metrics for every athlete in ``races`` using ``choices``, defaulted as in ``resolve_requests``."""
    choice_cols = {
        choice: F.lit(value) for choice, value in (DEFAULT_CHOICES | choices).items()
    }
    requests = (
        races.selectExpr("0 AS request_id", "string(NULL) AS dataset", "name")
        .distinct()
        .withColumns(choice_cols)
    )
    return build_dashboards(requests, races, tallies, featured=races.limit(0)).drop(
        "requests"
    )


def get_selected_races(
    resolved_requests: DataFrame, results: DataFrame, laptimes: DataFrame
) -> DataFrame:
    """Return the results for each requested athlete and event, with ``laps`` and ``laptimes`` arrays."""
    selections = (
        resolved_requests.filter("found")
        .selectExpr("name", "event AS selected_event")
        .distinct()
    )
    races = filter_individual_races(results).selectExpr(
        "*", f"explode(array(event, '{ALL_EVENTS}')) AS selected_event"
    )
    laps_by_result = laptimes.groupBy("result_id").agg(
        F.expr("sort_array(collect_list(struct(lap, laptime))) AS timed")
    )
    return (
        lookup_join(races, selections, ["name", "selected_event"])
        .join(laps_by_result, "result_id", "left")
        .selectExpr(
            "selected_event",
            "result_id",
            "name",
            *RACE_KEY,
            "start_pos",
            "place",
            "qual",
            "coalesce(timed.lap, array()) AS laps",
            "coalesce(timed.laptime, array()) AS laptimes",
        )
    )
