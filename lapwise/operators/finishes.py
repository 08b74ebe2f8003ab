"""Season bests and reconciliation of finish times against lap splits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.domain import LAP_METRES
from lapwise.functions.exact import TICKS_PER_UNIT, to_ticks
from lapwise.functions.numbers import whole_number
from lapwise.functions.times import elapsed_seconds, parse_finish_seconds
from lapwise.operators import laps
from lapwise.operators.athletes import filter_individual_races
from lapwise.operators.merging import latest_scrapes
from lapwise.operators.quantiles import exact_quantiles, value_counts
from lapwise.operators.relational import with_columns_once
from lapwise.sources.workspace import materialize

# Allowed difference in seconds between the photo finish and the lap timer, which are separate systems.
FINISH_TOLERANCE = 0.1

# Plausible finish time bounds, as multiples of the event median. Record times are about an eighth below
# the median, and a fall rarely results in double the median.
FASTEST_SHARE, SLOWEST_SHARE = 0.75, 3

# Expected lap count, derived from the distance prefix of the event name; null if there is no such prefix.
_FULL_LAPS = (
    f"ceil(try_cast(regexp_extract(event, '^([0-9]+)m', 1) AS INT) / {LAP_METRES})"
)


def _get_timed_finishes(results: DataFrame) -> DataFrame:
    """Return the results that have a numeric place and a positive ``finish_time``, parsed to seconds."""
    placed_results = results.filter(whole_number(F.col("place")) >= 1)
    return with_columns_once(
        placed_results, finish_time=parse_finish_seconds(F.col("results"))
    ).filter("finish_time > 0")


def compute_season_bests(results: DataFrame) -> DataFrame:
    """Compute the ``season_best`` and running ``personal_best`` per athlete, individual event and season.

    Uses only the latest scrape of each race and counts duplicate rows once. ``timed_races`` counts plausible
    times and ``implausible_times`` counts excluded ones; a season with no plausible times has a null best.
    ``improvement`` is the reduction in the personal best that season, or null if there is no earlier best.
    """
    finishes = _get_timed_finishes(filter_individual_races(latest_scrapes(results)))
    times = materialize(
        finishes.select(
            "name", "event", "season", to_ticks(F.col("finish_time")).alias("value")
        ),
        "times",
    )
    medians = exact_quantiles(
        value_counts(times, ["event"]), ["event"], {"median": 0.5}
    )
    prior_seasons_window = "PARTITION BY name, event ORDER BY season ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    # Safe to broadcast: there is one median for each of the three individual events.
    return (
        times.join(F.broadcast(medians), "event")
        .withColumn(
            "believable",
            F.expr(
                f"value BETWEEN {FASTEST_SHARE} * median AND {SLOWEST_SHARE} * median"
            ),
        )
        .groupBy("name", "event", "season")
        .agg(
            F.expr("count_if(believable) AS timed_races"),
            F.expr("count_if(NOT believable) AS implausible_times"),
            F.expr("min(if(believable, value, NULL)) AS best"),
        )
        .withColumn("earlier", F.expr(f"min(best) OVER ({prior_seasons_window})"))
        .selectExpr(
            "* EXCEPT (best, earlier)",
            f"best / {TICKS_PER_UNIT}D AS season_best",
            f"least(best, earlier) / {TICKS_PER_UNIT}D AS personal_best",
            f"(earlier - least(best, earlier)) / {TICKS_PER_UNIT}D AS improvement",
        )
    )


def contradicted_finishes(results: DataFrame, splits: DataFrame) -> DataFrame:
    """Return results from any event whose finish time does not match their lane's elapsed time on the ``last_lap``.

    ``finding`` is 'splits_cut_short' if the splits end before both the full race distance and the finish time.
    Otherwise it is 'contradiction': either a time is wrong, or the result was joined to another athlete's laps
    because of an incorrect lane or a race key collision.
    """
    finishes = laps.last_laps(_get_timed_finishes(results), splits)
    gap_ticks = to_ticks(F.col("finish_time")) - to_ticks(F.col("last_elapsed"))
    return (
        with_columns_once(finishes, last_elapsed=elapsed_seconds(F.col("elapsed_text")))
        .filter(F.abs(gap_ticks) > to_ticks(F.lit(FINISH_TOLERANCE)))
        .withColumn("gap", gap_ticks / TICKS_PER_UNIT)
        .selectExpr(
            *(
                "result_id",
                "name",
                "event",
                "start_pos",
                "finish_time",
                "last_lap",
                "last_elapsed",
                "gap",
            ),
            f"if(last_lap < {_FULL_LAPS} AND gap > 0, 'splits_cut_short', 'contradiction') AS finding",
        )
    )
