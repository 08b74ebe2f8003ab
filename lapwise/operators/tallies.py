"""Per-athlete lap aggregates for profiles and charts, computed in a single pass."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.domain import LAP_MEASURES, RACE_KEY
from lapwise.functions.exact import TICKS_PER_UNIT, to_ticks
from lapwise.operators import laps
from lapwise.operators.relational import compute_task_count, with_default_weight
from lapwise.sources.workspace import materialize, materialize_compactly

# The laps of a 1500m race in which the early pace is set; lap 1 is a half lap.
IS_EARLY_LAP = "lap BETWEEN 2 AND 4"

# Target number of results per task. A name with more results is a hot key and is aggregated across multiple tasks.
RESULTS_PER_TASK = 50_000
_MAX_SHARED_NAMES = 2_000

_RACE_KEY_JSON = f"to_json(struct({', '.join(RACE_KEY)}))"
_COLUMNS = ("event", "race_key", "start_pos", "lap", *LAP_MEASURES)


def _identity_mapping(*columns: str) -> dict[str, str]:
    return {column: column for column in columns}


# Maps each tally to a SQL predicate selecting its laps and to its column projections. All other columns are null.
_TALLY_SPECS = {
    "starts": (
        "is_start",
        _identity_mapping("event", "lap_end_position")
        | {
            column: f"if(event = '500m', {column}, NULL)"
            for column in ("start_pos", "laptime")
        },
    ),
    "speeds": (
        "is_timed",
        {"laptime": "laptime", "lap_end_position": "if(lap_end_position = 1, 1, NULL)"},
    ),
    "moves": ("is_timed", _identity_mapping("event", "lap", "position_change")),
    "early": (
        f"is_timed AND event = '1500m' AND {IS_EARLY_LAP}",
        _identity_mapping("event", "lap", *LAP_MEASURES) | {"race_key": _RACE_KEY_JSON},
    ),
}


class LapTallies(NamedTuple):
    """Laps grouped by ``name`` and tally-specific columns, with their count ``n`` and minimum ``result_id``.

    ``early`` holds the output of ``paced_laps``.
    """

    starts: DataFrame
    speeds: DataFrame
    moves: DataFrame
    early: DataFrame


def paced_laps(laptimes: DataFrame) -> DataFrame:
    """Count the 1500m laps of named athletes as ``n`` and add pace metrics for the early laps.

    ``led_time`` is the time of a lap started and ended in the lead, ``is_pass`` flags a pass into the lead, and
    ``gain`` is the time gained on such a lap relative to the previous one.
    """
    race_key_sql = (
        "race_key"
        if "race_key" in laptimes.columns
        else f"struct({', '.join(RACE_KEY)})"
    )
    early_lap_sql = f"""if({IS_EARLY_LAP}, struct(
        {race_key_sql} AS race_key,
        lap,
        laptime,
        lap_start_position > 1 AND lap_end_position = 1 AS is_pass,
        lap_start_position = 1 AND lap_end_position = 1 AS is_led
    ), NULL) AS early_lap"""
    # Aggregate duplicates before the window, reducing an athlete's race to one row per lane and lap.
    lap_counts = (
        with_default_weight(laptimes)
        .filter("name IS NOT NULL AND event = '1500m'")
        .groupBy("name", F.expr(early_lap_sql))
        .agg(F.expr("sum(n) AS n"), F.expr("min(result_id) AS result_id"))
        .select("name", "early_lap.*", "n", "result_id")
    )
    previous_laptime = F.expr(
        "min_by(laptime, result_id) "
        "OVER (PARTITION BY name, race_key ORDER BY lap RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    )
    gain = F.when(
        F.col("is_pass"),
        (to_ticks(previous_laptime) - to_ticks(F.col("laptime"))) / TICKS_PER_UNIT,
    )
    return lap_counts.withColumns(
        {"gain": gain, "led_time": F.expr("if(is_led, laptime, NULL)")}
    )


def result_laps(results: DataFrame, splits: DataFrame) -> DataFrame:
    """Join named results to their laps, packed by ``laps.pack_laps``. Only the 1500m keeps the full race key, for early pace."""
    joined = laps.pack_laps(
        laps.with_laps(results.filter("name IS NOT NULL"), splits, laps.TIMING_CELLS)
    )
    race_key_exprs = (
        f"if(event = '1500m', {column}, NULL) AS {column}"
        for column in RACE_KEY
        if column != "event"
    )
    return joined.selectExpr(
        "result_id",
        "name",
        "event",
        *race_key_exprs,
        "start_pos",
        "place",
        "qual",
        "laps",
    )


class AthletePartitioner:
    """Partitions results by athlete before they are exploded into laps, so that laps aggregate without a shuffle."""

    def __init__(self, results: DataFrame):
        num_results = results.count()
        self.tasks = compute_task_count(
            results.sparkSession, num_results, RESULTS_PER_TASK
        )
        hot_names = (
            results.groupBy("name")
            .count()
            .filter(f"count > {RESULTS_PER_TASK}")
            .orderBy(F.desc("count"))
        )
        self._frequent = (
            [row.name for row in hot_names.take(_MAX_SHARED_NAMES)]
            if num_results > RESULTS_PER_TASK
            else []
        )

    def counted(
        self,
        df: DataFrame,
        aggregate_fn: Callable[[DataFrame], DataFrame],
        partition_key: str = "name",
    ) -> DataFrame:
        """Apply ``aggregate_fn`` to named rows. It must group by the name and ``partition_key``, a function of the name.

        Hot names are not repartitioned. They are pre-aggregated in place, and only their partial counts are shuffled.
        """
        is_hot_name = F.col("name").isin(self._frequent)
        regular_counts = aggregate_fn(
            df.filter(~is_hot_name).repartition(self.tasks, partition_key)
        )
        return (
            regular_counts.unionByName(aggregate_fn(df.filter(is_hot_name)))
            if self._frequent
            else regular_counts
        )


def _with_lap_flags(skated_laps: DataFrame) -> DataFrame:
    return skated_laps.withColumns(
        {"is_start": F.col("lap") == 1, "is_timed": laps.is_plausible()}
    )


def get_flagged_laps(packed_results: DataFrame) -> DataFrame:
    """Explode ``result_laps`` rows into skated laps with ``is_start`` and ``is_timed`` flags."""
    return _with_lap_flags(laps.explode_laps(laps.unpack_laps(packed_results)))


def explode_tally_rows(
    flagged_laps: DataFrame, tally_names: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Emit one row per lap and requested tally that it matches. ``tally`` is the field index in ``LapTallies``."""
    indexed_specs = list(enumerate(_TALLY_SPECS.items()))

    def projection_sql(column: str) -> str:
        cases = (
            f"WHEN {index} THEN {projections[column]}"
            for index, (_, (_, projections)) in indexed_specs
            if column in projections
        )
        return f"CASE tally {' '.join(cases)} END AS {column}"

    tally_indexes_sql = ", ".join(
        f"if({predicate}, {index}, NULL)"
        for index, (name, (predicate, _)) in indexed_specs
        if name in tally_names
    )
    return (
        flagged_laps.filter("name IS NOT NULL")
        .selectExpr("*", f"explode(array({tally_indexes_sql})) AS tally")
        .filter("tally IS NOT NULL")
        .selectExpr("tally", "name", *passthrough_cols, *map(projection_sql, _COLUMNS))
    )


def _aggregate_counts(flagged_laps: DataFrame, tally_names: Sequence[str]) -> DataFrame:
    grouped = explode_tally_rows(flagged_laps, tally_names, "result_id").groupBy(
        "tally", "name", *_COLUMNS
    )
    return grouped.agg(F.expr("count(*) AS n"), F.expr("min(result_id) AS result_id"))


def _to_lap_tallies(counts: DataFrame) -> LapTallies:
    counts = materialize_compactly(counts, "lap-tallies")
    tallies = LapTallies(
        **{
            name: counts.filter(F.col("tally") == index)
            for index, name in enumerate(_TALLY_SPECS)
        }
    )
    return tallies._replace(early=paced_laps(tallies.early))


def tally_laps(
    results: DataFrame,
    splits: DataFrame,
    tally_names: Sequence[str] = LapTallies._fields,
) -> LapTallies:
    """Compute the tallies from a single join of results and splits. Those not in ``tally_names`` are empty."""
    return tally_results(result_laps(results, splits), tally_names)


def tally_results(
    results: DataFrame, tally_names: Sequence[str] = LapTallies._fields
) -> LapTallies:
    """Compute the tallies from ``result_laps`` rows. Each athlete's counts are co-located, and no laps are shuffled."""
    packed_results = materialize(results, "result-laps")
    return _to_lap_tallies(
        AthletePartitioner(packed_results).counted(
            packed_results,
            lambda df: _aggregate_counts(get_flagged_laps(df), tally_names),
        )
    )


def tally_skated(
    skated_laps: DataFrame, tally_names: Sequence[str] = LapTallies._fields
) -> LapTallies:
    """Compute the tallies from ``laps.skated_laps`` rows."""
    return _to_lap_tallies(_aggregate_counts(_with_lap_flags(skated_laps), tally_names))


def tally_published(combined: DataFrame, laptimes: DataFrame) -> LapTallies:
    """Compute the tallies from the two tables of a published dataset.

    Laps are not pre-aggregated. Few lap times repeat, so grouping would shuffle nearly every lap, whereas the downstream
    statistics and charts reduce them map-side. Only the early laps, which are compared with each other, are repartitioned.
    """
    races = combined.filter("name IS NOT NULL")
    is_early = f"event = '1500m' AND {IS_EARLY_LAP}"
    first_laps = races.selectExpr(
        "result_id",
        "name",
        "event",
        "start_pos",
        "lap_1_laptime AS laptime",
        "lap_1_position AS lap_end_position",
    )
    timed_laps = laptimes.filter("name IS NOT NULL").selectExpr(
        "result_id",
        "name",
        "event",
        "lap",
        *LAP_MEASURES,
        f"if({is_early}, {_RACE_KEY_JSON}, NULL) AS race_key",
    )
    timed_laps = with_default_weight(
        materialize_compactly(timed_laps, "published-laps")
    )
    early_laps = AthletePartitioner(races).counted(
        timed_laps.filter(is_early), paced_laps
    )
    return LapTallies(
        starts=with_default_weight(first_laps),
        speeds=timed_laps,
        moves=timed_laps,
        early=early_laps,
    )
