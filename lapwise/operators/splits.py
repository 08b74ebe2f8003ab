"""Operators on the splits table: unpivoting, data quality checks and reconciliation with the results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.domain import IMPLAUSIBLE_LAPTIME, MAX_LANES, RACE_KEY
from lapwise.functions.events import is_full_lap
from lapwise.functions.exact import TICKS_PER_UNIT, to_ticks
from lapwise.functions.numbers import (
    number,
    recorded_position,
    recorded_seconds,
    whole_number,
)
from lapwise.functions.times import elapsed_seconds
from lapwise.operators.laps import (
    HAS_RACE_KEY,
    has_skewed_race,
    deduplicate_split_lines,
    with_typed_cells,
)
from lapwise.operators.relational import lookup_join, with_columns_once

# Allowed difference in seconds between a lap time and the elapsed-time delta; both are rounded on the page.
TIME_TOLERANCE = 0.02

# Losing this many seconds to the pack within one lap indicates a fall or a collision.
INCIDENT_SECONDS = 3
MIN_PACK_SIZE = 3


def _standing(splits: DataFrame) -> DataFrame:
    return deduplicate_split_lines(splits, has_skewed_race(splits))


def _explode_occupied_lanes(lines: DataFrame) -> DataFrame:
    """Return one row per line and lane that has at least one non-null cell, with the three raw cell values."""
    return (
        lines.selectExpr("*", f"explode(sequence(1, {MAX_LANES})) AS start_pos")
        .selectExpr(
            "*",
            "line.split_id",
            "line.position[start_pos - 1] AS position_text",
            "line.lap_time[start_pos - 1] AS lap_text",
            "line.elapsed_time[start_pos - 1] AS elapsed_text",
        )
        .filter("coalesce(position_text, lap_text, elapsed_text) IS NOT NULL")
    )


def unpivot_splits(splits: DataFrame) -> DataFrame:
    """Return one row per deduplicated split line and occupied lane, with the raw and parsed cell values."""
    raw_cells = _explode_occupied_lanes(_standing(splits)).select(
        "split_id",
        *RACE_KEY,
        "lap",
        "start_pos",
        "position_text",
        "lap_text",
        "elapsed_text",
    )
    return with_typed_cells(raw_cells)


def _with_previous_elapsed(splits: DataFrame) -> DataFrame:
    """Deduplicate split lines and add the elapsed times of ``lap - 1``, by emitting each line for the next lap too."""
    race_keys = ["race_hash", "stray_id", *RACE_KEY]
    return (
        _standing(splits)
        .selectExpr("*", "explode(array(0L, 1L)) AS ahead")
        .selectExpr(
            *race_keys,
            "lap + ahead AS lap",
            "if(ahead = 0, line, NULL) AS line",
            "if(ahead = 1, line.elapsed_time, NULL) AS elapsed_before",
        )
        .groupBy(race_keys[0], "lap", *race_keys[1:])
        .agg(
            F.expr("any_value(line, true) AS line"),
            F.expr("any_value(elapsed_before, true) AS elapsed_before"),
        )
        .filter("line IS NOT NULL")
    )


def _compute_lane_timings(lines: DataFrame) -> DataFrame:
    """Return each occupied lane's lap time in ticks, both as ``recorded`` and from elapsed times (``by_clock``)."""
    lanes = _explode_occupied_lanes(lines).withColumn(
        "before_text", F.expr("elapsed_before[start_pos - 1]")
    )
    previous_elapsed = F.when(F.col("lap") == 1, 0.0).otherwise(
        elapsed_seconds(F.col("before_text"))
    )
    return with_columns_once(
        lanes,
        recorded=to_ticks(recorded_seconds(F.col("lap_text"))),
        by_clock=to_ticks(elapsed_seconds(F.col("elapsed_text")))
        - to_ticks(previous_elapsed),
    )


def find_split_faults(splits: DataFrame) -> DataFrame:
    """Return one row per failed data quality check for each lane of the deduplicated split lines.

    ``bad_position`` and ``bad_laptime`` are unparseable cells, ``shared_position`` is a position duplicated
    in another lane, and ``time_mismatch`` is a lap time that is inconsistent with the elapsed times.
    """
    lines = with_columns_once(
        _with_previous_elapsed(splits),
        positions=F.transform("line.position", recorded_position),
    )
    cells = _compute_lane_timings(lines).withColumn(
        "held", F.expr("positions[start_pos - 1]")
    )
    position_text = F.col("position_text")
    lap_text = F.col("lap_text")
    # Only cells that parsed to null are parsed again, to distinguish a zero from unparseable text.
    checks = {
        "bad_position": F.expr("held IS NULL AND position_text IS NOT NULL")
        & whole_number(position_text).isNull(),
        "bad_laptime": F.expr("recorded IS NULL AND lap_text IS NOT NULL")
        & number(lap_text).isNull(),
        "shared_position": F.expr(
            f"held IS NOT NULL AND size(array_remove(positions, held)) < {MAX_LANES - 1}"
        ),
        "time_mismatch": F.expr("abs(by_clock - recorded)")
        > to_ticks(F.lit(TIME_TOLERANCE)),
    }
    return (
        with_columns_once(cells, **checks)
        .filter(" OR ".join(checks))
        .unpivot(["split_id", "start_pos", "lap"], list(checks), "fault", "found")
        .filter("found")
        .selectExpr("split_id", "start_pos", "fault", "int(lap) AS lap")
    )


def recovered_laptimes(splits: DataFrame) -> DataFrame:
    """Return the full laps whose recorded time is unusable but whose elapsed times give a plausible ``laptime``."""
    threshold_ticks = to_ticks(F.lit(IMPLAUSIBLE_LAPTIME))
    recorded = F.col("recorded")
    reason = F.when(recorded.isNull(), "missing").when(
        recorded <= threshold_ticks, "implausible"
    )
    return (
        _compute_lane_timings(_with_previous_elapsed(splits))
        .withColumns({"reason": reason, "laptime": F.col("by_clock") / TICKS_PER_UNIT})
        .filter(
            is_full_lap()
            & (F.col("by_clock") > threshold_ticks)
            & F.col("reason").isNotNull()
        )
        .selectExpr(
            "split_id", "start_pos", "int(lap) AS lap", "lap_text", "reason", "laptime"
        )
    )


def detect_incidents(results: DataFrame, splits: DataFrame) -> DataFrame:
    """Return the laps where an athlete was at least ``INCIDENT_SECONDS`` slower than the pack median, implying a fall.

    The pack is everyone with a time on the same split line, so slow tactical laps are not flagged.
    """
    lines = _standing(splits.filter(HAS_RACE_KEY))
    lines = with_columns_once(
        lines,
        times=F.transform(
            "line.lap_time", lambda text: to_ticks(recorded_seconds(text))
        ),
    )
    slow_lanes = (
        with_columns_once(lines, pack=F.expr("sort_array(array_compact(times))"))
        .filter(f"size(pack) >= {MIN_PACK_SIZE}")
        .withColumn(
            "usual",
            F.expr(
                "(get(pack, int((size(pack) - 1) / 2)) + get(pack, int(size(pack) / 2))) / 2"
            ),
        )
        .selectExpr(*RACE_KEY, "lap", "usual", "posexplode(times) AS (lane_index, own)")
        .filter(f"own - usual >= {INCIDENT_SECONDS * TICKS_PER_UNIT}D")
        .withColumn("start_pos", F.expr("lane_index + 1"))
    )
    return lookup_join(results, slow_lanes, [*RACE_KEY, "start_pos"]).selectExpr(
        "result_id",
        "lap",
        "name",
        "event",
        "place",
        f"own / {TICKS_PER_UNIT}D AS laptime",
        f"(own - usual) / {TICKS_PER_UNIT}D AS seconds_lost",
    )


def compute_split_coverage(results: DataFrame, splits: DataFrame) -> DataFrame:
    """Return one row per race in either table, with its row counts and the ``status`` of its splits."""
    race_rows = results.selectExpr(*RACE_KEY, "int(NULL) AS lap").unionByName(
        splits.select(*RACE_KEY, "lap")
    )
    status_sql = """CASE
        WHEN result_rows = 0 THEN 'no_results'
        WHEN laps = 0 THEN 'no_splits'
        WHEN laps = 1 THEN 'single_lap'
        WHEN first_lap != 1 OR last_lap != laps THEN 'gaps'
        ELSE 'complete'
    END AS status"""
    return (
        race_rows.filter(HAS_RACE_KEY)
        .groupBy(*RACE_KEY)
        .agg(
            F.expr("count_if(lap IS NULL) AS result_rows"),
            F.expr("count(lap) AS split_rows"),
            F.expr("count(DISTINCT lap) AS laps"),
            F.expr("min(lap) AS first_lap"),
            F.expr("max(lap) AS last_lap"),
        )
        .selectExpr(
            *RACE_KEY, "result_rows", "split_rows", "laps", "last_lap", status_sql
        )
    )
