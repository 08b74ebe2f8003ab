"""Join results to lap splits and reshape them: the base of nearly every analysis.

Splits have one line per race and lap, with three cells per start lane. The same rules apply
throughout: duplicate lines resolve to the lowest ``split_id``, a race key containing a null matches
nothing, and a race needs two distinct laps before its splits are used.

Each race is aggregated into a single row of at most 45 laps before it is joined to its results, so the
lap-level rows, the largest table, are never shuffled here. Normally that takes one shuffle of each
input, by race. If a key count detects a skewed race, its lines are deduplicated on the map side
first and its results are salted across many tasks, at the cost of two more shuffles. That count
is a small job that runs eagerly when an operator is called; the rest stays lazy. Tables that are
bucketed by race (``sources.buckets``) need neither the count nor any shuffle.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.domain import (
    SPLIT_METRICS,
    ELAPSED_TIME,
    EVENT_LAPS,
    IMPLAUSIBLE_LAPTIME,
    LANES,
    LAP_COLUMNS,
    LAP_TIME,
    MAX_LANES,
    MAX_LAPS,
    POSITION,
    RACE_KEY,
    lane_column,
    lap_column,
)
from lapwise.functions.events import is_full_lap, is_individual
from lapwise.functions.numbers import recorded_position, recorded_seconds
from lapwise.functions.text import concat_fields_sql, extract_field_sql, restored
from lapwise.operators.relational import (
    lookup_join,
    get_shuffle_partitions,
    union_all,
    with_columns_once,
)
from lapwise.sources.workspace import materialize

HAS_RACE_KEY = " AND ".join(f"{column} IS NOT NULL" for column in RACE_KEY)
HAS_LANE = f"start_pos BETWEEN 1 AND {MAX_LANES}"

# Putting the hash first lets sort-based aggregates and joins compare a single number.
RACE_HASH = f"xxhash64({', '.join(RACE_KEY)}) AS race_hash"
HASHED_RACE_KEY = ["race_hash", *RACE_KEY]

# A race is skewed if it has more rows than this, which is a hundred times the longest real one.
MAX_RACE_ROWS = 10_000
_RESULTS_PER_SALT = 250
_SALTS_PER_PARTITION = 16

_LANE_INDEX = f"if({HAS_LANE}, start_pos - 1, NULL) AS lane_index"
_HAS_USABLE_SPLITS = "laps_of_split_data > 1"
_POSITION_CHANGE = (
    "try_subtract(lap_start_position, lap_end_position) AS position_change"
)

# The cells required by ``explode_laps``.
TIMING_CELLS = (POSITION, LAP_TIME)

_CELL_PARSERS = {
    POSITION: recorded_position,
    LAP_TIME: recorded_seconds,
    ELAPSED_TIME: restored,
}


def _line_sql(cells: Sequence[str]) -> str:
    """Build SQL for a split line as a struct of its id and, per cell, an array of strings indexed by lane."""
    arrays = (
        f"array({', '.join(lane_column(lane, cell) for lane in LANES)}) AS {cell}"
        for cell in cells
    )
    return f"struct(split_id, {', '.join(arrays)})"


def _compact_line_sql(cells: Sequence[str]) -> str:
    """Like ``_line_sql``, but encode each cell with ``concat_fields_sql``, one field per lane."""
    cell_exprs = (
        concat_fields_sql(
            (lane_column(lane, cell) for lane in LANES), numbers=cell in TIMING_CELLS
        )
        for cell in cells
    )
    return f"struct(split_id, {', '.join(f'{expr} AS {cell}' for expr, cell in zip(cell_exprs, cells))})"


def _find_races_larger_than(rows: int, *tables: DataFrame) -> DataFrame:
    row_counts = (
        union_all(table.selectExpr(RACE_HASH) for table in tables)
        .groupBy("race_hash")
        .count()
    )
    return row_counts.filter(f"count > {rows}")


def crowded_races(*tables: DataFrame) -> DataFrame:
    """Return the ``race_hash`` of each skewed race: one with too many rows for a single task. Reads only the keys."""
    return _find_races_larger_than(MAX_RACE_ROWS, *tables).select("race_hash")


def has_skewed_race(*tables: DataFrame) -> bool:
    """Return whether these tables contain a skewed race (see ``crowded_races``)."""
    return not _all_bucketed(*tables) and not crowded_races(*tables).isEmpty()


def mark_as_bucketed(table: DataFrame) -> DataFrame:
    """Mark a table as partitioned by race with no skewed race. The metadata survives filters and projections."""
    return table.withMetadata("race", {"bucketed": True})


def _all_bucketed(*tables: DataFrame) -> bool:
    return all(table.schema["race"].metadata.get("bucketed") for table in tables)


def deduplicate_split_lines(
    splits: DataFrame, is_skewed: bool, line: str = _line_sql(SPLIT_METRICS)
) -> DataFrame:
    """Keep the lowest ``split_id`` per race and lap, projected with the SQL expression ``line``.

    A line with a null in its race key is never a duplicate, and is distinguished by ``stray_id``. Unless
    ``is_skewed`` is set, the output is partitioned by race, which later per-race steps reuse.
    """
    null_key_id = f"if({HAS_RACE_KEY}, NULL, split_id) AS stray_id"
    lines = splits.selectExpr(
        RACE_HASH, *RACE_KEY, null_key_id, "lap", "split_id", f"{line} AS line"
    )
    if not is_skewed and not _all_bucketed(splits):
        lines = lines.repartition(*HASHED_RACE_KEY)
    return lines.groupBy("race_hash", "lap", "stray_id", *RACE_KEY).agg(
        F.expr("min_by(line, split_id) AS line")
    )


def _salt_skewed_races(
    results: DataFrame, races: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` to both join sides, spreading a skewed race's results and replicating its race row per salt.

    Adaptive query execution would split them only by size, which does not reflect the laps they expand into.
    """
    max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(results.sparkSession)
    num_salts_sql = f"least(ceil(count / {_RESULTS_PER_SALT}), {max_salts}) AS pieces"
    skewed_races = materialize(
        _find_races_larger_than(_RESULTS_PER_SALT, results).selectExpr(
            "race_hash", num_salts_sql
        ),
        "crowded-races",
    )

    def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        return (
            df.join(skewed_races, "race_hash", "left")
            .withColumn("salt", F.expr(salt_sql))
            .drop("pieces")
        )

    return (
        with_salt(results, "pmod(xxhash64(result_id), coalesce(pieces, 1))"),
        with_salt(races, "explode(sequence(0, coalesce(pieces, 1) - 1))"),
    )


def _join_races(
    results: DataFrame, splits: DataFrame, cells: Sequence[str], last_lap: int, how: str
) -> DataFrame:
    """Join results to their race's ``laps_of_split_data`` and ``lines``, a map from lap to deduplicated compact line."""
    splits = splits.filter(HAS_RACE_KEY)
    is_skewed = has_skewed_race(results, splits)
    races = (
        deduplicate_split_lines(
            splits,
            is_skewed,
            f"if(lap BETWEEN 1 AND {last_lap}, {_compact_line_sql(cells)}, NULL)",
        )
        .groupBy(*HASHED_RACE_KEY)
        .agg(
            F.expr("int(count(*)) AS laps_of_split_data"),
            F.expr(
                "map_from_entries(collect_list(if(line IS NULL, NULL, struct(lap, line)))) AS lines"
            ),
        )
    )
    if _all_bucketed(results, splits):
        return results.join(races.hint("merge"), list(RACE_KEY), how)
    results = results.selectExpr("*", RACE_HASH)
    join_keys = HASHED_RACE_KEY
    if is_skewed:
        (results, races), join_keys = _salt_skewed_races(results, races), [
            *join_keys,
            "salt",
        ]
    # Force a sort-merge join: decoded lines are many times their file size, which misleads the broadcast estimate.
    return results.join(races.hint("merge"), join_keys, how)


def _with_race_lines(
    results: DataFrame, splits: DataFrame, cells: Sequence[str], last_lap: int
) -> DataFrame:
    """Return the results of races with usable splits, each with all ``lines`` of its race."""
    return _join_races(results, splits, cells, last_lap, "inner").filter(
        _HAS_USABLE_SPLITS
    )


def _lane_cell_sql(cell: str, line: str = "line") -> str:
    """Build SQL that extracts a cell's field for the result's lane."""
    return extract_field_sql(f"{line}.{cell}", "start_pos")


def _parse_cells(cells: Sequence[str], lap: Column, pieces: Column) -> Column:
    return F.struct(*(_CELL_PARSERS[cell](pieces[cell]).alias(cell) for cell in cells))


def with_laps(
    results: DataFrame, splits: DataFrame, cells: Sequence[str] = SPLIT_METRICS
) -> DataFrame:
    """Add ``laps_of_split_data`` and ``laps``, a map from lap to the athlete's ``cells``, to every result.

    ``laps_of_split_data`` counts the race's distinct laps: 0 without splits, null if the race key
    contains a null.
    """
    joined = _join_races(results, splits, cells, MAX_LAPS, "left")
    lane_fields = ", ".join(f"{_lane_cell_sql(cell)} AS {cell}" for cell in cells)
    raw_laps_sql = f"transform_values(if({_HAS_USABLE_SPLITS} AND {HAS_LANE}, lines, NULL), (lap, line) -> struct({lane_fields}))"
    parsed_laps = F.transform_values(F.expr(raw_laps_sql), partial(_parse_cells, cells))
    return joined.withColumn("laps", parsed_laps).selectExpr(
        *results.columns,
        f"if({HAS_RACE_KEY}, coalesce(laps_of_split_data, 0), NULL) AS laps_of_split_data",
        "laps",
    )


def pack_laps(results_with_laps: DataFrame) -> DataFrame:
    """Reduce the shuffle size of ``with_laps`` output by storing ``laps`` as one array for each of the ``TIMING_CELLS``."""
    arrays = ", ".join(f"map_values(laps).{cell} AS {cell}" for cell in TIMING_CELLS)
    return results_with_laps.withColumn(
        "laps", F.expr(f"struct(map_keys(laps) AS lap, {arrays})")
    )


def unpack_laps(rows: DataFrame) -> DataFrame:
    """Reverse ``pack_laps``, restoring the ``laps`` map that ``explode_laps`` expects."""
    cells = ", ".join(f"laps.{cell}" for cell in TIMING_CELLS)
    rows = with_columns_once(
        rows, _laps=F.expr(f"map_from_arrays(laps.lap, arrays_zip({cells}))")
    )
    return rows.drop("laps").withColumnRenamed("_laps", "laps")


def pivot_laps(results_with_laps: DataFrame) -> DataFrame:
    """Pivot the ``laps`` map from ``with_laps`` into three columns for each of laps 1 to 45."""
    return results_with_laps.selectExpr(
        "* EXCEPT (laps)",
        *(
            f"laps[{lap}].{cell} AS {lap_column(lap, cell)}"
            for lap in range(1, MAX_LAPS + 1)
            for cell in SPLIT_METRICS
        ),
    )


def explode_laps(results_with_laps: DataFrame) -> DataFrame:
    """Explode ``with_laps`` output into the rows of ``skated_laps``, without another join."""
    return (
        results_with_laps.drop("laps_of_split_data")
        .selectExpr("*", "explode(laps) AS (lap, cells)")
        .selectExpr(
            "* EXCEPT (laps, cells)",
            "cells.lap_time AS laptime",
            "if(lap = 1, start_pos, laps[lap - 1].position) AS lap_start_position",
            "cells.position AS lap_end_position",
        )
        .selectExpr("*", _POSITION_CHANGE)
    )


def combine(results: DataFrame, splits: DataFrame) -> DataFrame:
    """Build the combined table. This wide format is for publishing and profiling; analyses use narrower ones."""
    return pivot_laps(with_laps(results, splits))


def total_lap_seconds() -> Column:
    """Sum the lap times in a row of the combined table; null if it has none."""
    time_columns = ", ".join(
        lap_column(lap, LAP_TIME) for lap in range(1, MAX_LAPS + 1)
    )
    return F.expr(
        f"reduce(array({time_columns}), double(NULL), (total, lap) -> coalesce(total + lap, total, lap))"
    )


def _explode_result_lines(
    results: DataFrame, splits: DataFrame, cells: Sequence[str]
) -> DataFrame:
    joined = _with_race_lines(results.filter(HAS_LANE), splits, cells, MAX_LAPS)
    return joined.selectExpr("*", "explode(lines) AS (lap, line)")


def lap_cells(results: DataFrame, splits: DataFrame) -> DataFrame:
    """Return one row per result and deduplicated lap, with the athlete's cells and no plausibility filtering."""
    raw_cells = _explode_result_lines(results, splits, SPLIT_METRICS).selectExpr(
        *results.columns,
        "lap",
        "line.split_id",
        f"{_lane_cell_sql(POSITION)} AS position_text",
        f"{_lane_cell_sql(LAP_TIME)} AS lap_text",
        f"{_lane_cell_sql(ELAPSED_TIME)} AS elapsed_text",
    )
    raw_cells = raw_cells.withColumn("elapsed_text", restored(F.col("elapsed_text")))
    return with_typed_cells(raw_cells).drop("position_text", "lap_text")


def with_typed_cells(raw_cells: DataFrame) -> DataFrame:
    """Add ``lap_position`` and ``laptime``, parsed from ``position_text`` and ``lap_text``."""
    return with_columns_once(
        raw_cells,
        lap_position=recorded_position(F.col("position_text")),
        laptime=recorded_seconds(F.col("lap_text")),
    )


def skated_laps(results: DataFrame, splits: DataFrame) -> DataFrame:
    """Return one row per result and deduplicated lap, with its time and its start and end positions.

    The start position is the end position of lap ``lap - 1`` exactly, or the start lane for lap 1.
    Half laps and implausible times are included; ``filter_plausible_laps`` removes them.
    """
    raw_cells = _explode_result_lines(results, splits, (POSITION, LAP_TIME)).selectExpr(
        *results.columns,
        "lap",
        f"{_lane_cell_sql(LAP_TIME)} AS lap_text",
        f"if(lap = 1, string(start_pos), {_lane_cell_sql(POSITION, 'lines[lap - 1]')}) AS start_text",
        f"{_lane_cell_sql(POSITION)} AS end_text",
    )
    parsed = with_columns_once(
        raw_cells,
        laptime=recorded_seconds(F.col("lap_text")),
        lap_start_position=recorded_position(F.col("start_text")),
        lap_end_position=recorded_position(F.col("end_text")),
    )
    return parsed.drop("lap_text", "start_text", "end_text").selectExpr(
        "*", _POSITION_CHANGE
    )


def is_plausible() -> Column:
    """Return whether a ``skated_laps`` row is a full lap with a plausible time."""
    return is_full_lap() & (F.col("laptime") > IMPLAUSIBLE_LAPTIME)


def filter_plausible_laps(laps: DataFrame) -> DataFrame:
    """Filter ``skated_laps`` output to full laps with a plausible time."""
    return laps.filter(is_plausible())


def laptimes(results: DataFrame, splits: DataFrame) -> DataFrame:
    """Build the lap dataset: each result's plausible full laps, with the positions gained or lost."""
    return filter_plausible_laps(skated_laps(results, splits))


def laptimes_from_combined(combined: DataFrame) -> DataFrame:
    """Build the lap dataset from a published combined table, for when the splits are unavailable."""

    def map_entry_sql(lap: int) -> str:
        return f"{lap}, struct({', '.join(f'{lap_column(lap, cell)} AS {cell}' for cell in (POSITION, LAP_TIME))})"

    laps = F.expr(
        f"map({', '.join(map_entry_sql(lap) for lap in range(1, MAX_LAPS + 1))})"
    )
    return filter_plausible_laps(
        explode_laps(with_columns_once(combined, laps=laps).drop(*LAP_COLUMNS))
    )


def _join_race_aggregate(results: DataFrame, races: DataFrame, how: str) -> DataFrame:
    """Add ``lane_index`` to the results and join them to a per-race aggregate of the splits."""
    results = results.selectExpr("*", _LANE_INDEX)
    races = races.drop("race_hash").hint("merge")
    if _all_bucketed(results, races):
        return results.join(races, list(RACE_KEY), how)
    return lookup_join(results, races, RACE_KEY, how)


def first_laps(results: DataFrame, splits: DataFrame) -> DataFrame:
    """Add the ``laptime`` and ``lap_end_position`` of lap 1 to every result, null if unknown.

    Only one lap per race is needed, so a single aggregation over the splits is enough.
    """
    races = (
        splits.filter(HAS_RACE_KEY)
        .selectExpr(
            RACE_HASH,
            *RACE_KEY,
            "lap",
            f"if(lap = 1, {_line_sql((POSITION, LAP_TIME))}, NULL) AS line",
        )
        .groupBy(*HASHED_RACE_KEY)
        .agg(
            F.expr("if(min(lap) < max(lap), min_by(line, line.split_id), NULL) AS line")
        )
    )
    raw_cells = _join_race_aggregate(results, races, "left").selectExpr(
        *results.columns,
        "line.position[lane_index] AS position_text",
        "line.lap_time[lane_index] AS lap_text",
    )
    parsed = with_typed_cells(raw_cells).drop("position_text", "lap_text")
    return parsed.withColumnRenamed("lap_position", "lap_end_position")


def last_laps(results: DataFrame, splits: DataFrame) -> DataFrame:
    """Return the results of races with usable splits, with the highest lap number and their ``elapsed_text`` on it."""
    races = (
        splits.filter(HAS_RACE_KEY)
        .selectExpr(
            RACE_HASH,
            *RACE_KEY,
            "lap",
            "split_id",
            f"{_line_sql([ELAPSED_TIME])} AS line",
        )
        .groupBy(*HASHED_RACE_KEY)
        .agg(
            F.expr("min(lap) AS first_lap"),
            F.expr("max(lap) AS last_lap"),
            F.expr("max_by(line, struct(lap, ~split_id)) AS line"),
        )
        .filter("first_lap < last_lap")
    )
    joined = _join_race_aggregate(results, races, "inner")
    return joined.selectExpr(
        *results.columns, "last_lap", "line.elapsed_time[lane_index] AS elapsed_text"
    )


def lap_series(
    results: DataFrame, splits: DataFrame, cells: Sequence[str] = (POSITION,)
) -> DataFrame:
    """Return the results of individual races with usable splits, with a ``<cell>_series`` array per cell.

    A series has one value, possibly null, for each lap of the event's distance.
    """
    max_event_laps = max(EVENT_LAPS.values())
    lap_count_cases = " ".join(
        f"WHEN '{event}' THEN {laps}" for event, laps in EVENT_LAPS.items()
    )

    def build_raw_series(cell: str) -> Column:
        lane_fields = ", ".join(
            extract_field_sql(f"lines[{lap}].{cell}", "lane_index + 1")
            for lap in range(1, max_event_laps + 1)
        )
        return F.expr(
            f"slice(array({lane_fields}), 1, CASE event {lap_count_cases} END)"
        )

    joined = _with_race_lines(
        results.filter(is_individual()), splits, cells, max_event_laps
    ).selectExpr("*", _LANE_INDEX)
    return with_columns_once(
        joined, **{cell: build_raw_series(cell) for cell in cells}
    ).select(
        *results.columns,
        *(
            F.transform(cell, _CELL_PARSERS[cell]).alias(f"{cell}_series")
            for cell in cells
        ),
    )
