"""Update laps and top speeds incrementally as results and splits arrive.

A lap depends on its result, its own split row and the previous split row, which can arrive weeks apart.
Input rows are therefore buffered in stored tables, clustered by round, rather than in streaming state. Each
micro-batch reads and recomputes only the affected races, using the same operators as the batch jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from lapwise.domain import (
    LANES,
    LAP_MEASURES,
    LAP_TIME,
    POSITION,
    RACE_KEY,
    lane_column,
)
from lapwise.functions.exact import exact_mean
from lapwise.operators import athletes, laps
from lapwise.operators.merging import RaceSet
from lapwise.operators.relational import lookup_join, union_all
from lapwise.schemas import schema_of
from lapwise.sources.clustering import BY_ROUND
from lapwise.sources.tables import Inputs, spread
from lapwise.sources.warehouse import Warehouse
from lapwise.sources.workspace import run_concurrently, materialize
from lapwise.streaming.runner import catch_up

_TIMING_COLUMNS = [
    lane_column(lane, field) for lane in LANES for field in (POSITION, LAP_TIME)
]

SEEN_RESULTS = schema_of("result_id", *RACE_KEY, "name", "start_pos")
SEEN_SPLITS = schema_of("split_id", *RACE_KEY, "lap", *_TIMING_COLUMNS)
LIVE_LAPS = schema_of("result_id", *RACE_KEY, "name", "lap", *LAP_MEASURES)
TOP_SPEEDS = schema_of("name", "role", "laps").add("fastest", ArrayType(DoubleType()))


def stream_laptimes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the lap dataset from the results and splits streams, and return it."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    results_log = warehouse.live_log("laptimes_results", SEEN_RESULTS, BY_ROUND)
    splits_log = warehouse.live_log("laptimes_splits", SEEN_SPLITS, BY_ROUND)
    table = warehouse.live_table("laptimes", LIVE_LAPS, *RACE_KEY, cluster_by=BY_ROUND)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        append_actions = [
            lambda: results_log.append(batch_df.filter("result_id IS NOT NULL"), tag),
            lambda: splits_log.append(
                spread(batch_df.filter("split_id IS NOT NULL"), *RACE_KEY), tag
            ),
        ]
        affected_races = RaceSet(*run_concurrently(spark, append_actions))
        recomputed_df = laps.laptimes(
            *(affected_races.within(log.read()) for log in (results_log, splits_log))
        )
        table.upsert(recomputed_df, cleared=affected_races.keys, tag=tag)

    streams = [
        inputs.stream("race_results", files_per_batch).select(*SEEN_RESULTS.names),
        inputs.stream("race_splits", files_per_batch).select(*SEEN_SPLITS.names),
    ]
    catch_up(union_all(streams), process_batch, warehouse, "laptimes")
    return table.read().select("result_id", "name", "event", "lap", *LAP_MEASURES)


def _merge_top_speeds(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates into a lap count and the fastest lap times per athlete and role."""
    counts_df = parts.groupBy("name", "role").agg(F.expr("sum(laps) AS laps"))
    fastest_df = (
        parts.selectExpr("name", "role", "explode(fastest) AS laptime")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY name, role ORDER BY laptime) AS lap_rank",
        )
        .filter(f"lap_rank <= {athletes.TOP_LAPS}")
        .groupBy("name", "role")
        .agg(F.expr("collect_list(laptime) AS fastest"))
    )
    return counts_df.join(fastest_df, ["name", "role"])


def _mask_processed_lines(previous_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union previous and new split rows, nulling the timing columns of rows whose laps are already counted.

    The masked rows are kept so that later duplicates of them are still dropped.
    """
    race_status_df = previous_df.groupBy(*RACE_KEY).agg(
        F.expr("min(lap) < max(lap) AS counted")
    )
    masked_cols = {
        column: F.when(~F.col("counted"), F.col(column)) for column in _TIMING_COLUMNS
    }
    return (
        lookup_join(previous_df, race_status_df, RACE_KEY)
        .withColumns(masked_cols)
        .drop("counted")
        .unionByName(new_df)
    )


def stream_fastest_laps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each athlete's best lap and the mean of their 25 best per role (leading or following) as splits arrive.

    Splits must arrive in ascending ``split_id`` order. A computed lap then never changes, so it is enough
    to store a count and 25 lap times per athlete and role.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    splits_log = warehouse.live_log("top_speeds_splits", SEEN_SPLITS, BY_ROUND)
    table = warehouse.live_totals("top_speeds", TOP_SPEEDS, _merge_top_speeds)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        new_splits_df = splits_log.append(spread(batch_df, *RACE_KEY), tag)
        affected_races = RaceSet(new_splits_df)
        splits_df = _mask_processed_lines(
            affected_races.within(splits_log.previous()), new_splits_df
        )
        new_laps_df = laps.laptimes(
            affected_races.within(athletes.filter_named(inputs.results)), splits_df
        )
        partials_df = new_laps_df.selectExpr(
            "name",
            f"{athletes.ROLE_SQL} AS role",
            "1L AS laps",
            "array(laptime) AS fastest",
        )
        table.append(materialize(partials_df, "new-laps"), tag)

    stream_df = inputs.stream("race_splits", files_per_batch).select(*SEEN_SPLITS.names)
    catch_up(stream_df, process_batch, warehouse, "top_speeds")
    return (
        table.read()
        .selectExpr("name", "role", "laps", "explode(fastest) AS laptime")
        .groupBy("name", "role", "laps")
        .agg(
            F.expr("min(laptime) AS best_laptime"),
            exact_mean("laptime", 3).alias("top25_mean"),
        )
    )
