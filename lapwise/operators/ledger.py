"""Maintain athlete tallies as signed counts, so that a corrected race can retract exactly what it contributed.

Each of the ten dashboard metrics derives from an athlete's frequency of each value: a start time, a lap time, a place.
A race's contribution to those counts is independent of other races. The delta from a new scrape is therefore the new
counts of its races minus their old counts, and summing all deltas gives the same counts as a full recomputation.
Every distinct lap time is kept, not only the fastest, so that the minimum stays correct when a fast lap is retracted.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.operators.athletes import filter_individual_races
from lapwise.operators.relational import compute_task_count, union_all
from lapwise.operators.tallies import (
    IS_EARLY_LAP,
    AthletePartitioner,
    LapTallies,
    get_flagged_laps,
    paced_laps,
    result_laps,
    explode_tally_rows,
)
from lapwise.schemas import schema_of
from lapwise.sources.name_buckets import NAME_BUCKET, name_bucket
from lapwise.sources.workspace import LARGE_TABLE_OPTIONS, run_concurrently, materialize

# The columns by which each tally groups an athlete's rows. Its other columns are null.
_TALLY_GROUP_COLUMNS = {
    "races": ("event", "start_pos", "place", "qual"),
    "starts": ("event", "start_pos", "laptime", "lap_end_position"),
    "speeds": ("laptime", "lap_end_position"),
    "moves": ("event", "lap", "position_change"),
    "early": ("gain", "led_time"),
}
_LEDGER_KEY = (
    "name",
    "tally",
    *dict.fromkeys(
        column for columns in _TALLY_GROUP_COLUMNS.values() for column in columns
    ),
)

LEDGER_SCHEMA = schema_of(*_LEDGER_KEY, "n")

_ENTRIES_PER_TASK = 500_000


def _build_signed_results(
    results: DataFrame, splits: DataFrame, sign: int
) -> DataFrame:
    return materialize(
        result_laps(results, splits).selectExpr("*", f"{sign}L AS n"),
        "result-laps",
        LARGE_TABLE_OPTIONS,
    )


def _sum_entries(df: DataFrame, *extra_keys: str) -> DataFrame:
    group_keys = [column for column in _LEDGER_KEY if column in df.columns]
    return (
        df.groupBy(*extra_keys, *group_keys)
        .agg(F.expr("sum(n) AS n"))
        .filter("n != 0")
        .drop(*extra_keys)
    )


def _build_lap_entries(results: DataFrame) -> DataFrame:
    counts = _sum_entries(
        explode_tally_rows(
            get_flagged_laps(results), ("starts", "speeds", "moves"), "share", "n"
        ),
        "share",
    )
    return counts.withColumn("tally", F.get(F.lit(list(LapTallies._fields)), "tally"))


def _build_early_lap_entries(results: DataFrame) -> DataFrame:
    early_laps = paced_laps(
        get_flagged_laps(results).filter(f"is_timed AND {IS_EARLY_LAP}")
    )
    laps_with_metrics = early_laps.filter("gain IS NOT NULL OR led_time IS NOT NULL")
    return laps_with_metrics.selectExpr(
        "name", "'early' AS tally", *_TALLY_GROUP_COLUMNS["early"], "n"
    )


def entries(
    results: DataFrame,
    splits: DataFrame,
    sign: int = 1,
    replacing: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Build the ledger entries for a set of complete races or, with a ``sign`` of -1, their retractions.

    The results and splits in ``replacing`` get the opposite sign. The entries are aggregated, partitioned by name and
    tagged with their name bucket, so writing them needs no shuffle. Only results are shuffled here, never laps.
    """
    signed_inputs = [partial(_build_signed_results, results, splits, sign)]
    if replacing:
        signed_inputs.append(partial(_build_signed_results, *replacing, -sign))
    signed_inputs = run_concurrently(results.sparkSession, signed_inputs)
    signed_results = union_all(signed_inputs)
    partitioner = AthletePartitioner(signed_results)

    race_entries = filter_individual_races(signed_results).selectExpr(
        "name", "'races' AS tally", *_TALLY_GROUP_COLUMNS["races"], "n"
    )
    per_race_entries = union_all(
        [
            race_entries,
            *(
                partitioner.counted(df, _build_early_lap_entries)
                for df in signed_inputs
            ),
        ]
    )
    # Shards use the same hash as name buckets, so each task writes to few directories.
    shard = F.crc32("name") % (4 << partitioner.tasks.bit_length())
    aggregations = (
        (signed_results, _build_lap_entries),
        (per_race_entries, lambda df: _sum_entries(df, "share")),
    )
    aggregated = union_all(
        partitioner.counted(df.withColumn("share", shard), agg_fn, "share")
        for df, agg_fn in aggregations
    )

    # Each lap adds about one entry, for its lap time.
    estimated_entries = signed_results.agg(
        F.expr("count(*) + coalesce(sum(array_size(laps.lap)), 0)")
    ).first()[0]
    return aggregated.select(
        *LEDGER_SCHEMA.names, name_bucket(estimated_entries).alias(NAME_BUCKET)
    )


def _repartition_by_name(ledger: DataFrame) -> DataFrame:
    """Repartition entries by athlete. They are pre-aggregated, so even a very frequent name has few rows."""
    return ledger.repartition(
        compute_task_count(ledger.sparkSession, ledger.count(), _ENTRIES_PER_TASK),
        "name",
    )


def balance(ledger: DataFrame) -> DataFrame:
    """Sum the entries by ledger key, dropping keys that net to zero.

    The output stays partitioned by athlete, so that later steps can pre-aggregate it before they shuffle.
    """
    return _sum_entries(_repartition_by_name(ledger))


def compute_balances(ledger: DataFrame, *count_columns: str) -> DataFrame:
    """Compute several balances in one pass by summing each of ``count_columns`` by ledger key. Zero sums are kept."""
    return (
        _repartition_by_name(ledger)
        .groupBy(*_LEDGER_KEY)
        .agg(*(F.sum(column).alias(column) for column in count_columns))
    )


def compute_balances_before_and_after(
    ledger: DataFrame, last_write: DataFrame
) -> DataFrame:
    """Compute the current balance ``n`` and the balance before the last write, ``n_before``. Either may be 0."""
    retractions = last_write.selectExpr(*_LEDGER_KEY, "0L AS n", "-n AS n_before")
    return compute_balances(
        union_all([ledger.selectExpr("*", "n AS n_before"), retractions]),
        "n",
        "n_before",
    )


def subtract_entries(ledger: DataFrame, removed_entries: DataFrame) -> DataFrame:
    """Return the ``balance`` of ``ledger`` minus that of ``removed_entries``."""
    return balance(union_all([ledger, removed_entries.withColumn("n", -F.col("n"))]))


def to_races_and_tallies(balances: DataFrame) -> tuple[DataFrame, LapTallies]:
    """Convert a ``balance`` to the dashboard operators' inputs. Ids only break ties there, so a placeholder is used."""
    df = balances.selectExpr("*", "0L AS result_id", "gain IS NOT NULL AS is_pass")
    tallies = {
        tally: df.filter(F.col("tally") == tally) for tally in _TALLY_GROUP_COLUMNS
    }
    return tallies.pop("races"), LapTallies(**tallies)
