"""Determine the inserts and changes that incoming data makes to the stored tables."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.domain import LAP_MEASURES, RACE_KEY, ROUND_KEY
from lapwise.operators.relational import (
    build_hash_filter,
    key_hash,
    lookup_join,
    apply_hash_filter,
    union_all,
)
from lapwise.sources.clustering import BY_ROUND, build_pushdown_filter
from lapwise.sources.workspace import materialize

LAP_KEY = ("result_id", "lap")

IS_RESCRAPED = "min(scraped_at) < max(scraped_at)"


def scraped_since(cutoff: datetime) -> Column:
    """Return whether a row was scraped at or after ``cutoff``, in local time."""
    return F.expr(f"scraped_at >= TIMESTAMP_NTZ '{cutoff.isoformat()}'")


def get_round_keys(results: DataFrame) -> DataFrame:
    """Return the distinct round keys of a results table; a null gender counts as a distinct value."""
    return results.select(*ROUND_KEY).distinct()


def filter_new_rounds(rows: DataFrame, stored_results: DataFrame) -> DataFrame:
    """Keep the rows of rounds that are not stored yet. A round with a null gender always counts as new."""
    return lookup_join(rows, get_round_keys(stored_results), ROUND_KEY, "left_anti")


def filter_new_origins(
    rows: DataFrame, stored: DataFrame, origin_columns: Sequence[str]
) -> DataFrame:
    """Keep the rows whose origin, such as their source page, has no rows in ``stored``."""
    return lookup_join(
        rows,
        stored.select(*origin_columns).dropna().distinct(),
        origin_columns,
        "left_anti",
    )


def with_new_ids(
    rows: DataFrame, stored: DataFrame, id_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Assign unique ids above the highest stored id. They increase with ``order_by`` but may have gaps."""
    max_id = stored.agg(F.max(id_column)).first()[0] or 0
    return rows.orderBy(*order_by).withColumn(
        id_column, F.monotonically_increasing_id() + max_id + 1
    )


def keep_first_file_per_round(lines: DataFrame) -> DataFrame:
    """For each exported round, keep only the lines from the earliest file that contains it."""
    first_files = lines.groupBy(*ROUND_KEY).agg(F.expr("min(file_id) AS file_id"))
    return lookup_join(
        lines, first_files, [*ROUND_KEY, "file_id"], "left_semi", nulls_match=True
    )


def keep_latest_scrape(rows: DataFrame) -> DataFrame:
    """Keep all result or split rows from each race's latest scrape. Race keys are compared null-safely."""
    latest = rows.groupBy(*RACE_KEY).agg(F.expr("max(scraped_at) AS scraped_at"))
    return lookup_join(
        rows, latest, [*RACE_KEY, "scraped_at"], "left_semi", nulls_match=True
    )


def find_rescraped_races(rows: DataFrame) -> DataFrame:
    """Return the keys of races with rows from more than one scrape."""
    races = rows.groupBy(*RACE_KEY).agg(F.expr(f"{IS_RESCRAPED} AS rescraped"))
    return races.filter("rescraped").drop("rescraped")


def latest_scrapes(rows: DataFrame, id_column: str = "result_id") -> DataFrame:
    """Keep each race's latest scrape of results or splits and deduplicate its rows, retaining the lowest id."""
    value_columns = [column for column in rows.columns if column != id_column]
    return (
        keep_latest_scrape(rows)
        .groupBy(*value_columns)
        .agg(F.min(id_column).alias(id_column))
        .select(*rows.columns)
    )


def apply_race_cleanup(
    rows: DataFrame,
    cleanup_fn: Callable[[DataFrame], DataFrame],
    sequence_column: str | None = None,
) -> DataFrame:
    """Apply ``cleanup_fn`` to stored rows, shuffling only the races from which it could drop rows.

    It may drop older scrapes and, given an integer ``sequence_column`` that numbers a race's rows, duplicates. A
    race has no duplicates if each of its rows sets a distinct bit in a bitmask. All other races skip the shuffle.
    """
    cleanup_conditions = [IS_RESCRAPED, "count(scraped_at) < count(*)"]
    if sequence_column:
        cleanup_conditions.append(
            f"bit_count(bit_or(shiftleft(1L, coalesce({sequence_column}, 0)))) < count(*)"
        )
    races = rows.groupBy(key_hash(RACE_KEY)).agg(
        F.expr(f"{' OR '.join(cleanup_conditions)} AS doubtful")
    )
    hash_filter = build_hash_filter(races.filter("doubtful"))
    cleaned = materialize(
        cleanup_fn(apply_hash_filter(rows, hash_filter, RACE_KEY)), "tidied-races"
    )
    return apply_hash_filter(rows, hash_filter, RACE_KEY, "left_anti").unionByName(
        cleaned
    )


class RaceSet:
    """The distinct race keys of some rows, such as a new batch, used to filter larger tables to those races."""

    def __init__(self, *dfs: DataFrame):
        keys = union_all(df.select(*RACE_KEY) for df in dfs).dropna().distinct()
        self.keys = materialize(keys, "race-set")
        self._in_rounds = build_pushdown_filter(BY_ROUND, self.keys)

    def within(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to these races. Predicate pushdown lets Parquet skip other rounds."""
        return lookup_join(
            rows.filter(self._in_rounds), self.keys, RACE_KEY, "left_semi"
        )


def diff_laps(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the laps that differ between two versions, with 'insert', 'update' or 'delete' in ``change_type``.

    Inserts and updates carry the new values; deletes carry the old measures.
    """
    measures_sql = f"struct({', '.join(LAP_MEASURES)})"
    detail_columns = [
        column for column in after.columns if column not in (*LAP_KEY, *LAP_MEASURES)
    ]
    return (
        after.selectExpr(*LAP_KEY, *detail_columns, f"{measures_sql} AS new")
        .join(
            before.selectExpr(*LAP_KEY, f"{measures_sql} AS old"), list(LAP_KEY), "full"
        )
        .filter("new IS DISTINCT FROM old")
        .selectExpr(
            *LAP_KEY,
            *detail_columns,
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change_type",
            *(f"coalesce(new, old).{measure} AS {measure}" for measure in LAP_MEASURES),
        )
    )
