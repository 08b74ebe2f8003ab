"""Incrementally update the athlete dashboard metrics as newer scrapes correct or retract results and laps.

Three tables are maintained: the valid results and the valid splits, which hold each race's latest scrape, and the
ledger of per-athlete tallies. A batch reads only the stored rows of the races it affects. A dashboard query reads only
the ledger, and within it only a few pages of the athlete's partitions.
"""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise import schemas
from lapwise.domain import RACE_KEY
from lapwise.operators import dashboard, laps, ledger, merging
from lapwise.operators.dashboard import DEFAULT_CHOICES
from lapwise.operators.relational import (
    build_hash_filter,
    key_hash,
    apply_hash_filter,
    union_all,
)
from lapwise.sources.clustering import BY_ROUND, MAX_PUSHED_VALUES
from lapwise.sources.name_buckets import NameStore
from lapwise.sources.store import COMPRESSED, Commit, KeyedStore
from lapwise.sources.tables import Inputs
from lapwise.sources.warehouse import Warehouse
from lapwise.sources.workspace import (
    run_concurrently,
    materialize,
    materialize_compactly,
    releasing_working_tables,
)

# Start timestamps of the second and third batches of the scrape history.
BATCH_STARTS = (datetime(2021, 5, 1), datetime(2021, 6, 1))


def athlete_ledger(warehouse: Warehouse) -> NameStore:
    """Return the store that holds the tallies of all athletes."""
    return warehouse.athlete_totals(
        "athlete_ledger", ledger.LEDGER_SCHEMA, ledger.balance
    )


def _get_valid_tables(warehouse: Warehouse) -> list[KeyedStore]:
    return [
        replace(
            warehouse.live_table(
                f"valid_{name}", schema, *RACE_KEY, cluster_by=BY_ROUND
            ),
            file_format=COMPRESSED,
        )
        for name, schema in (("results", schemas.RESULTS), ("splits", schemas.SPLITS))
    ]


def _require_no_pending_batch(
    warehouse: Warehouse, except_for: str | None = None
) -> None:
    """Raise if the latest batch was committed to the ledger but not to the valid tables."""
    started_batches = [
        commit.tag for commit in athlete_ledger(warehouse).commits() if commit.tag
    ]
    if (
        started_batches
        and started_batches[-1] != except_for
        and not _get_valid_tables(warehouse)[-1].has(started_batches[-1])
    ):
        raise RuntimeError(
            f"Batch {started_batches[-1]} was stopped halfway; apply it again first."
        )


def _apply_corrections(
    table: KeyedStore, arrived: DataFrame, races: DataFrame
) -> tuple[DataFrame, DataFrame]:
    existing = table.read_keys(races, mostly_new=True)
    existing = materialize(existing, "valid-before") if table.exists() else existing
    keep_latest = partial(merging.latest_scrapes, id_column=table.schema.names[0])
    sequence_column = "lap" if "lap" in table.schema.names else "start_pos"
    return existing, merging.apply_race_cleanup(
        existing.unionByName(arrived.to(table.schema)), keep_latest, sequence_column
    )


def apply_scrapes(
    warehouse: Warehouse, results: DataFrame, splits: DataFrame, batch_id: str
) -> None:
    """Upsert a batch of scraped rows into the valid tables and append the resulting deltas to the ledger.

    A newer scrape replaces all of a race's older results or splits, a late-arriving older scrape is ignored, and a
    scrape may span batches. The operation is idempotent per ``batch_id``. The ledger is written first, while the valid
    tables still hold the rows to retract, so an interrupted batch must be retried before the next one is applied.
    """
    if not batch_id:
        raise ValueError("A batch needs a name.")
    ledger_store = athlete_ledger(warehouse)
    valid_tables = _get_valid_tables(warehouse)
    if valid_tables[-1].has(batch_id):
        return
    _require_no_pending_batch(warehouse, except_for=batch_id)

    with releasing_working_tables():
        incoming_dfs = [results, splits.filter(laps.HAS_RACE_KEY)]
        race_keys = union_all(df.select(*RACE_KEY) for df in incoming_dfs).distinct()
        race_keys = (
            materialize(race_keys, "touched-races")
            if valid_tables[0].exists()
            else race_keys.limit(0)
        )
        tasks = [
            partial(_apply_corrections, table, df, race_keys)
            for table, df in zip(valid_tables, incoming_dfs)
        ]
        before, after = zip(*run_concurrently(warehouse.spark, tasks))
        if not ledger_store.has(batch_id):
            ledger_store.append(
                ledger.entries(
                    *after, replacing=before if valid_tables[0].exists() else None
                ),
                batch_id,
                merged=True,
            )
        for table, df in zip(valid_tables, after):
            table.upsert(df, tag=batch_id)


def _read_ledger_entries(figures: NameStore, athletes: DataFrame) -> DataFrame:
    """Read a superset of the athletes' entries, using partition pruning for a few names and a hash filter otherwise."""
    names = [name for (name,) in athletes.take(MAX_PUSHED_VALUES + 1)]
    if len(names) <= MAX_PUSHED_VALUES:
        return figures.read(names)
    entries = union_all(figures.rows_of([commit]) for commit in figures.live())
    return apply_hash_filter(
        entries, build_hash_filter(athletes.select(key_hash(["name"]))), ["name"]
    )


def changed_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dashboard metric changed by the last ledger write, with its ``old_value`` and ``new_value``.

    The old tallies are derived by subtracting that write from the current ones, for the affected athletes only, so no
    earlier version is read. Added athletes have a null ``old_value`` and removed athletes a null ``new_value``.
    """
    ledger_store = athlete_ledger(Warehouse(spark, folder))
    last_write = ledger_store.rows_of(
        [commit for commit in ledger_store.commits() if commit.level == 0][-1:]
    )
    affected_athletes = last_write.select("name").dropna().distinct()
    # Position changes are used by a chart, but not by any of the compared metrics.
    metric_entries = (
        df.filter("tally != 'moves'")
        for df in (_read_ledger_entries(ledger_store, affected_athletes), last_write)
    )
    balances = materialize_compactly(
        ledger.compute_balances_before_and_after(*metric_entries), "balance"
    )
    before, after = (
        balances.withColumn("n", F.col(count_column)).filter("n != 0")
        for count_column in ("n_before", "n")
    )
    old_metrics, new_metrics = (
        dashboard.compute_metrics_long(
            *ledger.to_races_and_tallies(balance)
        ).withColumnRenamed("value", column)
        for balance, column in ((before, "old_value"), (after, "new_value"))
    )
    return old_metrics.join(new_metrics, ["name", "metric"], "full").filter(
        "old_value IS DISTINCT FROM new_value"
    )


def reconcile_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the tallies from the valid tables, then append and return entries that correct any ledger drift.

    Drift only occurs if files were lost or a rule changed, such as the plausible lap time threshold. Run this after
    such a change and before the next batch, which would otherwise retract counts that were never added.
    """
    warehouse = Warehouse(spark, folder)
    _require_no_pending_batch(warehouse)
    ledger_store = athlete_ledger(warehouse)
    valid_dfs = [table.read() for table in _get_valid_tables(warehouse)]
    recomputed = materialize(ledger.entries(*valid_dfs), "ledger-recount")
    drift = materialize(
        ledger.subtract_entries(recomputed, ledger_store.read()), "ledger-drift"
    )
    return drift if drift.isEmpty() else ledger_store.append(drift)


def apply_corrections(
    spark: SparkSession, folder: str, out_dir: str, delivery: str
) -> DataFrame:
    """Apply a folder's results and splits as one named batch; return the counts added and withdrawn per athlete."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse(spark, out_dir)
    apply_scrapes(
        warehouse,
        inputs.read_if_present("race_results"),
        inputs.read_if_present("race_splits"),
        delivery,
    )
    ledger_store = athlete_ledger(warehouse)
    changes = ledger_store.rows_of(
        [commit for commit in ledger_store.commits() if commit.tag == delivery]
    )
    return changes.groupBy("name").agg(
        F.expr("sum(greatest(n, 0)) AS added"), F.expr("-sum(least(n, 0)) AS withdrawn")
    )


def corrected_profiles(
    spark: SparkSession,
    folder: str,
    name: str | None = None,
    event: str = DEFAULT_CHOICES["event"],
    start_pos: int = DEFAULT_CHOICES["start_pos"],
    position_change: int = DEFAULT_CHOICES["position_change"],
) -> DataFrame:
    """Compute a selection's ten metrics from only the ledger in ``folder``, for all athletes if ``name`` is omitted."""
    balance = materialize_compactly(
        athlete_ledger(Warehouse(spark, folder)).read(name), "balance"
    )
    races, tallies = ledger.to_races_and_tallies(balance)
    return dashboard.build_all_dashboards(
        races,
        tallies,
        event=event,
        start_pos=start_pos,
        position_change=position_change,
    )


def _read_balances_after_batches(
    figures: NameStore, batch_ids: list[str]
) -> dict[str, DataFrame]:
    """Return the ledger balance as of each batch. Commits shared by several batches are read and shuffled once."""
    commits_by_column = {
        f"n_{index}": figures.live_after(batch_id)
        for index, batch_id in enumerate(batch_ids)
    }

    def read_with_batch_counts(commit: Commit) -> DataFrame:
        counts = {
            column: F.col("n") * int(commit in live_commits)
            for column, live_commits in commits_by_column.items()
        }
        return figures.rows_of([commit]).withColumns(counts)

    entries = union_all(
        map(read_with_batch_counts, sorted(set().union(*commits_by_column.values())))
    )
    balances = materialize(
        ledger.compute_balances(entries, *commits_by_column), "balance"
    )
    return {
        batch_id: balances.withColumn("n", F.col(column)).filter("n != 0")
        for batch_id, column in zip(batch_ids, commits_by_column)
    }


def maintain_corrected_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the scrapes in three batches and return each athlete's default profile after the second and third."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    batch_no = sum(
        (merging.scraped_since(start).cast("int") for start in BATCH_STARTS), F.lit(1)
    )
    batch_numbers = range(1, len(BATCH_STARTS) + 2)
    for number in batch_numbers:
        incoming_dfs = (
            df.filter(batch_no == number) for df in (inputs.results, inputs.splits)
        )
        apply_scrapes(warehouse, *incoming_dfs, f"batch{number}")
    balances = _read_balances_after_batches(
        athlete_ledger(warehouse), [f"batch{number}" for number in batch_numbers[1:]]
    )

    def build_dashboards_after_batch(number: int) -> DataFrame:
        dashboards = dashboard.build_all_dashboards(
            *ledger.to_races_and_tallies(balances[f"batch{number}"])
        )
        return dashboards.select(F.lit(number).alias("after_batch"), "*").drop(
            *DEFAULT_CHOICES
        )

    return union_all(
        run_concurrently(
            spark,
            [
                partial(build_dashboards_after_batch, number)
                for number in batch_numbers[1:]
            ],
        )
    )


def corrected_figure_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime = BATCH_STARTS[-1],
) -> DataFrame:
    """Apply the rows scraped at or after ``since`` as one batch and return the athlete metrics that changed.

    If the ledger does not exist yet, it is first backfilled from the earlier rows.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    is_new = merging.scraped_since(since)
    if not _get_valid_tables(warehouse)[-1].exists():
        apply_scrapes(
            warehouse,
            inputs.results.filter(~is_new),
            inputs.splits.filter(~is_new),
            "history",
        )
    apply_scrapes(
        warehouse,
        inputs.results.filter(is_new),
        inputs.splits.filter(is_new),
        f"since-{since:%Y%m%dT%H%M%S}",
    )
    return changed_figures(spark, warehouse.path)
