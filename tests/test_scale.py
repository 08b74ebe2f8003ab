"""Scalability tests covering physical plans and skew handling."""

import re
from contextlib import contextmanager
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from lapwise.domain import RACE_KEY
from lapwise.jobs import JOBS
from lapwise.operators import laps
from lapwise.operators.relational import lookup_join
from lapwise.schemas import INPUT_TABLES
from lapwise.sources.tables import Inputs
from tests.support.compare import assert_same_rows, pick, run_sql
from tests.support.tables import read_rows, write_tables


@contextmanager
def settings(spark, **values):
    overrides = {
        f"spark.sql.{name.replace('_', '.')}": value for name, value in values.items()
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            spark.conf.unset(key)


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df) -> str:
        with settings(
            df.sparkSession,
            maxMetadataStringLength=10_000,
            debug_maxToStringFields=1000,
        ):
            df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_physical_plan


def test_laptimes_shuffles_each_input_once_with_pushdown_and_column_pruning(
    spark, small_dir, plan
):
    inputs = Inputs(spark, small_dir)
    plan_text = plan(
        laps.laptimes(inputs.results, inputs.splits)
        .where("event = '1500m'")
        .select("name", "laptime")
    )
    assert plan_text.count("Exchange") == 2
    assert plan_text.count("EqualTo(event,1500m)") == 2
    assert not re.search("elapsed_time|relay_team|Python", plan_text)


def test_fastest_laps_applies_partial_group_limit_before_shuffle(
    spark, small_dir, plan
):
    assert re.search(
        r"WindowGroupLimit .* 25, Partial",
        plan(JOBS["fastest_laps_top25"](spark, small_dir)),
    )


@pytest.mark.parametrize(
    "job",
    ["split_links", "parse_round_pages", "parse_split_pages", "result_table_layouts"],
)
def test_pages_are_parsed_once(spark, small_dir, plan, job):
    assert plan(JOBS[job](spark, small_dir)).count("read_markup(") == 1


def test_page_kind_filter_is_pushed_down(spark, small_dir, plan):
    pushed_filters = re.findall(
        "PushedFilters: .*", plan(JOBS["season_links"](spark, small_dir))
    )
    assert len(pushed_filters) == 1 and "EqualTo(kind,home)" in pushed_filters[0]


def test_lookup_join_splits_skewed_key_when_joining_aggregate(spark, plan):
    skewed_df = spark.range(60_000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS athlete"
    )
    counts_df = skewed_df.groupBy("athlete").agg(F.count("*").alias("races"))
    with settings(
        spark,
        autoBroadcastJoinThreshold=-1,
        adaptive_advisoryPartitionSizeInBytes="10KB",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="10KB",
        adaptive_skewJoin_skewedPartitionFactor=2,
    ):
        joined_df = lookup_join(skewed_df, counts_df, ["athlete"])
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in plan(joined_df)


@pytest.fixture(scope="module")
def crowded_dir(rough_dir, tmp_path_factory):
    """Write the `rough_dir` tables with one skewed race holding most of the result and split rows."""
    rows_by_table = {table: read_rows(rough_dir, table) for table in INPUT_TABLES}
    race_keys = (pick(row, *RACE_KEY) for row in rows_by_table["race_splits"])
    skewed_key = next(key for key in race_keys if None not in key.values())
    early_splits = [row for row in rows_by_table["race_splits"] if row["lap"] <= 3]
    ids = range(-1, -laps.MAX_RACE_ROWS - 2, -1)
    rows_by_table["race_splits"] += [
        {**row, **skewed_key, "split_id": n} for n, row in zip(ids, cycle(early_splits))
    ]
    rows_by_table["race_results"] += [
        {**row, **skewed_key, "result_id": n}
        for n, row in zip(ids, cycle(rows_by_table["race_results"]))
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), **rows_by_table)


def test_skew_is_detected_only_for_oversized_race(spark, rough_dir, crowded_dir):
    assert not laps.has_skewed_race(Inputs(spark, rough_dir).splits)
    assert laps.has_skewed_race(Inputs(spark, crowded_dir).splits)


def test_skewed_race_is_distributed_across_partitions(spark, crowded_dir):
    inputs = Inputs(spark, crowded_dir)
    with settings(spark, adaptive_coalescePartitions_enabled=False):
        partitions_pdf = (
            laps.laptimes(inputs.results, inputs.splits)
            .select(F.spark_partition_id().alias("task"))
            .toPandas()
        )
    assert partitions_pdf.task.value_counts(normalize=True).max() < 0.25


def test_skewed_race_bypasses_buckets_and_is_distributed_across_partitions(
    spark, crowded_dir, out_dir
):
    with settings(spark, adaptive_coalescePartitions_enabled=False):
        actual = JOBS["bucketed_laptimes"](spark, crowded_dir, out_dir)
        actual = actual.withColumn("task", F.spark_partition_id()).toArrow()
    assert actual["task"].to_pandas().value_counts(normalize=True).max() < 0.25
    assert_same_rows(
        actual.drop_columns("task"), run_sql("extract_laptimes", crowded_dir)
    )
    assert laps.has_skewed_race(Inputs(spark, out_dir).splits)


@pytest.mark.parametrize(
    "job",
    ["extract_laptimes", "combine_results_with_splits", "split_consistency_audit"],
)
def test_skewed_race_results_match_reference_sql(spark, crowded_dir, job):
    assert_same_rows(JOBS[job](spark, crowded_dir), run_sql(job, crowded_dir))
