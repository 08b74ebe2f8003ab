from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from lapwise.schemas import schema_of
from lapwise.sources import workspace
from lapwise.sources.store import CSV, KeyedStore, Store
from tests.support.compare import values
from tests.support.costs import physical_plan

SCHEMA = schema_of("name", "lap")


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(list(records), SCHEMA).coalesce(1)


def test_missing_table_reads_as_empty_with_schema(spark, out_dir):
    for store in (
        Store(spark, out_dir, SCHEMA),
        KeyedStore(spark, out_dir, SCHEMA, key=["name"]),
    ):
        assert not store.exists()
        assert store.read().dtypes == [("name", "string"), ("lap", "int")]
        assert store.read().isEmpty()


def test_append_matches_columns_by_name_and_is_idempotent_per_tag(spark, out_dir, rows):
    store = Store(spark, out_dir, SCHEMA)
    store.append(rows(("a", 1)).select("lap", "name"))
    for _ in range(2):
        assert values(
            store.append(rows(("b", 2)).selectExpr("name", "0 AS other"), tag="batch-1")
        ) == [("b", None)]
    assert values(store.read()) == [("a", 1), ("b", None)]


def test_replace_retains_previous_version(spark, out_dir, rows):
    store = Store(spark, out_dir, SCHEMA)
    for version in (1, 2, 3):
        store.replace(rows(("a", version)))
    assert (values(store.read()), values(store.previous())) == ([("a", 3)], [("a", 2)])
    assert [Path(path).name for path in store.expired()] == ["00000001-replace"]


def test_failed_write_leaves_table_unchanged(spark, out_dir, rows):
    store = Store(spark, out_dir, SCHEMA)
    store.replace(rows(("a", 1)))
    with pytest.raises(SparkRuntimeException):
        store.replace(
            rows(("b", 2)).selectExpr("name", "int(raise_error('stop')) AS lap")
        )
    assert values(store.read()) == [("a", 1)]
    store.append(rows(("c", 3)))
    assert values(store.read()) == [("a", 1), ("c", 3)]


def test_csv_round_trip_preserves_nulls_and_special_characters(spark, out_dir, rows):
    texts = [
        None,
        "",
        " padded ",
        'a "b", c',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf\r",
        "#hash",
        "null",
        "Žör\t",
    ]
    records = [(text, index) for index, text in enumerate(texts)]
    assert set(
        values(Store(spark, out_dir, SCHEMA, CSV).replace(rows(*records)))
    ) == set(records)


def test_upsert_replaces_all_rows_for_a_key(spark, out_dir, rows):
    store = KeyedStore(spark, out_dir, SCHEMA, key=["name"])
    store.upsert(rows(("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1)))
    store.upsert(rows(("a", 3), (None, 3)), cleared=rows(("a", 0), ("b", 0)))
    store.upsert(rows(("a", 4), ("d", 4)))
    expected = [(None, 3), ("a", 4), ("c", 1), ("d", 4)]
    assert values(store.read()) == expected
    assert values(store.read_keys(rows((None, 0), ("b", 0), ("c", 0), ("c", 1)))) == [
        (None, 3),
        ("c", 1),
    ]
    assert values(store.previous()) == [(None, 3), ("a", 3), ("c", 1)]
    store.compact()
    assert values(store.read()) == expected


def test_clustered_table_auto_compacts_and_key_lookups_scan_few_files(
    spark, out_dir, rows, monkeypatch
):
    monkeypatch.setattr("lapwise.sources.store.WRITES_PER_COMPACTION", 3)
    store = KeyedStore(spark, out_dir, SCHEMA, cluster_by=["name"], key=["name"])
    expected = {}
    store.upsert(rows(("gone", 0), (None, 0)))
    for batch in range(10):
        expected_previous = dict(expected)
        expected |= {None: 0, "often": batch, f"once{batch}": batch}
        deleted_keys_df = rows(("gone", 0)) if batch == 4 else None
        store.upsert(
            rows(("often", batch), (f"once{batch}", batch)),
            deleted_keys_df,
            tag=f"batch{batch}",
        )
    store.upsert(rows(("often", -1)), tag="batch1")

    hot_key_df = store.read_keys(rows(("often", 0)))
    assert values(hot_key_df) == [("often", 9)] and len(hot_key_df.inputFiles()) <= 3
    assert values(store.read_keys(rows((None, 0), ("gone", 0)))) == [(None, 0)]
    store.compact()
    assert (dict(values(store.read())), dict(values(store.previous()))) == (
        expected,
        expected_previous,
    )
    referenced_files = store.read().inputFiles() + store.previous().inputFiles()
    assert len(store.expired()) == 13
    assert not any(
        Path(path).name in file for path in store.expired() for file in referenced_files
    )


def test_compaction_merges_appends_and_rewrites_each_row_once_per_level(
    spark, out_dir, rows, monkeypatch
):
    monkeypatch.setattr("lapwise.sources.store.WRITES_PER_COMPACTION", 3)
    store = Store(
        spark,
        out_dir,
        SCHEMA,
        merge=lambda df: df.groupBy("name").max("lap").toDF(*SCHEMA.names),
    )
    for batch in range(12):
        store.append(
            rows(("often", batch), ("often", -1), (f"once{batch}", 0)), f"batch{batch}"
        )
    assert dict(values(store.read())) == {"often": 11} | {
        f"once{batch}": 0 for batch in range(12)
    }
    assert values(store.as_of("batch1")) == [("often", 1), ("once0", 0), ("once1", 0)]
    assert [commit.level for commit in store.live()] == [2, 0, 0]
    assert spark.read.parquet(f"{out_dir}/*").filter("name = 'once0'").count() == 3
    with pytest.raises(ValueError, match="can't name a write"):
        store.append(rows(), "../elsewhere")


def test_read_keys_returns_all_matches_above_pushdown_limit(
    spark, out_dir, rows, monkeypatch
):
    monkeypatch.setattr("lapwise.sources.clustering.MAX_PUSHED_VALUES", 2)
    store = KeyedStore(spark, out_dir, SCHEMA, cluster_by=["name"], key=["name"])
    store.upsert(rows(*((name, 1) for name in "abcde")))
    assert values(store.read_keys(rows(*((name, 0) for name in "abcez"))), "name") == [
        (name,) for name in "abce"
    ]


def test_release_deletes_only_intermediate_tables(spark, out_dir):
    spark.range(1).write.parquet(out_dir)
    with workspace.releasing_working_tables():
        (df,) = workspace.run_concurrently(
            spark, [lambda: workspace.materialize(spark.range(3), "numbers")]
        )
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert file.exists()
        workspace.release(spark.read.parquet(out_dir))
    assert not file.parent.exists() and Path(out_dir).exists()


def test_only_small_intermediate_tables_are_coalesced_to_one_partition(spark):
    dfs = (
        workspace.materialize_compactly(spark.range(size), "numbers")
        for size in (100, 100_000)
    )
    assert ["Exchange" in physical_plan(df.groupBy("id").count()) for df in dfs] == [
        False,
        True,
    ]


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    df = workspace.materialize(spark.range(3), "numbers")
    assert values(df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
