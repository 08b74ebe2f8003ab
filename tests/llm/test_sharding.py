from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lapwise.llm import jobs, sharding
from lapwise.llm.numbering import compute_bucket_offsets, hash_bucket
from tests.llm.corpus import (
    assert_columns_preserved,
    assert_no_python_udfs,
    make_documents_df,
    with_clashing_columns,
)
from tests.support.compare import to_records, values


@pytest.fixture(scope="module")
def mixed(spark):
    source_expr = "CASE WHEN id < 1500 THEN 'web' WHEN id < 1900 THEN 'books' WHEN id < 1990 THEN 'code' END AS source"
    return spark.range(2003).selectExpr("id AS doc_id", source_expr)


def assert_contiguous_and_balanced(rows: list[dict], n_shards: int) -> None:
    slots_by_shard = [
        sorted(row["slot"] for row in rows if row["shard"] == shard)
        for shard in range(n_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert (
        sum(map(len, slots_by_shard)) == len(rows)
        and max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    )


def test_shards_are_ordered_by_fractional_rank_and_stratified_by_source(mixed):
    hashed_df = mixed.select(
        "*",
        F.xxhash64(F.lit(7), "doc_id").alias("h"),
        F.xxhash64(F.lit(7), "source").alias("s"),
    )
    sharded_df = sharding.assign_shards(hashed_df, 8, seed=7)
    assert_no_python_udfs(sharded_df)
    rows = to_records(sharded_df)
    assert_contiguous_and_balanced(rows, 8)

    source_sizes = Counter(row["source"] for row in rows)
    ranks = Counter()
    fractional_ranks = {}
    for row in sorted(rows, key=lambda row: row["h"]):
        fractional_ranks[row["doc_id"]] = (
            ranks[row["source"]] + row["s"] % 2**32 / 2**32
        ) / source_sizes[row["source"]]
        ranks[row["source"]] += 1
    sorted_rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    assert [row["doc_id"] for row in sorted_rows] == sorted(
        fractional_ranks, key=fractional_ranks.get
    )
    counts = Counter((row["shard"], row["source"]) for row in rows)
    assert all(
        abs(counts[shard, source] - size / 8) <= 3
        for shard in range(8)
        for source, size in source_sizes.items()
    )


def test_order_depends_on_seed_but_not_partitioning(mixed):
    baseline = values(sharding.assign_shards(mixed, 3))
    assert values(sharding.assign_shards(mixed.repartition(5), 3)) == baseline
    assert values(sharding.assign_shards(mixed, 3, seed=1)) != baseline


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    rows = [(None, None), (None, "a"), (1, ""), (1, ""), (1, "b" * 1_000_000)]
    docs_df = with_clashing_columns(
        make_documents_df(spark, rows), "shard", "slot"
    ).withColumn("source", F.col("lang"))
    actual = to_records(sharding.assign_shards(docs_df, 8))
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    assert_contiguous_and_balanced(actual, 8)
    assert_columns_preserved(actual)
    assert sharding.assign_shards(docs_df.limit(0), 8).collect() == []


def test_skewed_source_is_distributed_across_tasks(spark):
    df = spark.range(100_000).select(
        F.expr("if(id % 10 = 0, id % 70, -1) AS source"), F.xxhash64("id").alias("draw")
    )
    offsets_df = compute_bucket_offsets(
        df.withColumn("bucket", hash_bucket(spark, F.col("draw"))), ["source"]
    )
    partition_sizes = [
        count
        for _, count in values(
            sharding._generate_ranks(offsets_df).groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 2 * 100_000 / 8


def test_written_shards_are_in_slot_order(mixed, out_dir):
    sharding.write_shards(sharding.assign_shards(mixed, 2), out_dir)
    files = sorted(Path(out_dir, "shard=1").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(1001))


def test_job_reports_sizes_and_checksums(spark, tmp_path):
    docs_df = make_documents_df(spark, [(1, None), (2, "é")]).withColumn(
        "source", F.lit("web")
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    actual = values(
        jobs.stratified_shards(spark, str(tmp_path)),
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "grown_shard",
    )
    assert actual == [(1, 1, 0, "rows", None), (2, 3, 235179326, "rows", None)]
