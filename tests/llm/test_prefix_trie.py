"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lapwise.llm import jobs
from lapwise.llm.conversation_paths import (
    TURN_BYTES,
    conversation_paths,
    split_by_turn_count,
)
from lapwise.llm.digests import hash_id_lists
from lapwise.llm.prefix_trie import prefix_trie
from tests.llm.corpus import with_clashing_columns
from tests.support.compare import assert_same_rows, to_records, values

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def make_turn_rows(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    return [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[dict]:
    """Enumerate every conversation prefix and compute each node's metrics by brute force."""
    conv_ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [node[:-1] for node in conv_ids_by_prefix if node]
    leaves = conv_ids_by_prefix.keys() - parents

    def build_row(node: tuple) -> dict:
        subtree = [other for other in conv_ids_by_prefix if other[: len(node)] == node]
        terminal_ids = [
            str(conv_id)
            for conv_id in conv_ids_by_prefix[node]
            if len(conversations[conv_id]) == len(node)
        ]
        return {
            "conv_id": conv_ids_by_prefix[node][0],
            "depth": len(node),
            "parent_conv_id": conv_ids_by_prefix[node[:-1]][0] if node else None,
            "n_convs": len(conv_ids_by_prefix[node]),
            "n_children": parents.count(node),
            "n_leaves": len(leaves.intersection(subtree)),
            "saved_tokens": sum(
                (len(conv_ids_by_prefix[other]) - 1) * len(other[-1][1].encode())
                for other in subtree
                if other
            ),
            "ends_sha256": sha256(",".join(terminal_ids).encode()).hexdigest(),
        }

    return [build_row(node) for node in conv_ids_by_prefix]


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("block_turns", [1, 40, 100_000])
def test_nodes_are_independent_of_partition_and_block_boundaries(
    spark, many_partitions, monkeypatch, block_turns
):
    rng = random.Random(block_turns)
    choices = [("user", "hi"), ("user", "hé"), ("bot", "hi"), ("bot", "")]
    prefix = rng.choices(choices, k=12)
    conversations = {
        conv_id * 9973: prefix * (conv_id % 3 == 0)
        + rng.choices(choices, k=rng.randrange(6))
        for conv_id in range(-200, 400)
    }
    monkeypatch.setitem(prefix_trie.__kwdefaults__, "block_turns", block_turns)
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    report_df = jobs.build_trie_report(
        spark.createDataFrame(make_turn_rows(conversations), TURNS_SCHEMA), conv_ids_df
    )
    assert_same_rows(report_df, reference_trie(conversations))


@pytest.mark.parametrize("band_turns", [1, 4])
def test_nodes_are_independent_of_conversation_split_points(
    spark, many_partitions, monkeypatch, band_turns
):
    rng = random.Random(band_turns)
    conversations = {0: []}
    for conv_id in rng.sample(range(1, 1000), 150):
        prefix = rng.choice(list(conversations.values()))[: rng.randrange(30)]
        conversations[conv_id] = prefix + rng.choices(
            [("user", "hi"), ("bot", "héllo")], k=rng.randrange(7)
        )
    monkeypatch.setitem(prefix_trie.__kwdefaults__, "band_turns", band_turns)
    monkeypatch.setitem(prefix_trie.__kwdefaults__, "block_turns", 20)
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    report_df = jobs.build_trie_report(
        spark.createDataFrame(make_turn_rows(conversations), TURNS_SCHEMA), conv_ids_df
    )
    assert_same_rows(report_df, reference_trie(conversations))


def test_skewed_conversation_is_split_across_rows_and_tasks(spark, many_partitions):
    turns_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, NULL, id DIV 9) AS conv_id",
        "id * id AS turn",
        "'user' AS role",
        "string(id % 7) AS text",
    )
    short_df, long_df = split_by_turn_count(turns_df, 100, ["turn"])
    assert (
        short_df.count() == 60_000
        and long_df.filter("turn = 9 * place * place").count() == 30_000
    )
    assert (
        max(values(long_df.groupBy(F.spark_partition_id()).count(), "count"))[0]
        < 10_000
    )
    turns_per_row = conversation_paths(turns_df, None, 100).selectExpr(
        f"length(path) DIV {TURN_BYTES} AS n"
    )
    assert tuple(turns_per_row.selectExpr("max(n)", "sum(n)").first()) == (100, 90_000)
    nodes_per_task = [
        pq.read_metadata(file).num_rows
        for file in prefix_trie(turns_df, band_turns=100).nodes.inputFiles()
    ]
    assert sum(nodes_per_task) > 30_000 and max(nodes_per_task) < 10_000


@pytest.mark.parametrize("band_turns", [2, 1024])
def test_handles_edge_case_turns(spark, band_turns):
    long_text = "x" * 3_000_000
    rows = [
        *[(1, None, None, "a"), (1, 7, "user", None), (1, 7, "user", None)],
        *[(2, 0, "", "a"), (2, 1, "user", "")],
        *[(3, 0, "a", ""), (None, 0, "a", ""), (None, 1, "b", "")],
        *[(4, 0, "user", long_text), (5, 0, "user", long_text)],
    ]
    turns_df = with_clashing_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA), "path", "node", "depth", "steps"
    )
    nodes_df, ends_df = prefix_trie(
        turns_df,
        spark.range(5, 7).selectExpr("int(id) AS conv_id"),
        band_turns=band_turns,
    )
    assert values(
        nodes_df,
        "depth",
        "conv_id",
        "parent_conv_id",
        "n_convs",
        "n_ends",
        "n_leaves",
        "saved_bytes",
    ) == [
        (0, 1, None, 7, 1, 3, 3_000_001),
        (1, 1, 1, 2, 0, 1, 1),
        (1, 3, 1, 2, 1, 1, 0),
        (1, 4, 1, 2, 2, 1, 3_000_000),
        (2, None, 3, 1, 1, 1, 0),
        (2, 1, 1, 2, 1, 1, 0),
        (3, 1, 1, 1, 1, 1, 0),
    ]
    depths_df = ends_df.join(nodes_df.select("node", "depth"), "node")
    assert values(depths_df, "conv_id", "depth") == [
        (None, 2),
        (1, 3),
        (2, 2),
        (3, 1),
        (4, 1),
        (5, 1),
        (6, 0),
    ]
    assert {row["parent"] for row in to_records(nodes_df)} - {
        row["node"] for row in to_records(nodes_df)
    } == {None}
    assert jobs.build_trie_report(turns_df.limit(0)).collect() == []


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 3, "user", "b"),
        (2, 3, "user", "a"),
    ]
    assert values(
        prefix_trie(spark.createDataFrame(rows, TURNS_SCHEMA)).nodes, "depth", "n_convs"
    ) == [(0, 2), (1, 2), (2, 2)]


def test_very_long_conversations(spark, many_partitions):
    turns_df = spark.range(60_000).selectExpr(
        "id % 3 AS conv_id",
        "id DIV 3 AS turn",
        "'user' AS role",
        "if(id < 45000, 'ab', string(id)) AS text",
    )
    nodes_df = prefix_trie(turns_df).nodes
    assert nodes_df.count() == 1 + 15_000 + 3 * 5_000
    assert values(
        nodes_df.filter("depth IN (0, 15000)"),
        "depth",
        "n_children",
        "n_leaves",
        "saved_bytes",
    ) == [
        (0, 1, 3, 15_000 * 2 * 2),
        (15_000, 3, 3, 2 * 2),
    ]


def test_long_id_lists_are_hashed_in_chunks(spark):
    df = spark.range(-100_000, 200_000).select(
        F.expr("if(id % 1000 = 0, 'rare', 'common') AS kind"), "id"
    )
    ids_by_kind = {
        "rare": range(-100_000, 200_000, 1000),
        "common": [n for n in range(-100_000, 200_000) if n % 1000],
    }
    expected = {
        kind: sha256(",".join(map(str, ids)).encode()).hexdigest()
        for kind, ids in ids_by_kind.items()
    }
    assert dict(values(hash_id_lists(df, "kind", "id"))) == expected


def test_job_matches_reference(spark, medium_dir):
    conversations = defaultdict(list)
    for conv_id, _, role, text in values(
        spark.read.parquet(f"{medium_dir}/conversations.parquet")
    ):
        conversations[conv_id].append((role, text))
    assert_same_rows(
        jobs.conversation_trie(spark, medium_dir), reference_trie(conversations)
    )
