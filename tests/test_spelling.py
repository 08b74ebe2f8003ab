"""Tests of spelling suggestions against brute-force edit distances."""

import random

import pytest
from pyspark.sql import functions as F

from lapwise.domain import INDIVIDUAL_EVENTS
from lapwise.operators import spelling
from lapwise.operators.relational import TILE_KEY, in_tiles
from lapwise.plans import exports
from tests.support.compare import values
from tests.support.tables import read_rows

TEXTS_SCHEMA = "kind string, text string"


def distance(left: str, right: str) -> int:
    left, right = ("".join(text.split()).lower() for text in (left, right))
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def brute_force_matches(
    unknown: set[tuple], known: set[tuple], max_distance: int
) -> list[tuple]:
    rows = []
    for kind, text in sorted(unknown):
        ranked = sorted(
            (distance(text, candidate), candidate)
            for candidate_kind, candidate in known
            if candidate_kind == kind
        )
        nearest = [
            candidate
            for dist, candidate in ranked
            if dist == ranked[0][0] <= max_distance
        ]
        rows.append(
            (kind, text, nearest[0], ranked[0][0], len(nearest))
            if nearest
            else (kind, text, None, None, 0)
        )
    return rows


@pytest.mark.parametrize("limit", [0, 3])
def test_suggestions_match_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(spelling, "_TILE_TEXTS", 7)
    rng = random.Random(1)
    alphabet = "abcAé漢😀 İΣ"

    def random_text(length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    def add_typos(word: str) -> str:
        for _ in range(rng.randrange(6)):
            pos = rng.randint(0, len(word))
            word = (
                word[:pos]
                + random_text(rng.randrange(2))
                + word[pos + rng.randrange(2) :]
            )
        return word

    known = {("many", random_text(rng.randrange(16))) for _ in range(120)} | {
        ("few", "xy"),
        ("long", random_text(300)),
    }
    unknown = {(kind, add_typos(word)) for kind, word in sorted(known) * 3}
    unknown |= {("few", ""), ("few", "abc"), ("none", "a")}
    queries_df = spark.createDataFrame(
        [*unknown, *unknown, ("many", None)], TEXTS_SCHEMA
    )
    actual = values(
        spelling.find_nearest_spellings(
            queries_df, spark.createDataFrame([*known, *known], TEXTS_SCHEMA), limit
        )
    )
    assert actual == brute_force_matches(unknown, known, limit)
    assert {row[3] for row in actual} == {None, *range(limit + 1)}


def test_unrelated_names_produce_few_candidate_pairs(spark):
    names_df = spark.range(10_000).selectExpr(
        "id", "'athlete' AS kind", "conv(left(md5(string(id)), 16), 16, 26) AS form"
    )
    known_df = names_df.where("id >= 5000").selectExpr(
        "*", "form AS suggestion", "1 AS spellings"
    )
    pairs_df = spelling._build_qgram_signatures(names_df.where("id < 5000"), 3).join(
        spelling._build_chunk_signatures(known_df, 3), "signature"
    )
    assert pairs_df.count() < 5000 * 5000 / 500


def test_tiled_join_distributes_skewed_key_and_preserves_all_pairs(spark):
    left_df, right_df = (
        spark.range(600).selectExpr("if(id < 400, 0, id) AS key", f"id AS {side}")
        for side in "ab"
    )
    tiled_dfs = in_tiles(left_df, right_df, "key", 50, 50)
    pairs = (
        tiled_dfs[0]
        .join(tiled_dfs[1].hint("merge"), ["key", *TILE_KEY])
        .select("a", "b", F.spark_partition_id().alias("task"))
    )
    pairs = pairs.toPandas()
    assert len(pairs) == len(pairs.drop_duplicates(["a", "b"])) == 400 * 400 + 200
    assert pairs.task.value_counts(normalize=True).max() < 0.25


def test_job_suggests_titles_and_names(spark, rough_dir):
    results, requests = (
        read_rows(rough_dir, table) for table in ("race_results", "profile_requests")
    )
    known_names = {
        ("athlete", row["name"]) for row in results if row["event"] in INDIVIDUAL_EVENTS
    } - {("athlete", None)}
    unknown_names = {
        ("athlete", row["name"]) for row in requests if row["name"] is not None
    } - known_names
    unknown_titles = {
        ("event", title)
        for (title,) in values(exports.unknown_event_titles(spark, rough_dir), "title")
    }
    aliases = {
        ("event", row["raw_title"]) for row in read_rows(rough_dir, "event_aliases")
    }
    assert unknown_names and unknown_titles
    assert values(exports.suggest_spellings(spark, rough_dir)) == brute_force_matches(
        unknown_names | unknown_titles, known_names | aliases, 3
    )
