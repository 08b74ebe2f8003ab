"""Tests for conversation overlap detection. All chat turns are synthetic."""

import random
from os.path import commonprefix

from lapwise.llm.conversation_overlap import (
    compute_conversation_overlaps,
    drop_contained_conversations,
)
from lapwise.llm.prefix_trie import prefix_trie
from tests.llm.corpus import with_clashing_columns
from tests.llm.test_prefix_trie import TURNS_SCHEMA, make_turn_rows
from tests.support.compare import assert_same_rows, values


def test_overlaps_match_brute_force_pairwise_comparison(spark):
    rng, conversations = random.Random(2), {0: []}
    for conv_id in rng.sample(range(1, 1000), 120):
        prefix = rng.choice(list(conversations.values()))[: rng.randrange(20)]
        conversations[conv_id] = prefix + rng.choices(
            [("user", "hi"), ("bot", "héllo")], k=rng.randrange(4)
        )

    def compute_expected_overlap(conv_id: int, turns: list) -> tuple:
        prefix_matches = {
            other_id: other_turns
            for other_id, other_turns in conversations.items()
            if other_turns[: len(turns)] == turns
        }
        is_contained = any(
            other_id < conv_id or other_turns != turns
            for other_id, other_turns in prefix_matches.items()
        )
        earlier = (
            other_turns
            for other_id, other_turns in conversations.items()
            if other_id < conv_id
        )
        new_turns = turns[
            max(
                (len(commonprefix([turns, other_turns])) for other_turns in earlier),
                default=0,
            ) :
        ]
        return (
            conv_id,
            len(turns),
            is_contained,
            len(new_turns),
            sum(len(text.encode()) for _, text in new_turns),
        )

    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    trie = prefix_trie(
        spark.createDataFrame(make_turn_rows(conversations), TURNS_SCHEMA),
        conv_ids_df,
        band_turns=4,
    )
    assert values(compute_conversation_overlaps(trie)) == [
        compute_expected_overlap(*item) for item in sorted(conversations.items())
    ]


def test_drops_duplicate_and_prefix_conversations_and_preserves_other_rows(spark):
    long_text = "word " * 200_000
    retained_rows = [
        (2, None, None, long_text),
        (2, 5, "bot", None),
        (2, 5, "bot", None),
        (4, 0, "user", "else"),
    ]
    contained_rows = [
        (1, 0, "", long_text),
        (3, 0, "", long_text),
        (3, 1, "bot", ""),
        (3, 2, "bot", ""),
        (None, 7, "user", "else"),
    ]
    turns_df = with_clashing_columns(
        spark.createDataFrame(retained_rows + contained_rows, TURNS_SCHEMA),
        "node",
        "is_contained",
    )
    assert_same_rows(
        drop_contained_conversations(turns_df), turns_df.filter("conv_id IN (2, 4)")
    )
    assert drop_contained_conversations(turns_df.limit(0)).collect() == []
