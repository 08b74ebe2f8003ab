import random
from hashlib import sha256
from os.path import commonprefix

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from lapwise.llm import jobs, periodic_runs, suffix_arrays
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    plan,
    make_prose,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, to_records, values

sequences = st.lists(
    st.lists(st.integers(1, 3), max_size=4).flatmap(
        lambda unit: st.sampled_from([unit, unit * 3])
    )
)


def concat_with_sentinels(segments: list[list[int]]) -> np.ndarray:
    return np.array([0, *(symbol for segment in segments for symbol in segment), 9])


def reference_runs(words: list, min_words: int) -> list[tuple[int, int, int]]:
    """Find maximal runs by brute force, trying periods in ascending order so each run keeps its smallest period."""
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // 2 + 1):
        repeats = np.concatenate(
            [[False], symbols[period:] == symbols[:-period], [False]]
        )
        for start, end in (
            np.flatnonzero(repeats[1:] != repeats[:-1]).reshape(-1, 2).tolist()
        ):
            if end - start + period >= max(min_words, 2 * period):
                min_periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_report(doc_id: int, words: list[bytes]) -> dict:
    runs = reference_runs(words, 12)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    start, length, period = min(
        runs, key=lambda run: (-run[1], run[0], run[2]), default=(None, None, None)
    )
    collapsed_words = [
        word for pos, word in enumerate(words) if pos not in dropped_positions
    ]
    return {
        **{
            "doc_id": doc_id,
            "n_runs": len(runs),
            "start": start,
            "length": length,
            "period": period,
        },
        "exponent_milli": 1000 * length // period if runs else None,
        "runs_sha256": sha256(
            "".join("{},{},{}\n".format(*run) for run in runs).encode()
        ).hexdigest(),
        "collapsed_sha256": sha256(b" ".join(collapsed_words)).hexdigest(),
    }


@given(sequences)
def test_suffix_and_lcp_arrays_match_brute_force(segments):
    symbols = concat_with_sentinels(segments)
    suffix_array, ranks = suffix_arrays.build_suffix_array(symbols)
    suffixes = [symbols[start:].tolist() for start in suffix_array]
    assert suffixes == sorted(suffixes) and ranks[suffix_array].tolist() == list(
        range(len(symbols))
    )
    lcp_lengths = [len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])]
    assert suffix_arrays.build_lcp_array(symbols, suffix_array, ranks).tolist() == [
        0,
        *lcp_lengths,
        0,
    ]


@given(sequences)
def test_squares_and_runs_match_brute_force(segments):
    text = concat_with_sentinels(segments).tolist()
    squares = {
        (end, period)
        for end in range(len(text))
        for period in range(1, end // 2 + 1)
        if text[end - 2 * period : end - period] == text[end - period : end]
        and text[end] != text[end - period]
    }
    assert (
        set(zip(*periodic_runs.find_branching_squares(concat_with_sentinels(segments))))
        == squares
    )
    assert list(
        map(tuple, periodic_runs.find_maximal_runs(concat_with_sentinels(segments)))
    ) == reference_runs(text, 0)


def test_finds_all_fibonacci_word_runs_with_small_batches(monkeypatch):
    monkeypatch.setattr(periodic_runs, "STEP_CELLS", 100)
    prev_word, word = [1], [1, 2]
    while len(word) < 2000:
        prev_word, word = word, word + prev_word
    assert list(
        map(tuple, periodic_runs.find_maximal_runs(concat_with_sentinels([word])))
    ) == reference_runs(concat_with_sentinels([word]).tolist(), 0)


def test_collapses_runs_and_preserves_edge_case_rows(spark):
    phrase = make_prose(7, "loop")
    long_text = make_prose(150_000, "long")
    cases = [
        (
            1,
            f" one\n{phrase}\t{phrase}  {phrase}\n\ntwo ",
            [(1, 21, 7)],
            f" one\n{phrase}\n\ntwo ",
        ),
        (2, "ha " * 11, [], "ha " * 11),
        (3, "ha " * 12, [(0, 12, 1)], "ha "),
        (3, "ha " * 12, [(0, 12, 1)], "ha "),
        (
            None,
            ("ha " * 12 + "ho ") * 2,
            [(0, 12, 1), (0, 26, 13), (13, 12, 1)],
            "ha ho ",
        ),
        (4, None, [], None),
        (5, "", [], ""),
        (6, " \n", [], " \n"),
        (7, "ä\N{NO-BREAK SPACE}" * 30, [], "ä\N{NO-BREAK SPACE}" * 30),
        (8, f"{long_text} {long_text}", [(0, 300_000, 150_000)], long_text),
        (
            9,
            "b " * 200_000 + "a " + "b " * 100_000 + "c",
            [(0, 200_000, 1), (200_001, 100_000, 1)],
            "b a b c",
        ),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, [case[:2] for case in cases]).coalesce(1),
        "runs",
        "found",
    )
    actual = to_records(periodic_runs.find_runs(docs_df))
    assert [[tuple(run.values()) for run in row["runs"]] for row in actual] == [
        case[2] for case in cases
    ]
    assert [row["collapsed"] for row in actual] == [case[3] for case in cases]
    assert_columns_preserved(actual)
    assert periodic_runs.find_runs(docs_df.limit(0)).collect() == []


def test_runs_do_not_cross_document_boundaries(spark):
    rng = random.Random(3)
    texts = [
        " ".join(rng.choices("ab", [9, 1], k=rng.randrange(40))) for _ in range(300)
    ] + ["\t a  b\r\nc \n"]
    report_df = jobs.build_periodic_run_report(
        make_documents_df(spark, list(enumerate(texts)))
    )
    assert_same_rows(
        report_df,
        [
            reference_report(doc_id, text.encode().split())
            for doc_id, text in enumerate(texts)
        ],
    )
    assert (
        "Exchange" not in plan(report_df)
        and plan(report_df).count("ArrowEvalPython") == 1
    )


def test_null_and_empty_texts_report_empty_string_hashes(spark):
    report_df = jobs.build_periodic_run_report(
        make_documents_df(spark, [(1, None), (2, ""), (3, " \n")])
    )
    assert_same_rows(report_df, [reference_report(doc_id, []) for doc_id in (1, 2, 3)])


def test_job_matches_reference(spark, small_dir):
    texts = values(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        reference_report(doc_id, text.encode().split()) for doc_id, text in texts
    ]
    assert any(row["n_runs"] for row in expected)
    assert_same_rows(jobs.document_runs(spark, small_dir), expected)
