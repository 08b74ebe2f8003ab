import random

import numpy as np

from lapwise.llm import chunk_dedup, jobs
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_prose,
    with_clashing_columns,
)
from tests.support.compare import to_records, values


def split_into_chunks(text: str) -> list[bytes]:
    return [
        text.encode()[start:end]
        for start, end in chunk_dedup.find_chunk_boundaries(text.encode(), 25, 12)
    ]


def reference_chunk_bounds(
    data: bytes, min_words: int = 25, window: int = 12
) -> list[tuple[int, int]]:
    """Return the (start, end) byte offsets of each chunk, computing the rolling hash one byte at a time."""
    gear_table = chunk_dedup.GEAR_TABLE.tolist()
    rolling_hash = 0
    words = []
    line_ends = set()
    for offset, byte in enumerate(data):
        rolling_hash = (2 * rolling_hash + gear_table[byte]) % 2**16
        if byte == ord("\n"):
            line_ends.add(len(words))
        elif byte not in b" \t\r\v\f":
            start = words.pop()[0] if words and words[-1][1] == offset else offset
            words.append((start, offset + 1, rolling_hash))
    line_ends.add(len(words))
    windows = (range(first, first + window) for first in range(len(words) - window + 1))
    cut_points = {
        0,
        *line_ends,
        *(min(indices, key=lambda i: words[i][2]) + 1 for indices in windows),
    }
    spans = {
        (cut, min(c for c in cut_points if c >= cut + min_words))
        for cut in cut_points
        if cut + min_words <= len(words)
    }
    spans |= {
        (max(c for c in cut_points if c <= end - min_words), end)
        for end in line_ends
        if end >= min_words
    }
    return sorted((words[first][0], words[end - 1][1]) for first, end in spans)


def test_gear_hashes_match_sequential_rolling_hash():
    data = random.Random(1).randbytes(300)
    rolling_hash = 0
    expected = []
    for byte in data:
        expected.append(
            rolling_hash := ((rolling_hash << 1) + int(chunk_dedup.GEAR_TABLE[byte]))
            & 0xFFFF
        )
    assert (
        chunk_dedup.compute_gear_hashes(np.frombuffer(data, np.uint8)).tolist()
        == expected
    )


def test_insertion_changes_only_nearby_chunks():
    head = make_prose(1000, 1)
    tail = make_prose(1000, 2)
    before = split_into_chunks(f"{head} {tail}")
    after = split_into_chunks(f"{head} three new words {tail}")
    assert (
        len(set(map(len, before))) > 20
        and min(len(chunk.split()) for chunk in before) == 25
    )
    assert len(before) > 250 and len(set(before) - set(after)) < 12


def test_deduplicates_passages_over_fifty_words_at_any_offset(spark):
    passages = [make_prose(51, f"passage {n}") for n in range(150)]
    rows = [
        (
            n,
            f"{make_prose(n % 40 + 1, n)} {n} {passages[n % 150]} {n} {make_prose(30, -n - 1)}",
        )
        for n in range(450)
    ]
    actual = values(
        chunk_dedup.remove_duplicate_chunks(make_documents_df(spark, rows)),
        "doc_id",
        "text",
    )
    for (doc_id, text), (_, deduplicated) in zip(rows, actual, strict=True):
        if doc_id < 150:
            assert deduplicated == text
        else:
            assert len(text.split()) - len(deduplicated.split()) >= 25
            assert deduplicated.startswith(
                make_prose(doc_id % 40 + 1, doc_id)
            ) and deduplicated.endswith(make_prose(30, -doc_id - 1))


def test_handles_repeated_lines_duplicate_rows_and_edge_cases(spark):
    shared = make_prose(60, "shared")
    short = make_prose(24, "short")
    long = make_prose(100_000, "long")
    cases = [
        (None, f"{shared}\n{short}", f"{shared}\n{short}"),
        (1, f"one\n{shared}\ntwo", "one\ntwo"),
        (1, f"one\n{shared}\ntwo", "one\ntwo"),
        (1, f"{shared}\nthree", "three"),
        (2, f"four\n{shared}", "four"),
        (3, f"five\n{short}\nsix", f"five\n{short}\nsix"),
        (4, None, None),
        (5, "", ""),
        (6, long, long),
        (6, long, long),
        (7, long, ""),
        (
            8,
            f"{make_prose(30, 8)}\nseven\n{make_prose(30, 8)}\n",
            f"{make_prose(30, 8)}\nseven\n",
        ),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, [case[:2] for case in cases]), "removed", "repeats"
    )
    actual = to_records(chunk_dedup.remove_duplicate_chunks(docs_df))
    assert sorted(repr((row["doc_id"], row["text"])) for row in actual) == sorted(
        repr(case[::2]) for case in cases
    )
    assert {row["n_removed_bytes"] for row in actual if row["doc_id"] in (1, 2)} == {
        len(shared.encode())
    }
    assert_columns_preserved(actual)
    assert chunk_dedup.remove_duplicate_chunks(docs_df.limit(0)).collect() == []


def test_job_matches_single_pass_reference_deduplication(
    spark, medium_dir, monkeypatch
):
    monkeypatch.setattr("lapwise.operators.relational.BROADCAST_BYTES", -1)
    seen = set()
    actual = values(
        jobs.deduplicated_texts(spark, medium_dir), "doc_id", "text", "removed"
    )
    texts = values(
        spark.read.parquet(f"{medium_dir}/documents.parquet"), "doc_id", "text"
    )
    for (_, text), (_, deduplicated, removed) in zip(texts, actual, strict=True):
        data = text.encode()
        masked = bytearray(data)
        for start, end in reference_chunk_bounds(data):
            if data[start:end] in seen:
                masked[start:end] = b" " * (end - start)
            seen.add(data[start:end])
        assert deduplicated.encode().split() == masked.split()
        assert bool(removed) == (deduplicated != text)
