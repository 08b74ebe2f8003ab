import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lapwise.llm import jobs, packing
from lapwise.llm.segments import resolve_tokenizer_path
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_prose,
    with_clashing_columns,
)
from tests.support.compare import to_records, values


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    """Pack the pieces one at a time using best-fit decreasing and return the sorted bin loads."""
    loads = []
    for length in sorted(lengths, reverse=True):
        feasible_loads = [load for load in loads if load + length <= capacity]
        if feasible_loads:
            loads.remove(max(feasible_loads))
        loads.append(max(feasible_loads, default=0) + length)
    return sorted(loads)


def get_bin_loads(rows: list[dict]) -> list[int]:
    loads = Counter()
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == loads[row["sequence_id"]]
        loads[row["sequence_id"]] += row["length"]
    assert sorted(loads) == list(range(len(loads)))
    return sorted(loads.values())


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(jobs.PACKING_TOKENIZER)))


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 40), st.data())
def test_planned_runs_match_sequential_best_fit_decreasing(capacity, data):
    counts = data.draw(st.dictionaries(st.integers(1, capacity), st.integers(1, 25)))
    rows = [
        {
            "length": length,
            "sequence_id": first_sequence + n // per_sequence,
            "offset": first_offset + n % per_sequence * length,
        }
        for length, _, n_pieces, first_sequence, per_sequence, first_offset in packing.plan_runs(
            counts, capacity
        )
        for n in range(n_pieces)
    ]
    assert Counter(row["length"] for row in rows) == counts
    assert get_bin_loads(rows) == best_fit_decreasing(
        list(Counter(counts).elements()), capacity
    )


def test_plan_stays_small_for_billions_of_pieces():
    rng = random.Random(1)
    assert (
        len(
            packing.plan_runs(
                {length: rng.randrange(10**8) for length in range(1, 2049)}, 2048
            )
        )
        < 10_000
    )


def test_edge_case_rows_are_split_packed_and_assembled_losslessly(spark, library):
    rows = [
        (1, None),
        (2, ""),
        (3, "a" + " a" * 14),
        (4, "a" + " a" * 15),
        (5, make_prose(3000, 1)),
    ]
    rows += [(6, "x  <|endoftext|>\r\n y"), (None, "no id"), (7, "twice"), (7, "twice")]
    docs_df = with_clashing_columns(
        make_documents_df(spark, rows), "piece", "length"
    ).coalesce(2)
    pieces_df = packing.tokenize_and_split(
        docs_df, resolve_tokenizer_path(jobs.PACKING_TOKENIZER), 16
    )
    packed_df = packing.pack(with_clashing_columns(pieces_df, "offset", "first"), 16)
    actual = to_records(packed_df)
    assert_columns_preserved(actual)
    assert get_bin_loads(actual) == best_fit_decreasing(
        [row["length"] for row in actual], 16
    )

    sequences = {
        row["sequence_id"]: row
        for row in to_records(packing.assemble_sequences(packed_df))
    }
    reconstructed = defaultdict(list)
    expected = defaultdict(list)
    for row in sorted(actual, key=lambda row: row["piece"]):
        sequence = sequences[row["sequence_id"]]
        assert row["offset"] in sequence["offsets"] and (
            row["piece"] == 0 or row["length"] == 16
        )
        reconstructed[row["doc_id"]] += np.frombuffer(sequence["ids"], "<u4")[
            row["offset"] :
        ][: row["length"]].tolist()
    for doc_id, text in rows:
        expected[doc_id] += [
            *library.encode(text or "", add_special_tokens=False).ids,
            0,
        ]
    assert reconstructed == expected
    assert values(
        packed_df.filter("doc_id IN (3, 4)"), "doc_id", "start", "length"
    ) == [(3, 0, 16), (4, 0, 1), (4, 1, 16)]


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert jobs.build_packing_layout(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack(
            spark.sql(
                "SELECT 1 AS doc_id, 0 AS piece, explode(array(3, 9, NULL)) AS length"
            ),
            8,
        )


def test_job_matches_reference_tokenizer_and_best_fit_decreasing(
    spark, small_dir, library
):
    actual = to_records(jobs.packed_pieces(spark, small_dir))
    texts = values(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id", "text"
    )
    token_ids = {
        doc_id: np.array(
            [*library.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for doc_id, text in texts
    }
    assert all(
        row["ids_crc32"]
        == zlib.crc32(token_ids[row["doc_id"]][row["start"] :][: row["length"]])
        for row in actual
    )
    assert sum(row["length"] for row in actual) == sum(map(len, token_ids.values()))
    assert get_bin_loads(actual) == best_fit_decreasing(
        [row["length"] for row in actual], 2048
    )
