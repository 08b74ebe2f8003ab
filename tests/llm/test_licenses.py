import re
from textwrap import indent

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapwise.llm import jobs, licenses
from tests.llm.corpus import make_documents_df, make_prose, with_clashing_columns
from tests.support.compare import to_records, values

SEQUENCES = st.lists(st.text("abc", max_size=12), min_size=1, max_size=4)
FULL_TEXTS = dict(reversed(licenses.load_default_templates()))


@settings(max_examples=400, deadline=None)
@given(SEQUENCES, st.text("abcd", max_size=25))
def test_matching_statistics_give_longest_suffix_found_in_any_template(templates, text):
    expected = [
        max(
            length
            for length in range(end + 1)
            if any(text[end - length : end] in template for template in templates)
        )
        for end in range(1, len(text) + 1)
    ]
    match_lengths = {
        position: length
        for position, length, _ in licenses.SuffixAutomaton(
            templates
        ).matching_statistics(text)
    }
    assert [match_lengths.get(position, 0) for position in range(len(text))] == expected


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"{make_prose(20, 1)}\n{indent(text, '# ')}\n{make_prose(20, 2)}"
        for text in FULL_TEXTS.values()
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    actual = values(
        licenses.scan_licenses(docs_df), "doc_id", "n_words", "spans", "score"
    )
    for label, (_, n_words, spans, score) in zip(FULL_TEXTS, actual, strict=True):
        assert spans == [
            {
                "label": label,
                "first_word": 20,
                "last_word": n_words - 21,
                "coverage": 1.0,
            }
        ]
        assert score == 1.0


def test_matches_are_chained_across_edits_only_when_ordered_and_nearby(spark):
    mit_words = FULL_TEXTS["mit"].split()
    thirds = [" ".join(mit_words[start : start + 55]) for start in (0, 55, 110)]
    texts = [
        FULL_TEXTS["mit"]
        .replace("AUTHORS", "EXAMPLE COMPANY AND FRIENDS")
        .replace("free of charge, ", ""),
        f"{FULL_TEXTS['mit']} {make_prose(100_000, 1)} {FULL_TEXTS['mit']} {FULL_TEXTS['isc']}",
        " ".join(thirds[::-1]),
        f" {make_prose(50, 1)} ".join(thirds),
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    edited, repeated, reordered, scattered = sorted(
        to_records(licenses.scan_licenses(docs_df, list(FULL_TEXTS.items()))),
        key=lambda row: row["doc_id"],
    )
    assert edited["labels"] == ["mit"] and 0.95 < edited["score"] < 1
    assert [span["label"] for span in repeated["spans"]] == ["mit", "mit", "isc"]
    assert reordered["spans"] == scattered["spans"] == []


def test_handles_ties_and_empty_input_and_rejects_short_templates(spark):
    duplicate_templates = [("b", "one two three four"), ("a", "one two three four")]
    docs_df = make_documents_df(spark, [(1, "One, two, three, four!")])
    assert values(licenses.scan_licenses(docs_df, duplicate_templates), "labels") == [
        (["a"],)
    ]
    assert licenses.scan_licenses(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="min_match"):
        licenses.scan_licenses(make_documents_df(spark, []), [("a", "one two")])


def test_job_counts_every_base_phrase(spark, small_dir, tmp_path):
    rows = [
        (None, "MIT license"),
        (-1, None),
        (-2, ""),
        (-3, "mit_LICENSE, apache\nlicense; mit license"),
        (-3, "x"),
    ]
    rows += [
        (-4, "GNU Lesser General Public License"),
        (-5, "permit license, mit licenseé, MİT license"),
    ] * 2
    rows += values(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id", "text"
    )
    with_clashing_columns(
        make_documents_df(spark, rows), "labels", "base"
    ).write.parquet(str(tmp_path / "documents.parquet"))

    expected = []
    for doc_id, text in rows:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        matches = [
            (start, label)
            for phrase, label in licenses.BASE_PHRASES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    actual = values(jobs.license_findings(spark, str(tmp_path)))
    assert sorted(map(repr, (row[:6] for row in actual))) == sorted(map(repr, expected))
    for *_, base_labels, labels, score in actual:
        assert (
            set(base_labels.split(",")) - {""} <= set(labels.split(","))
            and 0 <= score <= 1
        )
    assert {row[6] for row in actual if row[0] == -4} == {"gpl,lgpl"}
