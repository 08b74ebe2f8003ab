import random
import re
from collections import Counter

import pytest

from lapwise.llm import jobs, quality
from lapwise.llm.quality import Rule
from tests.llm.corpus import (
    assert_columns_preserved,
    assert_no_python_udfs,
    make_documents_df,
    plan,
    make_prose,
    run_sql,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, pick, to_records, values


def reference_counts(text: str | None) -> dict:
    words = re.findall("[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search("[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + n
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for n in range(3)
            }
        ),
    }


def test_counts_match_reference_on_edge_case_texts(spark):
    rng = random.Random(1)
    noise = [
        "".join(
            rng.choices(
                ["a", "b", "😀", "#", " ", " ", "\n", "\r", "\x0b", "\xa0"], k=80
            )
        )
        for _ in range(200)
    ]
    texts = [
        None,
        "",
        " \n\t",
        "a",
        "a a a",
        "a a a a",
        "x\nx\n \n \nx ",
        make_prose(200_000, 1),
        "a b " * 50_000,
        *noise,
    ]
    rows = [*enumerate(texts), (None, "a b c a b c"), (3, "a")]
    actual = to_records(
        quality.assess_quality(
            with_clashing_columns(make_documents_df(spark, rows), "kept", "N_WORDS")
        )
    )
    assert len(actual) == len(rows)
    assert_columns_preserved(actual)
    for row in actual:
        assert pick(row, *reference_counts("")) == reference_counts(row["text"])
        assert row["kept"] == (not row["failed_rules"])


def test_each_rule_flags_its_violation_and_clean_text_passes(spark):
    lines = [make_prose(12, seed) for seed in range(10)]
    # Synthetic texts, keyed by the rule each one deliberately violates ("" is the clean text).
    texts = {
        "": "\n".join(lines),
        "too_short": make_prose(49, 1),
        "repeated_phrases": f"{make_prose(40, 1)} " * 2,
        "word_length": make_prose(60, 1) + " " + "x" * 400,
        "symbols": make_prose(60, 1) + "#" * 7,
        "stop_words": " ".join(
            word for word in make_prose(100, 1).split() if len(word) > 3
        ),
        "repeated_lines": make_prose(200, 1) + "\nhello" * 4,
        "bullet_lines": "\n".join(f" - {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}..." for line in lines),
    }
    docs_df = make_documents_df(spark, list(enumerate(texts.values())))
    assert [
        ",".join(failed)
        for _, failed in values(
            quality.assess_quality(docs_df), "doc_id", "failed_rules"
        )
    ] == list(texts)
    assert values(quality.filter_by_quality(docs_df)) == [(0, texts[""])]


def test_ratio_equal_to_threshold_passes(spark):
    docs_df = make_documents_df(
        spark, [(1, "### a b c d e f g h i"), (2, "#### a b c d e f g h i"), (3, None)]
    )
    rules = [Rule("few", "n_symbols", "n_words", at_most=0.3)]
    assert values(quality.filter_by_quality(docs_df, rules), "doc_id") == [(1,), (3,)]
    assert quality.filter_by_quality(docs_df, []).count() == 3


def test_handles_empty_input_and_rejects_unknown_counts(spark):
    assert quality.assess_quality(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="n_vowels"):
        Rule("vowels", "n_vowels")


def test_filter_plan_has_no_python_udfs_or_shuffle(spark, small_dir):
    filtered_df = quality.filter_by_quality(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    assert_no_python_udfs(filtered_df)
    assert "Exchange" not in plan(filtered_df)


def test_job_matches_sql(spark, medium_dir):
    assert_same_rows(
        jobs.quality_verdicts(spark, medium_dir),
        run_sql("quality_verdicts", medium_dir),
    )
