import math
import sys
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapwise.functions import events, exact, numbers, series, text, times, urls
from tests.support import plain_text
from tests.support.compare import values


def apply(spark, column_fn, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return [row[0] for row in df.select(column_fn(F.col("text"))).collect()]


def assert_outputs(spark, column_fn, expected: dict):
    assert dict(zip(expected, apply(spark, column_fn, expected))) == expected


def test_whitespace_removal_matches_python(spark):
    all_chars = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    )
    assert apply(spark, text.remove_white_space, [all_chars, None]) == [
        plain_text.squeeze(all_chars),
        None,
    ]


def test_number_parses_only_finite_decimals(spark):
    valid_cases = {
        " 9.5 ": 9.5,
        ".5": 0.5,
        "5.": 5.0,
        "+1e1": 10.0,
        "-0.25": -0.25,
        "0": 0.0,
    }
    invalid_inputs = [
        "",
        "nan",
        "inf",
        "9.5d",
        "9.5f",
        "0x1p3",
        "1:02.3",
        "9,5",
        "=2",
        "1e999",
        "9.5\n",
        "\t9",
        None,
    ]
    assert_outputs(
        spark, numbers.number, {**valid_cases, **dict.fromkeys(invalid_inputs)}
    )


def test_whole_number_rejects_fractions_and_overflow(spark):
    expected = {
        "2": 2,
        "2.0": 2,
        "2e1": 20,
        "-2147483648": -(2**31),
        "2147483648": None,
        "2.5": None,
        "[3]": None,
    }
    assert_outputs(spark, numbers.whole_number, expected)


def test_recorded_zeros_parse_as_null(spark):
    assert_outputs(
        spark,
        numbers.recorded_seconds,
        {"9.512": 9.512, "0.000": None, "-0": None, "0.95e1": 9.5, "9.5d": None},
    )
    assert_outputs(
        spark,
        numbers.recorded_position,
        {"3": 3, "12": 12, " 3": 3, "0": None, "0.0": None, "-": None, "": None},
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("0123456789.eE+- dx", max_size=6), min_size=200, max_size=200))
def test_number_parsers_match_python(spark, texts):
    assert apply(spark, numbers.recorded_seconds, texts) == [
        plain_text.number(value) or None for value in texts
    ]
    assert apply(spark, numbers.recorded_position, texts) == [
        plain_text.parse_int(value) or None for value in texts
    ]


def test_durations_are_normalized_and_other_formats_unchanged(spark):
    durations = {
        "0 days, 0:01:31.2": "91.200",
        "1 day, 2:03:04.5": "93784.500",
        "-1 days, 23:59:59.9": "-0.100",
        "0 days, 0:00:01.0005": "1.000",
        "0 days, 0:00:01.0015 (hand)": "1.002",
        "0 days, 0:00:01.00050000000000000000001": "1.001",
        "0 days, 0:00:01.00149999999999999999999": "1.001",
        "0 days, 0:01:30 approx.": "90.000",
    }
    non_durations = [
        "41.234",
        "1:30.5",
        "0 days, 0:01:30",
        " 0 days, 0:01:30.5",
        "0 Days, 0:01:30.5",
        "",
        None,
    ]
    assert_outputs(
        spark,
        times.tidy_time,
        {**durations, **{value: value for value in non_durations}},
    )
    assert_outputs(
        spark,
        times.duration_seconds,
        {"-1 days, 23:59:59.9": -0.1, **dict.fromkeys(non_durations)},
    )


def test_elapsed_seconds_parses_optional_minutes(spark):
    assert_outputs(
        spark,
        times.elapsed_seconds,
        {"53.25": 53.25, "1:02.5": 62.5, "2:00": 120.0, "0:00.0": None, "1:2:3": None},
    )


def test_event_title_parsing(spark):
    assert_outputs(
        spark,
        events.event_instance,
        {"500m(1)": 1, "500m(2)": 2, "(2)(1)": 1, "500m(3)": -1},
    )
    unsupported_titles = [
        "",
        "OverallClassification",
        "BRACKET#2",
        "500mFINAL",
        "TeamChampionshipX",
    ]
    assert_outputs(
        spark,
        events.is_treatable,
        {"500m": True, "500mFinal": True, **dict.fromkeys(unsupported_titles, False)},
    )


def test_resolve_url_matches_rfc_3986_examples(spark):
    expected = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g": "http://a/b/c/g",
        "g/": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        "g;x?y#s": "http://a/b/c/g;x?y#s",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "..": "http://a/b/",
        "../..": "http://a/",
        "../../../g": "http://a/g",
        "/./g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "g#s/../x": "http://a/b/c/g#s/../x",
        "g//h?": "http://a/b/c/g//h?",
        "HTTP://B/x/../a b": "HTTP://B/a b",
    }
    assert_outputs(
        spark,
        lambda href: urls.resolve_url(F.lit("http://a/b/c/d;p?q"), href),
        expected,
    )
    assert_outputs(
        spark,
        lambda href: urls.resolve_url(F.lit("https://a"), href),
        {"g": "https://a/g", "?y": "https://a?y"},
    )


def test_extract_query_param_returns_first_non_empty_value(spark):
    expected = {
        "/x?gen=w&gen=x": "w",
        "/x?gen=&gen=m": "m",
        "/x?a=1&gen=a+b%C3%A9#gen=x": "a bé",
        "/x?gen=100%": "100%",
        "/x?%67en=w": "w",
        "/x?agen=w": None,
        "/x#?gen=w": None,
        None: None,
    }
    assert_outputs(spark, lambda url: urls.extract_query_param(url, "gen"), expected)


def test_exact_mean_rounds_ties_to_even(spark):
    pairs_df = spark.range(7000, 12000).selectExpr(
        "id", "explode(array(id / 1000, (id + 1) / 1000, NULL)) AS time"
    )
    means = values(
        pairs_df.groupBy("id").agg(exact.exact_mean("time", 3).alias("mean"))
    )
    assert means == [
        (low, round(Fraction(2 * low + 1, 2)) / 1000) for low in range(7000, 12000)
    ]


def test_exact_mean_handles_weights_nulls_and_extreme_values(spark):
    rows = [
        ("weighted", 9.0, 3),
        ("weighted", 9.02, 1),
        ("none", None, 1),
        ("huge", 1e300, 1),
        ("huge", 9.0, 1),
    ]
    rows += [("large", 1e12, 1), ("large", 9.0, 2)]
    groups = spark.createDataFrame(rows, "name STRING, time DOUBLE, n INT").groupBy(
        "name"
    )
    means = dict(
        values(groups.agg(exact.exact_mean("time", 2, weight="n").alias("mean")))
    )
    assert means == {
        "weighted": 9.0,
        "none": None,
        "huge": 5e299,
        "large": 333333333339.33,
    }


def test_series_statistics(spark):
    positions = F.lit([3, 1, 1, 2, 1])
    statistics = [
        series.mean(positions),
        series.stddev(positions),
        series.slope(positions),
    ]
    row = (
        spark.range(1)
        .select(*statistics, series.squared_distance(positions, F.lit([1.0] * 5)))
        .first()
    )
    assert list(row) == pytest.approx([1.6, math.sqrt(0.64), -0.3, 5])
