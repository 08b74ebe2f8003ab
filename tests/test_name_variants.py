"""Tests of name variant grouping against brute-force edit distances and held-out athlete IDs."""

import random
from collections import defaultdict
from itertools import combinations

from lapwise.operators import graphs, name_variants
from lapwise.operators.spelling import spelling_links
from lapwise.plans import rivals
from tests.support.compare import values
from tests.support.tables import make_df, read_rows, result
from tests.test_spelling import distance


def test_spelling_edges_yield_same_components_as_brute_force(spark):
    rng = random.Random(5)
    texts = {
        (rng.choice("xy"), "".join(rng.choices("abcA", k=rng.randrange(12))))
        for _ in range(130)
    }
    root_by_text = {text: text for _, text in texts}
    for (kind, text), (other_kind, other_text) in combinations(texts, 2):
        if kind == other_kind and distance(text, other_text) <= min(
            2, len(text) // 4, len(other_text) // 4
        ):
            min_root, max_root = sorted([root_by_text[text], root_by_text[other_text]])
            root_by_text = {
                node: min_root if root == max_root else root
                for node, root in root_by_text.items()
            }
    rows = [(kind, text, text.lower()) for kind, text in texts] * 2 + [
        (None, "ab", "ab"),
        ("x", None, None),
    ]
    edges_df = spelling_links(
        spark.createDataFrame(rows, "kind string, text string, form string"), 2, 4
    )
    expected = sorted(
        (text, root) for text, root in root_by_text.items() if text != root
    )
    assert (
        values(graphs.connected_components(edges_df)) == expected
        and 20 < len(expected) < 90
    )


def test_variants_map_to_most_frequent_spelling_without_merging_distinct_athletes(
    spark,
):
    variants = [
        "EXAMPLEAda",
        "AdaExample",
        "A\N{COMBINING ACUTE ACCENT}daEXAMPLE",
        "EXÄMPLEAda",
        "AdaEXAMPLE",
    ]
    entries = [
        (name, "XAA", "w") for name in [*variants, "AdaEXAMPLE", "LiWU", "LiXU", None]
    ]
    entries += [
        ("AdamEXAMPLE", "XAA", "m"),
        ("IdaEXAMPLE", "XBB", "w"),
        ("EdaEXAMPLE", None, "w"),
    ]
    rows = [
        result(n, name, nationality=nation, gender=gender)
        for n, (name, nation, gender) in enumerate(entries)
    ]
    results_df = make_df(spark, "race_results", rows)
    groups_df = name_variants.group_name_variants(results_df)
    assert ("EXAMPLEAda", 1, "AdaEXAMPLE", 5, 6) in values(
        groups_df
    ) and groups_df.count() == 10
    canonical_df = name_variants.with_canonical_names(results_df, groups_df)
    expected = ["AdaEXAMPLE"] * 6 + [name for name, *_ in entries[6:]]
    assert canonical_df.columns == results_df.columns and values(
        canonical_df, "result_id", "name"
    ) == list(enumerate(expected))


def test_grouped_names_share_an_athlete_id(spark, medium_dir):
    ids_by_name = defaultdict(set)
    for row in read_rows(medium_dir, "race_results"):
        ids_by_name[row["name"]] |= {row["athlete_id"]} - {None}
    canonical_names = dict(
        values(rivals.athlete_spelling_groups(spark, medium_dir), "name", "usual_name")
    )
    spelling_pairs = {
        (a, b)
        for a, b in combinations(canonical_names, 2)
        if canonical_names[a] == canonical_names[b]
    }
    id_pairs = {
        (a, b)
        for a, b in combinations(canonical_names, 2)
        if ids_by_name[a] & ids_by_name[b]
    }
    # Some IDs are shared by very different names, which fuzzy matching cannot link.
    assert len(spelling_pairs & id_pairs) >= max(
        0.95 * len(spelling_pairs), 0.6 * len(id_pairs)
    )
