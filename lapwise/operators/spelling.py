"""Fuzzy matching of unknown strings to known spellings, using an edit-distance join that avoids a cross join.

Split a known string into d + 1 chunks. If another string is within d edits of it, at least one chunk is unchanged and
appears there as a q-gram near its original offset (Qin et al., 2011; Li et al., 2011, "Pass-Join"). Chunks are therefore
equi-joined with q-grams, and the edit distance is computed only for the resulting candidate pairs.

The distance threshold increases one edit at a time. Most misspellings are resolved at one edit, where half of a string
must match and there are few false candidates. Only the rest move on to higher thresholds and their shorter chunks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.functions.text import remove_white_space
from lapwise.operators.relational import TILE_KEY, in_tiles, lookup_join, union_all
from lapwise.sources.workspace import materialize

MAX_DISTANCE = 3

# A chunk shared by many strings is a hot join key, so it is split into tiles of this many strings per side.
_TILE_TEXTS = 1_000


def normalize_text(text: Column) -> Column:
    """Lowercase a string and remove its whitespace for comparison. Accents and Unicode form are preserved."""
    return F.lower(remove_white_space(text))


def _with_chunks(rows: DataFrame, max_edits: int) -> DataFrame:
    """Explode each row into one row per ``chunk`` of a string of length ``size``, with its ``start`` and ``width``."""
    start, end = (
        f"{chunk} * bigint(size) DIV {max_edits + 1}"
        for chunk in ("chunk", "(chunk + 1)")
    )
    chunks = rows.selectExpr("*", f"explode(sequence(0, {max_edits})) AS chunk")
    return chunks.selectExpr(
        "*", f"int({start}) AS start", f"int({end} - {start}) AS width"
    )


def _signature_sql(place: str) -> str:
    return f"xxhash64(kind, size, chunk, substr(form, {place} + 1, width)) AS signature"


def _build_chunk_signatures(known: DataFrame, max_edits: int) -> DataFrame:
    return _with_chunks(
        known.withColumn("size", F.length("form")), max_edits
    ).selectExpr(
        _signature_sql("start"),
        "kind AS known_kind",
        "form AS known_form",
        "suggestion",
        "spellings",
    )


def _build_qgram_signatures(unknown: DataFrame, max_edits: int) -> DataFrame:
    """Build signatures for the q-grams that could be an unchanged chunk of a known string within ``max_edits``.

    Some unchanged chunk i has at most i edits before it and the remaining edits after it. This bounds
    how far it can have shifted relative to either end.
    """
    sizes_sql = f"explode(sequence(greatest(length(form) - {max_edits}, 0), length(form) + {max_edits})) AS size"
    edits_after_sql = f"({max_edits} - chunk)"
    return (
        _with_chunks(unknown.selectExpr("*", sizes_sql), max_edits)
        .selectExpr(
            "*",
            f"greatest(0, start - chunk, start + length(form) - size - {edits_after_sql}) AS earliest",
            f"least(length(form) - width, start + chunk, start + length(form) - size + {edits_after_sql}) AS latest",
        )
        .selectExpr(
            "*",
            "explode(if(earliest <= latest, sequence(earliest, latest), NULL)) AS place",
        )
        .selectExpr(_signature_sql("place"), "kind", "form")
    )


def _group_by_form(texts: DataFrame) -> DataFrame:
    """Group by kind and form, with the first text in sort order as ``suggestion`` and the count as ``spellings``."""
    return texts.groupBy("kind", "form").agg(
        F.expr("min(text) AS suggestion"), F.expr("count(*) AS spellings")
    )


def _join_within_distance(
    unknown: DataFrame, known: DataFrame, max_edits: int
) -> DataFrame:
    """Join unknown and known forms within ``max_edits`` and add their ``distance``. Pairs repeat per shared chunk."""
    qgrams, chunks = in_tiles(
        _build_qgram_signatures(unknown, max_edits),
        _build_chunk_signatures(known, max_edits),
        "signature",
        _TILE_TEXTS,
        _TILE_TEXTS,
    )
    return (
        qgrams.join(chunks.hint("merge"), ["signature", *TILE_KEY])
        .withColumn("distance", F.levenshtein("form", "known_form", max_edits))
        .filter("if(kind = known_kind, distance, -1) >= 0")
    )


def _find_nearest_forms(
    unknown: DataFrame, known: DataFrame, max_edits: int
) -> DataFrame:
    """Return the minimum ``distance``, suggestion and candidate count per unknown form matched within ``max_edits``."""
    return (
        _join_within_distance(unknown, known, max_edits)
        .select("kind", "form", "distance", "suggestion", "spellings")
        .distinct()
        .groupBy("kind", "form", "distance")
        .agg(
            F.expr("min(suggestion) AS suggestion"),
            F.expr("sum(spellings) AS candidates"),
        )
        .groupBy("kind", "form")
        .agg(F.expr("min(struct(distance, suggestion, candidates)) AS nearest"))
    )


def find_nearest_spellings(
    unknown: DataFrame, known: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """For each distinct ``kind`` and ``text`` in ``unknown``, find the nearest ``text`` of that kind in ``known``.

    ``distance`` is the Levenshtein distance, in code points, between the forms produced by ``normalize_text``.
    ``candidates`` counts the distinct known texts at that distance, and ``suggestion`` is the first in sort order. With
    no match within ``max_distance``, ``candidates`` is 0 and the other two are null. Rows with a null are dropped.
    """

    def with_normalized_form(texts: DataFrame) -> DataFrame:
        return (
            texts.select("kind", "text")
            .dropna()
            .distinct()
            .withColumn("form", normalize_text(F.col("text")))
        )

    join_keys = ["kind", "form"]
    unknown_texts = materialize(with_normalized_form(unknown), "unknown-texts")
    known_forms = materialize(
        _group_by_form(with_normalized_form(known)), "known-texts"
    )

    unmatched = unknown_texts.select(*join_keys).distinct()
    matches = []
    for max_edits in range(min(1, max_distance), max_distance + 1):
        matches.append(
            materialize(
                _find_nearest_forms(unmatched, known_forms, max_edits), "nearest-texts"
            )
        )
        unmatched = unmatched.join(matches[-1], join_keys, "left_anti")
    return unknown_texts.join(union_all(matches), join_keys, "left").selectExpr(
        "kind",
        "text AS unknown_text",
        "nearest.suggestion",
        "nearest.distance",
        "coalesce(nearest.candidates, 0) AS candidates",
    )


def spelling_links(
    texts: DataFrame, max_distance: int, letters_per_edit: int
) -> DataFrame:
    """Build ``source`` to ``target`` edges connecting each ``text`` to those of its ``kind`` with a similar ``form``.

    Forms are similar within ``max_distance`` edits, capped at one edit per ``letters_per_edit`` of the shorter form,
    because two edits can turn one short name into another. Texts with the same form link to the first in sort order,
    and only that one links to other forms. A text may have several kinds. Rows with a null are dropped.
    """
    texts = materialize(
        texts.select("kind", "text", "form").dropna().distinct(), "spelt-texts"
    )
    forms = materialize(_group_by_form(texts), "forms")
    similar_pairs = _join_within_distance(
        forms.select("kind", "form"), forms, max_distance
    ).filter(
        f"form < known_form AND distance * {letters_per_edit} <= least(length(form), length(known_form))"
    )
    sources = texts.unionByName(
        similar_pairs.selectExpr("kind", "form", "suggestion AS text")
    )
    return lookup_join(sources, forms, ["kind", "form"]).selectExpr(
        "text AS source", "suggestion AS target"
    )
