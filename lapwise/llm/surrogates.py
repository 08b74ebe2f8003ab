"""Pseudonymize PII with keyed surrogates of the same type, gender, script and format.

Each entity maps to one surrogate across the corpus regardless of formatting, and no two entities share a surrogate.
Candidates are generated from a keyed hash and regenerated if they collide with another entity's surrogate or with
a real value in the corpus. Known given names are instead mapped to each other by a keyed permutation within their
script and gender.

Uses only built-in column functions and joins. Only documents with a PII match are materialized and shuffled.
"""

import hmac
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.functions.text import bind
from lapwise.llm import names
from lapwise.llm.columns import nest_row, text_or_empty, unnest_row
from lapwise.llm.entities import (
    ENTITY_TYPES,
    NAME,
    REGEX_ENTITY_TYPES,
    KeyedRandom,
    EntityType,
    to_code_points,
)
from lapwise.operators.relational import union_all
from lapwise.sources.workspace import materialize, materialize_and_release

_ATTEMPTS_PER_PASS = 3
_PASSES_PER_FORMAT = 2
_MAX_PASSES = 40
_ENTITY_KEY = ["kind", "value"]
_EMPTY_ENTITIES_SQL = "CAST(array() AS ARRAY<STRUCT<kind: STRING, surrogate: STRING>>)"

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
# No entity pattern starts with a plain word followed by another word, so one lookahead avoids trying them all.
_PROSE_PATTERN = r"\p{L}\p{Ll}*+[.,]?\s\p{L}(?<!Bearer .)"
_ANY_KIND_PATTERN = "|".join(
    f"(?:{entity_type.lead})(?:{entity_type.pattern})"
    for entity_type in REGEX_ENTITY_TYPES
)
_STRUCTURED_ENTITY_PATTERN = f"(?!{_PROSE_PATTERN})(?:{_ANY_KIND_PATTERN})"


def _dispatch_by_kind(
    kind: Column, build_expr: Callable[[EntityType], Column]
) -> Column:
    return F.coalesce(
        *(
            F.when(kind == entity_type.name, build_expr(entity_type))
            for entity_type in ENTITY_TYPES
        )
    )


def _build_mention_pattern(people: Column) -> Column:
    """Build a regex matching structured entities and any capitalised word of a detected full name, even on its own."""

    def build_alternation(words: Column) -> Column:
        return F.when(
            words != "", F.concat(F.lit(r"|(?!\p{Ll})(?iu:"), words, F.lit(")"))
        )

    name_pattern = bind(
        F.array_join(names.extract_name_words(people), "|"), build_alternation
    )
    return F.concat_ws(
        "",
        F.lit(f"{_START}(?:{_STRUCTURED_ENTITY_PATTERN}"),
        name_pattern,
        F.lit(f"){_END}"),
    )


def _parse_mention(mention: Column) -> Column:
    """Parse a mention into ``kind``, ``surface`` (without its prefix) and normalized ``value``; null if invalid."""

    def parse_as(entity_type: EntityType) -> Column:
        def build_struct(surface: Column) -> Column:
            value = F.translate(
                surface if entity_type.case_sensitive else F.lower(surface),
                entity_type.separators,
                "",
            )
            is_valid = (surface != "") & (
                entity_type.is_valid(value) if entity_type.is_valid else F.lit(True)
            )
            fields = (
                F.lit(entity_type.name).alias("kind"),
                surface.alias("surface"),
                value.alias("value"),
            )
            return F.when(is_valid, F.struct(*fields))

        return bind(
            F.regexp_extract(
                mention, f"^(?:{entity_type.lead})({entity_type.pattern})$", 1
            ),
            build_struct,
        )

    return F.coalesce(*map(parse_as, ENTITY_TYPES))


def _match_surface_format(
    surface: Column, surrogate: Column, separators: Column
) -> Column:
    """Format a surrogate with the separators and casing of the mention it replaces."""

    def count_non_separators(text: Column) -> Column:
        return F.length(F.call_function("translate", text, separators, F.lit("")))

    def replace_char(char: Column, index: Column) -> Column:
        new_char = surrogate.substr(
            count_non_separators(F.left(surface, index + 1)), F.lit(1)
        )
        return (
            F.when(separators.contains(char), char)
            .when(char != F.lower(char), F.upper(new_char))
            .otherwise(new_char)
        )

    suffix = F.substr(surrogate, count_non_separators(surface) + 1)
    return F.concat(
        F.array_join(F.transform(to_code_points(surface), replace_char), ""), suffix
    )


def _hmac_sha256(secret: str, text: str) -> str:
    return hmac.new(secret.encode(), text.encode(), "sha256").hexdigest()


def _build_given_name_map(secret: str) -> Column:
    """Map each known given name to the next of the same script and gender, in a cyclic order keyed by ``secret``."""
    cycles = [
        sorted(group.lower().split(), key=partial(_hmac_sha256, secret))
        for group in names.GIVEN_NAMES.values()
    ]
    pairs = (
        f"{name}:{next_name}"
        for cycle in cycles
        for name, next_name in zip(cycle, cycle[1:] + cycle[:1])
    )
    return F.str_to_map(F.lit(",".join(pairs)))


def _generate_candidates(
    pending_df: DataFrame, secret: str, pass_number: int
) -> DataFrame:
    """Generate ``_ATTEMPTS_PER_PASS`` candidate ``surrogate`` values for each pending entity."""
    first_attempt = pass_number * _ATTEMPTS_PER_PASS
    inner_hash = F.sha2(
        F.concat_ws(
            "\0", F.lit(_hmac_sha256(secret, "inner")), *_ENTITY_KEY, "attempt"
        ),
        256,
    )
    rng = KeyedRandom(
        F.col("noise"),
        F.lit(pass_number // _PASSES_PER_FORMAT),
        F.lit(pass_number == 0),
        F.col("gender"),
    )
    return (
        pending_df.withColumn(
            "attempt",
            F.explode(
                F.lit(list(range(first_attempt, first_attempt + _ATTEMPTS_PER_PASS)))
            ),
        )
        .withColumn(
            "noise",
            F.sha2(F.concat(F.lit(_hmac_sha256(secret, "outer")), inner_hash), 256),
        )
        .withColumn(
            "surrogate",
            _dispatch_by_kind(
                F.col("kind"), lambda entity_type: entity_type.draw(F.col("value"), rng)
            ),
        )
        .drop("noise", "gender")
    )


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """Assign each distinct ``kind`` and ``value`` a ``surrogate`` that is unique within the kind.

    Collisions are resolved by earliest attempt, then smallest value. An entity that keeps colliding because its
    format's value space is nearly exhausted gets a slightly longer surrogate. An optional ``gender`` column is
    used for a name only if all of its non-null values agree.
    """
    gender_sql = (
        "if(min(gender) = max(gender), min(gender), NULL)"
        if "gender" in entities.columns
        else "min(string(NULL))"
    )
    distinct_df = entities.groupBy(*_ENTITY_KEY).agg(F.expr(f"{gender_sql} AS gender"))
    mapped_name = F.when(
        F.col("kind") == NAME.name,
        F.try_element_at(_build_given_name_map(secret), "value"),
    )
    mapping_df = materialize(
        distinct_df.withColumn("surrogate", mapped_name), "surrogates"
    )
    for pass_number in range(_MAX_PASSES):
        pending_df = mapping_df.filter("surrogate IS NULL")
        if pending_df.isEmpty():
            return mapping_df
        # Reserve real values and assigned surrogates as attempt -1, so they take priority over every candidate.
        reserved_sql = "explode(array_compact(array(value, surrogate))) AS surrogate"
        reserved_df = mapping_df.selectExpr(*_ENTITY_KEY, "-1 AS attempt", reserved_sql)
        accepted_df = (
            _generate_candidates(pending_df, secret, pass_number)
            .unionByName(reserved_df)
            .groupBy("kind", "surrogate")
            .agg(
                F.min(
                    F.struct("attempt", "value", F.col("surrogate").alias("drawn"))
                ).alias("winner")
            )
            .select("kind", "winner.*")
            .filter(
                (F.col("attempt") >= 0)
                & ~F.col("drawn").rlike(f"^(?:{names.GIVEN_NAME_PATTERN.lower()})$")
            )
            .groupBy(*_ENTITY_KEY)
            .agg(F.min_by("drawn", "attempt").alias("drawn"))
        )
        updated_df = mapping_df.join(accepted_df, _ENTITY_KEY, "left").withColumn(
            "surrogate", F.coalesce("surrogate", "drawn")
        )
        mapping_df = materialize_and_release(
            mapping_df, updated_df.drop("drawn"), "surrogates"
        )
    raise RuntimeError(
        "Some kind has more distinct values than there are unused surrogates"
    )


def _build_replacements(flagged_df: DataFrame, secret: str) -> DataFrame:
    """Return the ``edits`` for each ``key``: the replacement ``text`` and ``entity`` of each mention, in order."""
    mentions_df = flagged_df.select(
        "key", F.posexplode("mentions").alias("place", "mention")
    ).distinct()
    mentions_df = mentions_df.withColumn(
        "parsed", _parse_mention(F.col("mention"))
    ).select("key", "place", "mention", "parsed.*")
    mentions_df = materialize(mentions_df, "mentions")
    genders_df = flagged_df.select(
        F.lit(NAME.name).alias("kind"), F.inline(names.infer_genders(F.col("people")))
    )
    surrogates_df = assign_surrogates(
        union_all([mentions_df.filter("kind IS NOT NULL"), genders_df]), secret
    )

    surface = F.col("surface")
    surrogate = F.col("surrogate")
    separators = _dispatch_by_kind(
        F.col("kind"), lambda entity_type: F.lit(entity_type.separators)
    )
    formatted = F.when(surface == F.col("value"), surrogate).otherwise(
        _match_surface_format(surface, surrogate, separators)
    )
    replacement_sql = "coalesce(concat(left(mention, length(mention) - length(surface)), surrogate), mention)"
    edit = F.expr(
        f"struct(place, {replacement_sql} AS text, struct(kind, surrogate) AS entity)"
    )
    return (
        mentions_df.join(surrogates_df, _ENTITY_KEY, "left")
        .withColumn("surrogate", formatted)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(edit)).alias("edits"))
    )


def replace_with_surrogates(
    docs: DataFrame,
    secret: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace PII in each text with surrogates, adding ``entities`` (kind and surrogate, in order) and ``n_entities``.

    Detects e-mail and IP addresses, phone, card, IBAN and social security numbers, secrets, and person names as
    defined in ``names``. Numbers that fail their checksum are left unchanged. Anyone who knows ``secret`` can test
    guesses against the surrogates, and the intermediate tables hold the real values until the application ends, so
    treat both, and the query plans, as being as sensitive as the corpus itself.

    Null, empty and PII-free texts are unchanged. Texts, names and secrets are never truncated. Ids are only used for
    partitioning: they may be null or duplicated, and identical texts get identical results. Other columns are passed
    through, except that those named like an output column are overwritten. Empty input gives empty output.
    """
    text = F.col("row")[text_column]
    has_pii = text_or_empty(text_column).rlike(
        f"{_START}(?:{_STRUCTURED_ENTITY_PATTERN}|{names.PERSON_PATTERN}){_END}"
    )
    join_key = F.struct(
        F.xxhash64(id_column).alias("id"),
        F.unhex(F.sha2(text_column, 256)).alias("text"),
    )
    people = F.array_join(
        F.regexp_extract_all(
            text_column, F.lit(_START + names.PERSON_PATTERN + _END), 0
        ),
        "\n",
    )
    flagged_df = nest_row(docs.filter(has_pii), key=join_key, people=people)
    pattern = _build_mention_pattern(F.col("people"))
    flagged_df = materialize(
        flagged_df.withColumn("mentions", F.regexp_extract_all(text, pattern, 0)),
        "flagged",
    )

    segments = F.zip_with(
        F.split(text, pattern),
        "edits.text",
        lambda gap, edit: F.concat_ws("", gap, edit),
    )
    entities = F.filter("edits.entity", lambda entity: entity["kind"].isNotNull())
    edited_df = flagged_df.join(_build_replacements(flagged_df, secret), "key", "left")
    result_dfs = [
        edited_df.select(
            "row", F.array_join(segments, "").alias("text"), entities.alias("entities")
        ),
        nest_row(
            docs.filter(~has_pii),
            text=F.col(text_column),
            entities=F.expr(_EMPTY_ENTITIES_SQL),
        ),
    ]
    output_columns = {
        text_column: F.col("text"),
        "entities": F.col("entities"),
        "n_entities": F.size("entities").cast("long"),
    }
    return unnest_row(union_all(result_dfs), output_columns)
