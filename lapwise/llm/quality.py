"""Rule-based quality filtering: a table of thresholds compiled into one column expression of built-in functions.

The default thresholds follow Rae et al. (2021), "Scaling Language Models", appendix A.1, and are relaxed where
short, clean documents would fail them. Evaluating a corpus takes a single scan and no shuffle.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.functions.text import bind
from lapwise.llm.columns import nest_row, text_or_empty, unnest_row

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    a and are as at be by for from have in is it not of on or that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
""".split()

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_stop_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)
_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_NGRAM_SIZE = 3


@dataclass(frozen=True)
class Rule:
    """Requires ``count``, divided by the count named in ``per`` if given, to lie within the inclusive bounds."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def __post_init__(self):
        if unknown := {self.count, self.per or self.count} - set(COUNT_COLUMNS):
            raise ValueError(
                f"Rule {self.name} uses {sorted(unknown)}; the counts are {', '.join(COUNT_COLUMNS)}"
            )

    def is_broken(self, counts: Column) -> Column:
        """Return whether the rule is violated. Uses integer arithmetic, so 0/0 and ratios exactly at a bound pass."""

        def excess_over(limit: float) -> Column:
            fraction = Fraction(str(limit))
            return (
                counts[self.count] * fraction.denominator
                - (counts[self.per] if self.per else 1) * fraction.numerator
            )

        too_low = (
            F.lit(False) if self.at_least is None else excess_over(self.at_least) < 0
        )
        return (
            too_low
            if self.at_most is None
            else too_low | (excess_over(self.at_most) > 0)
        )


BASE_RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repeated_phrases", "n_repeat_words", "n_words", at_most=0.5),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", at_least=3, at_most=10),
    Rule("symbols", "n_symbols", "n_words", at_most=0.1),
    Rule("stop_words", "n_stop_words", "n_words", at_least=0.03),
    Rule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, index: (key(item) == key(F.get(sorted_items, index - 1)))
            | (key(item) == key(F.get(sorted_items, index + 1))),
        )

    return bind(F.sort_array(items), keep_adjacent_duplicates)


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once, in O(n log n) time.

    Trigrams are first sorted as integers, with the hash in the high bits and the start index in the low bits. Only
    those that share a hash are then compared by their words.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(_NGRAM_SIZE)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("phrase"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - _NGRAM_SIZE)
    packed_ngrams = F.transform(
        starts,
        lambda start: F.shiftleft(F.xxhash64(*ngram_at(start)), 32).bitwiseOR(start),
    )
    candidates = _filter_duplicates_by_key(
        packed_ngrams, lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _filter_duplicates_by_key(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["phrase"]
    )
    covered_indices = F.flatten(
        F.transform(
            duplicates["start"],
            lambda start: F.sequence(start, start + _NGRAM_SIZE - 1),
        )
    )
    return F.when(
        F.size(words) > _NGRAM_SIZE, F.size(F.array_distinct(covered_indices))
    ).otherwise(0)


def _compute_counts(text: Column, stop_words: Iterable[str]) -> Column:
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.length(text)
            - F.length(F.regexp_replace(text, "[#*$%&|<>]+", "")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(
                    lines, lambda line: F.substring(F.ltrim(line), 1, 1).isin(*"-*•‣◦")
                )
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        return F.struct(
            *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS)
        )

    all_words = F.array_remove(F.split(text, f"[{_WHITESPACE_CHARS}]+"), "")
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    return bind(
        all_words,
        lambda words: bind(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def evaluate_rules(
    text: Column | str,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> Column:
    """Return a struct with the text's ``counts`` and the names of its ``failed_rules``, in the order of ``rules``."""

    def apply_rules(counts: Column) -> Column:
        failed_rules = F.array(
            *(F.when(rule.is_broken(counts), rule.name) for rule in rules)
        ).cast("array<string>")
        return F.struct(
            counts.alias("counts"), F.array_compact(failed_rules).alias("failed_rules")
        )

    return bind(_compute_counts(text_or_empty(text), stop_words), apply_rules)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    text_column: str = "text",
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add ``COUNT_COLUMNS`` (over the full text), ``failed_rules`` and ``kept`` (true if no rule failed) to each row.

    Words are delimited by ASCII whitespace, and blank lines are not counted. A corpus in other languages needs its
    own ``stop_words``.

    Null text is treated as empty: all its counts are 0 and it fails as too short. Rows are evaluated independently, so
    duplicates get the same result. Other columns may hold anything; those that share a name with an output column are
    overwritten. Empty input produces empty output.
    """
    assessed = nest_row(docs, verdict=evaluate_rules(text_column, rules, stop_words))
    failed_rules = F.col("verdict.failed_rules")
    counts = {name: F.col("verdict.counts")[name] for name in COUNT_COLUMNS}
    return unnest_row(
        assessed,
        {**counts, "failed_rules": failed_rules, "kept": F.size(failed_rules) == 0},
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    text_column: str = "text",
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``assess_quality`` would mark as ``kept``, unchanged."""
    return docs.filter(
        F.size(evaluate_rules(text_column, rules, stop_words)["failed_rules"]) == 0
    )
