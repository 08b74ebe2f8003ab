"""Find licence texts, notices and names in documents with a generalised suffix automaton.

The automaton indexes every word-level substring of every template. Streaming a document through it gives the matching
statistics: for each word, the longest substring ending there that also occurs in a template. Long matches that appear
in the same order in the document and a template are chained, so a licence is still detected when names are filled in,
sentences are reworded or comment markers are inserted. A chain's coverage is the fraction of the template it matches.

The scan is a single pass over the documents with no shuffle. Only the automaton is sent to the tasks, and
its size is linear in that of the templates.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from importlib.resources import files
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.llm.tasks import to_utf8_bytes, flat_map

# Maps phrases that name a licence to their labels.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
DEFAULT_PHRASES = BASE_PHRASES | {
    "affero general public license": "agpl",
    "all rights reserved": "all-rights-reserved",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons": "creative-commons",
    "eclipse public license": "epl",
    "lesser general public license": "lgpl",
    "mozilla public license": "mpl",
}

# Lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

_MENTION_TYPE = pa.struct(
    {"phrase": pa.string(), "label": pa.string(), "word": pa.int64()}
)
_SPAN_TYPE = pa.struct(
    {
        "label": pa.string(),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "coverage": pa.float64(),
    }
)
_FINDINGS_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "mentions": pa.list_(_MENTION_TYPE),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def load_default_templates() -> list[tuple[str, str]]:
    """Load the bundled ``(label, text)`` templates. Each label has one file, with variants separated by ``---`` lines."""
    template_files = sorted(
        files("lapwise.llm").joinpath("license_texts").iterdir(),
        key=lambda file: file.name,
    )
    texts = {
        file.name.removesuffix(".txt"): file.read_text("utf-8")
        for file in template_files
    }
    return [
        (label, variant)
        for label, text in texts.items()
        for variant in text.split("\n---\n")
    ]


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


class SuffixAutomaton:
    """Generalised suffix automaton over word sequences (Blumer et al., 1987).

    Each state represents the substrings that share the same end positions. ``longest`` is the length of its longest
    substring, ``link`` is its suffix link, and ``moves`` holds its transitions.
    """

    def __init__(self, sequences: Sequence[Sequence[bytes]]):
        self.moves: list[dict[bytes, int]] = [{}]
        self.link, self.longest = [-1], [0]
        self.prefix_states: list[list[int]] = []
        for words in sequences:
            state = 0
            self.prefix_states.append(
                [state := self._extend(state, word) for word in words]
            )

    def _add_state(
        self, max_length: int, link: int, transitions: dict[bytes, int]
    ) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.longest.append(max_length)
        return len(self.moves) - 1

    def _exact_target(self, state: int, word: bytes) -> int:
        """Return the state reached on ``word``, cloning it if it also represents longer substrings."""
        target = self.moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        self.link[target] = self._add_state(
            self.longest[state] + 1, self.link[target], dict(self.moves[target])
        )
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = self.link[target]
            state = self.link[state]
        return self.link[target]

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.moves[state]:
            return self._exact_target(state, word)
        new_state = self._add_state(self.longest[state] + 1, 0, {})
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_target(state, word)
        return new_state

    def suffix_states(self, state: int, min_length: int) -> Iterator[int]:
        """Yield ``state`` and its suffix-link ancestors while they have a substring of at least ``min_length`` words."""
        while self.longest[state] >= min_length:
            yield state
            state = self.link[state]

    def matching_statistics(self, words: Sequence[bytes]) -> list[tuple[int, int, int]]:
        """Return ``(position, length, state)`` for the longest match ending at each word, skipping unmatched words."""
        transitions = self.moves
        link = self.link
        longest = self.longest
        vocabulary = transitions[0]
        matches = []
        state = 0
        length = 0
        prev_position = -1
        for position in [
            position for position, word in enumerate(words) if word in vocabulary
        ]:
            word = words[position]
            if position != prev_position + 1:
                state = length = 0
            while word not in transitions[state]:
                state = link[state]
                length = longest[state]
            state = transitions[state][word]
            length = length + 1
            prev_position = position
            matches.append((position, length, state))
        return matches


class _MatchChain(NamedTuple):
    covered: int
    first_word: int
    last_word: int
    template_end: int


class _LicenseScanner:
    """Scans text with a suffix automaton, indexing the template positions and phrases that end in each state."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        phrases: Mapping[str, str],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        self.min_match = min_match
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        texts = [*(text for _, text in templates), *phrases]
        self.automaton = automaton = SuffixAutomaton(
            [_split_words(text.encode()) for text in texts]
        )
        template_states = automaton.prefix_states[: len(templates)]
        phrase_states = automaton.prefix_states[len(templates) :]
        if (
            min_match < 1
            or any(len(states) < min_match for states in template_states)
            or not all(phrase_states)
        ):
            raise ValueError(
                "A phrase needs a word, and a template min_match words, which is at least 1"
            )
        self.templates = [
            (label, len(states))
            for (label, _), states in zip(templates, template_states)
        ]

        self.template_ends: list[list[tuple[int, int]]] = [[] for _ in automaton.moves]
        for template_id, states in enumerate(template_states):
            for end, prefix_state in enumerate(states):
                for state in automaton.suffix_states(prefix_state, min_match):
                    self.template_ends[state].append((template_id, end))

        phrase_by_state = {
            states[-1]: (len(states), *entry)
            for entry, states in zip(phrases.items(), phrase_states)
        }
        self.phrases_ending = [
            [
                phrase_by_state[suffix]
                for suffix in automaton.suffix_states(state, 1)
                if suffix in phrase_by_state
            ]
            for state in range(len(automaton.moves))
        ]

    def _long_matches(
        self, statistics: list[tuple[int, int, int]]
    ) -> dict[int, list[tuple[int, int, int]]]:
        """Group maximal matches of at least ``min_match`` words by template, as ``(text end, template end, length)``."""
        maximal_matches = {}
        for position, length, match_state in (
            entry for entry in statistics if entry[1] >= self.min_match
        ):
            lengths = {}
            for state in self.automaton.suffix_states(match_state, self.min_match):
                for template_end in self.template_ends[state]:
                    lengths.setdefault(
                        template_end, min(length, self.automaton.longest[state])
                    )
            for (template_id, end), match_length in lengths.items():
                maximal_matches[
                    template_id, position - match_length, end - match_length
                ] = (position, end, match_length)
        by_template = defaultdict(list)
        for (template_id, *_), match in maximal_matches.items():
            by_template[template_id].append(match)
        return by_template

    def _chains(self, matches: list[tuple[int, int, int]]) -> list[_MatchChain]:
        """Return the highest-coverage chain ending at each match."""
        chains: list[_MatchChain] = []
        for position, end, length in sorted(matches):
            best = _MatchChain(length, position - length + 1, position, end)
            for previous in reversed(chains):
                text_distance = position - previous.last_word
                template_distance = end - previous.template_end
                if text_distance - length > self.max_gap:
                    break
                gain = min(length, text_distance, template_distance)
                if (
                    gain > 0
                    and template_distance - length <= self.max_gap
                    and previous.covered + gain > best.covered
                ):
                    best = _MatchChain(
                        previous.covered + gain, previous.first_word, position, end
                    )
            chains.append(best)
        return chains

    def _spans(
        self, statistics: list[tuple[int, int, int]], n_words: int
    ) -> list[tuple]:
        """Return licence spans. Where similar licences overlap, prefer the most matched words net of missing ones."""
        candidates = []
        for template_id, matches in self._long_matches(statistics).items():
            label, template_length = self.templates[template_id]
            candidates += [
                (
                    template_length - 2 * chain.covered,
                    label,
                    chain.first_word,
                    chain.last_word,
                    chain.covered / template_length,
                )
                for chain in self._chains(matches)
                if chain.covered >= self.min_coverage * template_length
            ]
        spans, assigned_mask = [], bytearray(n_words)
        for _, label, first, last, coverage in sorted(candidates):
            if 2 * assigned_mask.count(1, first, last + 1) <= last - first:
                assigned_mask[first : last + 1] = b"\1" * (last + 1 - first)
                spans.append((label, first, last, coverage))
        return sorted(spans, key=lambda span: span[1])

    def scan(self, text: bytes) -> list[tuple]:
        words = _split_words(text)
        statistics = self.automaton.matching_statistics(words)
        mentions = [
            (phrase, label, position - phrase_length + 1)
            for position, length, state in statistics
            for phrase_length, phrase, label in self.phrases_ending[state]
            if phrase_length <= length
        ]
        return [(len(words), mentions, self._spans(statistics, len(words)))]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    phrases: Mapping[str, str] = DEFAULT_PHRASES,
    *,
    min_match: int = 4,
    max_gap: int = 25,
    min_coverage: float = 0.7,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan the full text of each document for licence mentions and template matches.

    ``templates`` are ``(label, text)`` pairs. Matches of at least ``min_match`` words are chained across gaps of
    up to ``max_gap`` words. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lowercased, and word positions are zero-based. Returns the id column and:

    - ``n_words``: the word count;
    - ``mentions``: phrase, label and start position of every occurrence of one of ``phrases``;
    - ``spans``: label, first and last word, and coverage of every template match that reaches ``min_coverage``, with
      ties between overlapping matches broken by label order;
    - ``labels``: the sorted, distinct labels from ``mentions`` and ``spans``;
    - ``score``: the highest coverage, or 0 if there are no spans.

    Null or empty text has no words and no findings. Each input row produces one output row, including duplicates and
    rows with a null id. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    templates = load_default_templates() if templates is None else templates
    scanner = _LicenseScanner(templates, phrases, min_match, max_gap, min_coverage)
    texts = docs.select(id_column, to_utf8_bytes(text_column).alias("source"))
    findings = flat_map(texts, lambda: partial(map, scanner.scan), _FINDINGS_SCHEMA)
    labels = F.sort_array(F.array_union("mentions.label", "spans.label"))
    return findings.withColumns(
        {
            "labels": labels,
            "score": F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)),
        }
    )
