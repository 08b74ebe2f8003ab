"""Union-free regular expressions over page tokens, inferred by alignment (Crescenzi et al., 2001, "RoadRunner").

An expression is a sequence of terms: text slots, elements containing a nested expression, and groups. Any term can be
optional or repeated; there is no alternation. A page is itself an expression, and aligning two yields one that
matches both. On a text mismatch, the slot is no longer constant. On a tag mismatch, a subsequence that repeats the
preceding one becomes a repeated group, and any other becomes optional.

The implementation avoids recursion, so sequence length and nesting depth are unlimited.
"""

import json
import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import islice

import xxhash

from lapwise.llm.page_tokens import (
    CLOSE,
    COMMENTS_HEADING_RE,
    DOUBTFUL,
    HEADING_TAGS,
    OPEN,
    PLAIN,
)

SLOT, GROUP, PAGE = (("#text", "", PLAIN), ("#group", "", PLAIN), ("#page", "", PLAIN))
_LAYOUT_TAGS = {GROUP[0], "center", "div", "section", "table", "td", "tr"}


@dataclass(slots=True, eq=False, repr=False)
class Term:
    """A node of an expression, with summary statistics of everything it has matched.

    ``text``, ``origin`` and ``topic`` are hashes of a slot's text, the page's longest block and the page's headings;
    each becomes None once two values differ. ``blocks`` is None unless the term occurs in the current page. For a
    slot it is then the index of its text block, or nested pairs of indices. It is never serialized.
    """

    label: tuple[str, str, str]
    body: list["Term"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    seen: int = 1
    chars: int = 0
    link_chars: int = 0
    text: int | None = None
    origin: int | None = None
    topic: int | None = None
    blocks: int | tuple | None = None
    known_contents: dict[tuple, bool] | None = None

    @property
    def is_constant(self) -> bool:
        """Whether this slot had the same text on pages that are neither duplicates nor revisions of each other."""
        return self.text is not None and self.origin is None and self.topic is None

    def walk(self) -> list["Term"]:
        """Return this term and its descendants in breadth-first order."""
        terms = [self]
        for term in terms:
            terms += term.body
        return terms

    def block_numbers(self) -> list[int]:
        """Return the indices of the text blocks this slot matches in the current page."""
        queue = [self.blocks]
        for entry in queue:
            queue += entry if isinstance(entry, tuple) else ()
        return [entry for entry in queue if isinstance(entry, int)]

    def __str__(self) -> str:
        output, stack = [], [self]
        while stack:
            if isinstance(term := stack.pop(), str):
                output.append(term)
                continue
            tag, name, role = term.label
            opening, closing = tag * (term.label == SLOT), ""
            if term.label not in (SLOT, GROUP, PAGE):
                suffix = (f".{name}" if name else "") + (
                    "" if role == PLAIN else f":{role}"
                )
                opening, closing = f"<{tag}{suffix}>", f"</{tag}>"
            if quantifier := (
                ("*" if term.optional else "+")
                if term.repeated
                else "?" * term.optional
            ):
                opening = f"({opening}"
                closing = f"{closing}){quantifier}"
            stack += [
                closing,
                *[item for child in reversed(term.body) for item in (child, " ")][:-1],
                opening,
            ]
        return "".join(output)


def _is_anonymous(term: Term) -> bool:
    return not term.label[1] and term.label[0] in _LAYOUT_TAGS


def _collect_content_labels(term: Term) -> dict[tuple, bool]:
    """Map each child label to whether it is required, flattening anonymous children. The result is cached."""
    uncached = [term] * (term.known_contents is None)
    for parent in uncached:
        uncached += [
            child
            for child in parent.body
            if child.known_contents is None and _is_anonymous(child)
        ]
    for parent in reversed(uncached):
        labels = parent.known_contents = {}
        for child in parent.body:
            for label, required in (
                child.known_contents if _is_anonymous(child) else {child.label: True}
            ).items():
                labels[label] = labels.get(label, False) or (
                    required and not child.optional
                )
    return term.known_contents


def _terms_match(term: Term, other: Term) -> bool:
    """Return whether two terms are the same template node. Anonymous terms are compared by their content labels."""
    if term.label != other.label or not _is_anonymous(term):
        return term.label == other.label
    labels = _collect_content_labels(term)
    other_labels = _collect_content_labels(other)
    n_missing = sum(
        required
        for label, required in (labels | other_labels).items()
        if (label in labels) != (label in other_labels)
    )
    return len(labels.keys() & other_labels.keys()) >= max(1, n_missing)


def _matches_at(terms: list[Term], start: int, pattern: list[Term]) -> bool:
    return len(pattern) <= len(terms) - start and all(
        _terms_match(terms[start + n], expected) for n, expected in enumerate(pattern)
    )


def _get_match_keys(term: Term) -> list[tuple]:
    """Return a term's blocking keys. Two terms can only match if they share a key."""
    keys = (
        [(term.label, label) for label in _collect_content_labels(term)]
        if _is_anonymous(term)
        else [term.label]
    )
    return keys + _get_match_keys(term.body[0]) if term.label == GROUP else keys


def _make_group(terms: list[Term]) -> Term:
    in_current_page = any(term.blocks is not None for term in terms)
    return Term(
        GROUP,
        terms,
        seen=min(term.seen for term in terms),
        blocks=() if in_current_page else None,
    )


def _match_terms_at(
    left: list[Term], i: int, right: list[Term], j: int
) -> tuple[Term, Term, int, int] | None:
    """Return the terms matching at ``i`` and ``j`` and the next indices, or None.

    A group also matches a single occurrence of its body.
    """
    term, other = left[i], right[j]
    if _terms_match(term, other):
        return term, other, i + 1, j + 1
    if term.label == GROUP and _matches_at(right, j, term.body):
        return (
            term,
            _make_group(right[j : j + len(term.body)]),
            i + 1,
            j + len(term.body),
        )
    if other.label == GROUP and _matches_at(left, i, other.body):
        return (
            _make_group(left[i : i + len(other.body)]),
            other,
            i + len(other.body),
            j + 1,
        )
    return None


def _find_next_match(
    left: list[Term], i: int, right: list[Term], j: int, left_index: dict
) -> tuple[int, int]:
    """Return the positions of the next match that skips the fewest terms, or the ends of both sequences.

    ``left_index`` maps match keys to positions in ``left``.
    """
    best = len(left), len(right)
    for right_pos in range(j, len(right)):
        if i + right_pos >= sum(best):
            break
        for positions in (
            left_index.get(key, ()) for key in _get_match_keys(right[right_pos])
        ):
            for left_pos in (
                positions[n]
                for n in range(
                    bisect_left(positions, i),
                    bisect_left(positions, sum(best) - right_pos),
                )
            ):
                if _match_terms_at(left, left_pos, right, right_pos):
                    best = left_pos, right_pos
                    break
    return best


def _align(left: list[Term], right: list[Term]) -> Iterator[tuple[Term, Term | None]]:
    """Align two sequences, yielding matched pairs and ``(term, None)`` for unmatched terms, in order."""
    i, j, left_index = 0, 0, defaultdict(list)
    while i < len(left) and j < len(right):
        if match := _match_terms_at(left, i, right, j):
            term, other, i, j = match
            yield term, other
            continue
        for position, term in enumerate([] if left_index else left):
            for key in _get_match_keys(term):
                left_index[key].append(position)
        next_i, next_j = _find_next_match(left, i, right, j, left_index)
        yield from ((term, None) for term in left[i:next_i] + right[j:next_j])
        i, j = next_i, next_j
    yield from ((term, None) for term in left[i:] + right[j:])


def _merge_summaries(term: Term, other: Term) -> Term:
    """Return a term with the merged summary statistics of both terms and an empty body."""
    return Term(
        term.label,
        [],
        term.optional or other.optional,
        term.repeated or other.repeated,
        term.seen + other.seen,
        term.chars + other.chars,
        term.link_chars + other.link_chars,
        term.text if term.text == other.text else None,
        term.origin if term.origin == other.origin else None,
        term.topic if term.topic == other.topic else None,
        other.blocks if term.blocks is None else (term.blocks, other.blocks),
    )


def generalise(term: Term, other: Term) -> Term:
    """Return a term matching whatever either input matches. Inputs are not modified; unmatched subtrees are shared."""
    queue = [(_merge_summaries(term, other), term, other)]
    for merged, left, right in queue:
        for child, match in _align(left.body, right.body):
            merged.body.append(
                _merge_summaries(child, match)
                if match
                else child if child.optional else _make_optional(child)
            )
            if match and child.label != SLOT:
                queue.append((merged.body[-1], child, match))
    return queue[0][0]


def _make_optional(term: Term) -> Term:
    return replace(term, optional=True)


def _make_repeated(term: Term, other: Term) -> Term:
    merged = generalise(term, other)
    merged.repeated = True
    return merged


def _append_or_merge(terms: list[Term], term: Term) -> None:
    """Append a sibling, or merge it with the previous one into a repeated term if they match."""
    terms.append(
        _make_repeated(terms.pop(), term)
        if terms and _terms_match(terms[-1], term)
        else term
    )


def _find_tandem_repeat_width(terms: list[Term], candidate_ends: list[int]) -> int:
    """Return the width of the shortest tandem repeat at the end of ``terms``, or 0 if there is none.

    The first occurrence must end at one of the positions in ``candidate_ends``.
    """
    for first_end in reversed(candidate_ends):
        width = len(terms) - 1 - first_end
        if width > first_end + 1:
            break
        if width > 1 and all(
            _terms_match(terms[first_end - offset], terms[-1 - offset])
            for offset in range(width)
        ):
            return width
    return 0


def _collapse_tandem_repeats(siblings: list[Term]) -> list[Term]:
    """Collapse consecutive repeats of multi-term sequences into repeated groups."""
    collapsed, pending, positions = [], [], defaultdict(list)
    for term in siblings:
        pending.append(term)
        if (
            collapsed
            and len(collapsed[-1].body) == len(pending)
            and _matches_at(pending, 0, collapsed[-1].body)
        ):
            collapsed[-1] = _make_repeated(collapsed[-1], _make_group(pending))
        elif width := min(
            filter(
                None,
                (
                    _find_tandem_repeat_width(pending, positions[key])
                    for key in _get_match_keys(term)
                ),
            ),
            default=0,
        ):
            collapsed += [
                *pending[: -2 * width],
                _make_repeated(
                    _make_group(pending[-2 * width : -width]),
                    _make_group(pending[-width:]),
                ),
            ]
        else:
            for key in _get_match_keys(term):
                positions[key].append(len(pending) - 1)
            continue
        pending, positions = [], defaultdict(list)
    return collapsed + pending


def _apply_heading_hint(container: Term, heading: str) -> None:
    """Mark a container ``DOUBTFUL`` if it starts with a heading like "12 comments", as if it were named that way."""
    if (
        not container.body
        and container.label != PAGE
        and container.label[2] == PLAIN
        and COMMENTS_HEADING_RE.fullmatch(heading)
    ):
        container.label = (*container.label[:2], DOUBTFUL)


def build_page_expression(tokens: Iterable[tuple]) -> tuple[Term, list[str]]:
    """Return a single page's expression, omitting elements without text, and the page's text blocks."""
    stack = [Term(PAGE, blocks=())]
    blocks = []
    headings = []

    def close_element() -> Term:
        element = stack.pop()
        if len(element.body) > 3:
            element.body = _collapse_tandem_repeats(element.body)
        if element.body and stack:
            _append_or_merge(stack[-1].body, element)
        return element

    for kind, value in tokens:
        if kind == OPEN:
            stack.append(Term(value, blocks=()))
        elif kind == CLOSE:
            close_element()
        else:
            block, link_chars = value
            digest = xxhash.xxh32_intdigest(block.encode())
            _append_or_merge(
                stack[-1].body,
                Term(
                    SLOT,
                    chars=len(block),
                    link_chars=link_chars,
                    text=digest,
                    blocks=len(blocks),
                ),
            )
            blocks.append(block)
            if stack[-1].label[0] in HEADING_TAGS:
                headings.append(block)
                _apply_heading_hint(stack[-2], block)
    while stack:
        page = close_element()
    origin_hash = xxhash.xxh32_intdigest(max(blocks, key=len, default="").encode())
    topic_hash = (
        xxhash.xxh32_intdigest("\n".join(headings).encode())
        if headings
        else origin_hash
    )
    for term in page.walk():
        if term.label == SLOT:
            term.origin, term.topic = origin_hash, topic_hash
    return page, blocks


def _prune_wrapper(wrapper: Term, min_share: float) -> Term:
    terms = wrapper.walk()
    min_count = min_share * wrapper.seen
    if sum(term.seen for term in terms) < min_count * len(terms):
        for term in reversed(terms):
            term.body = [
                child
                for child in term.body
                if child.seen >= min_count and (child.body or child.label == SLOT)
            ]
            term.known_contents = None
    return wrapper


def induce_template(wrappers: Iterable[Term], min_share: float) -> Term:
    """Merge wrappers into one at most ``1 / min_share`` times the size of an average page. Inputs may be mutated.

    The limit is only exceeded when pages share almost no structure. Terms seen in less than ``min_share`` of the pages
    are then pruned, as they are page-specific rather than part of a template. Wrappers with similar page counts are
    merged first, so a term is never judged rare by comparing a handful of pages against a very large number.
    """

    def merge(earlier: Term, later: Term) -> Term:
        return _prune_wrapper(generalise(earlier, later), min_share)

    stack: list[Term] = []
    for wrapper in wrappers:
        while stack and stack[-1].seen < 2 * wrapper.seen:
            wrapper = merge(stack.pop(), wrapper)
        stack.append(wrapper)
    return reduce(lambda later, earlier: merge(earlier, later), reversed(stack))


def serialize_wrapper(wrapper: Term) -> bytes:
    """Serialize a wrapper as compressed JSON: a flat list of its terms in breadth-first order."""

    def to_record(term: Term) -> tuple:
        counts = (term.seen, term.chars, term.link_chars)
        hashes = (term.text, term.origin, term.topic)
        return (
            term.label,
            len(term.body),
            term.optional,
            term.repeated,
            *counts,
            *hashes,
        )

    return zlib.compress(json.dumps(list(map(to_record, wrapper.walk()))).encode())


def load(stored: bytes) -> Term:
    """Deserialize a wrapper written by ``serialize_wrapper``."""
    records = json.loads(zlib.decompress(stored))
    terms = [Term(tuple(label), [], *summary) for label, _, *summary in records]
    descendants = iter(terms[1:])
    for term, (_, n_children, *_) in zip(terms, records):
        term.body = list(islice(descendants, n_children))
    return terms[0]
