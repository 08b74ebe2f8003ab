"""Select the article blocks of a page that has been aligned with its host's wrapper (the induced page template).

Variable slots determine the content region. The main container is the one with the most variable, non-link text on
average, and sibling containers are included if they continue the article. Markup hints raise or lower the weights.
Within the region, all prose, lists, tables and code are kept, and only detected boilerplate is removed.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

from lapwise.llm.page_tokens import ARTICLE, DOUBTFUL, HEADING_TAGS, NAMED_FURNITURE
from lapwise.llm.wrappers import GROUP, SLOT, Term

_DISPLAY_TAGS = {"blockquote", "dl", "figure", "ol", "pre", "table", "ul"}
_BODY_TEXT_TAGS = {"p", *_DISPLAY_TAGS}
_PROSE_TAGS = {SLOT[0], *_BODY_TEXT_TAGS, *HEADING_TAGS} - {"table"}
_CONTENT_TAGS = {
    "caption",
    "dd",
    "dt",
    "figcaption",
    "li",
    "td",
    "th",
    "tr",
    *_BODY_TEXT_TAGS,
    *HEADING_TAGS,
}
_ARTICLE_TAGS = {"article", "h1", "main"}

# Weight multipliers by role: boost text marked up as the article and penalise likely boilerplate.
_ROLE_WEIGHTS = {ARTICLE: 10, DOUBTFUL: 1 / 3, NAMED_FURNITURE: 1 / 10}
# A container is treated as separate from the surrounding prose if it outweighs that prose by this factor.
_CONTAINER_WEIGHT_RATIO = 4
_LINK_DENSITY_THRESHOLD = 0.8


class _PageNode:
    """A wrapper term that occurs on this page, annotated with statistics from the wrapper.

    ``weight`` is its average amount of variable, non-link text. A record list, such as reader comments, is weighted
    as a single record, and ``listed`` is the fraction of the weight that comes from such lists. ``leads_away`` is
    true if any of its blocks is essentially just a link, such as a teaser title.
    """

    def __init__(self, term: Term, parent: Term):
        self.term, (self.tag, _, self.role), self.turns = (
            term,
            term.label,
            term.seen / parent.seen,
        )
        self.parts: list[_PageNode] = []
        self.tags = {self.tag}
        self.varies = term.label == SLOT and not term.is_constant
        self.listed = 0.0
        self.weight = self.varies * (term.chars - term.link_chars) / term.seen
        self.link_excess = term.link_chars - _LINK_DENSITY_THRESHOLD * term.chars
        self.leads_away = self.link_excess > 0

    @property
    def is_prose(self) -> bool:
        """Whether the node is a paragraph-like element, a table with headers, or a repeated text-only container."""
        if self.tag in _PROSE_TAGS or (
            self.tag == "table" and "th" in self.tags and "p" not in self.tags
        ):
            return True
        return self.turns > 1 and all(term.label == SLOT for term in self.term.body)

    @property
    def is_list(self) -> bool:
        """Whether the node is a record that typically repeats within its parent."""
        is_repeated_container = (
            self.turns > 1 and self.tag != "section" and not self.is_prose
        )
        return is_repeated_container and any(
            not term.optional for term in self.term.body
        )

    @property
    def is_furniture(self) -> bool:
        """Whether the node is an empty element, or is named like page chrome and does not appear to wrap the article."""
        if self.role != NAMED_FURNITURE or self.tags & _ARTICLE_TAGS:
            return not self.parts and self.term.label != SLOT
        return not (
            self.tag == "form" and "p" in self.tags and self.tags & HEADING_TAGS
        )

    @property
    def is_boilerplate(self) -> bool:
        """Whether the node should be excluded even though it lies inside the article region."""
        is_link_heavy = self.link_excess > 0
        if self.role == NAMED_FURNITURE or self.tag in HEADING_TAGS:
            return self.role == NAMED_FURNITURE
        if self.role == DOUBTFUL:
            return (
                is_link_heavy
                or not self.varies
                or self.listed > 0.5
                or not self.tags & (_BODY_TEXT_TAGS | HEADING_TAGS)
            )
        if self.varies or is_link_heavy:
            return not self.varies
        if self.tag in _CONTENT_TAGS:
            return self.tag == "p" and self.term.label[1] != ""
        return not self.tags & _DISPLAY_TAGS and any(
            child.tag not in HEADING_TAGS for child in self.parts
        )

    def sum_up(self) -> None:
        """Drop page chrome from the child nodes in ``parts`` and aggregate the statistics of the rest."""
        self.parts = [child for child in self.parts if not child.is_furniture]
        for child in self.parts:
            child_weight = child.weight * (1 if child.is_list else child.turns)
            self.weight += child_weight
            self.listed += child_weight * (1 if child.is_list else child.listed)
            self.link_excess += child.link_excess
            self.leads_away |= child.leads_away
            self.varies |= child.varies
            self.tags |= child.tags
        self.listed = (
            self.listed / self.weight
            if self.weight and not (self.tag == "table" and self.is_prose)
            else 0
        )
        if self.role != DOUBTFUL or not self.tags & _ARTICLE_TAGS:
            self.weight *= _ROLE_WEIGHTS.get(self.role, 1)


class _TextBlock(NamedTuple):
    """A text block and its enclosing tag. If ``is_sure`` is false, it is kept only between high-confidence blocks."""

    number: int
    tag: str
    varies: bool
    is_sure: bool


def _build_page_tree(page: Term) -> _PageNode:
    """Build a node tree from the page's terms, flattening groups, and return its root."""
    nodes = [_PageNode(page, page)]
    for node in nodes:
        terms = (
            term
            for child in node.term.body
            for term in (child.body if child.label == GROUP else [child])
        )
        node.parts = [
            _PageNode(term, node.term) for term in terms if term.blocks is not None
        ]
        nodes += node.parts
    for node in reversed(nodes):
        if node.parts:
            node.sum_up()
    return nodes[0]


def _has_similar_siblings(node: _PageNode, siblings: list[_PageNode]) -> bool:
    """Return whether a container is one of several similar sections. Grid rows with no shared structure don't count."""
    is_repeated = node.turns > 1 and any(
        not term.optional or term.label[0] in _PROSE_TAGS for term in node.term.body
    )
    return is_repeated or (
        node.term.label[1] != ""
        and sum(other.term.label == node.term.label for other in siblings) > 1
    )


def _find_main_content_path(root: _PageNode) -> list[_PageNode]:
    """Return the path to the main container, descending into the highest-weight child until its siblings are prose too."""
    path = [root]
    while (node := path[-1]).tag != "article":
        containers = [child for child in node.parts if not child.is_prose]
        candidate = max(
            containers, key=lambda container: container.weight, default=None
        )
        if candidate is None or (
            candidate.role != ARTICLE and _has_similar_siblings(candidate, containers)
        ):
            break
        prose_weight = sum(
            child.weight * child.turns
            for child in node.parts
            if child.is_prose and child.tag != "h1"
        )
        is_unclosed_tag = (
            prose_weight
            and candidate.term.label == node.term.label
            and not candidate.tags & _ARTICLE_TAGS
        )
        if (
            is_unclosed_tag
            or candidate.weight <= _CONTAINER_WEIGHT_RATIO * prose_weight
        ):
            break
        path.append(candidate)
    return path


def _iter_content_blocks(
    nodes: list[_PageNode], parent_tag: str, has_article_markup: bool
) -> Iterator[_TextBlock]:
    """Yield the non-boilerplate blocks under ``nodes``. Link lists are high-confidence only with article markup."""
    stack = [(node, parent_tag, parent_tag in _CONTENT_TAGS, True) for node in nodes]
    while stack:
        node, tag, in_content, is_confident = stack.pop()
        if node.term.label == SLOT:
            if in_content or (node.varies and node.link_excess <= 0):
                yield from (
                    _TextBlock(index, tag, node.varies, is_confident)
                    for index in node.term.block_numbers()
                )
        elif not node.is_boilerplate:
            is_confident &= (
                has_article_markup
                or node.link_excess <= 0
                or node.tag == "p"
                or node.tag in HEADING_TAGS
            )
            stack += [
                (child, node.tag, in_content or node.tag in _CONTENT_TAGS, is_confident)
                for child in node.parts
            ]


class _Sibling(NamedTuple):
    """A node off the main content path whose parent is the element at ``depth`` of that path."""

    depth: int
    part: _PageNode
    blocks: list[_TextBlock]


def _find_headline(
    siblings: list[_Sibling], start: int
) -> tuple[_TextBlock, int] | None:
    """Return the last ``h1`` before block ``start`` and its depth, falling back to the nearest sibling heading."""
    candidates = [
        (block.tag == "h1", block, depth)
        for depth, node, blocks in siblings
        for block in blocks
        if block.number < start and block.varies
        if block.tag == "h1"
        or (node.tag in HEADING_TAGS and depth == siblings[-1].depth)
    ]
    return max(candidates)[1:] if candidates else None


def _iter_surrounding_blocks(
    path: list[_PageNode], main_blocks: list[_TextBlock], article_depth: int | None
) -> Iterator[_TextBlock]:
    """Yield the article blocks outside the main container: the headline, the lead and any continuation containers.

    The search scope is the element marked up as the article, or else the common ancestor of the headline and the main
    container, or else the nearest siblings, where only body text of comparable weight counts. A record list could be
    article steps, comments or teasers, so it is included only if it is inside article markup and has no link blocks.
    """
    has_article_markup = article_depth is not None
    siblings = [
        _Sibling(
            depth,
            node,
            list(_iter_content_blocks([node], parent.tag, has_article_markup)),
        )
        for depth, (parent, child) in enumerate(pairwise(path))
        for node in parent.parts
        if node is not child and node.weight
    ]
    if not siblings:
        return
    first_block = min(main_blocks)
    has_headline = any(block.tag == "h1" for block in main_blocks)
    headline, scope_depth = (
        None if has_headline else _find_headline(siblings, first_block.number)
    ) or (None, siblings[-1].depth)
    if headline:
        yield headline
    starts_article = has_headline or (
        first_block.tag in HEADING_TAGS and not has_article_markup
    )
    start = (headline or first_block).number if headline or starts_article else -1
    has_common_container = headline is not None and scope_depth > 0

    for depth, node, blocks in siblings:
        in_scope = depth >= (article_depth if has_article_markup else scope_depth)
        is_unrelated_list = (node.is_list or node.listed > 0.5) and (
            node.leads_away or not has_article_markup
        )
        if is_unrelated_list or not (in_scope or headline in blocks):
            continue
        is_comparable = (
            has_common_container
            or _CONTAINER_WEIGHT_RATIO * node.weight * max(node.turns, 1)
            >= path[-1].weight
        )
        is_continuation = in_scope and (
            has_article_markup
            or (is_comparable and node.tags & (_BODY_TEXT_TAGS | HEADING_TAGS))
        )
        end = (
            float("inf") if is_continuation else first_block.number if headline else -1
        )
        yield from (block for block in blocks if start < block.number < end)


def select_article_blocks(page: Term) -> list[int]:
    """Return the sorted indices of the blocks that make up a page's article."""
    path = _find_main_content_path(_build_page_tree(page))
    article_depth = max(
        (depth for depth, node in enumerate(path) if node.role == ARTICLE), default=None
    )
    blocks = list(
        _iter_content_blocks(path[-1].parts, path[-1].tag, article_depth is not None)
    )
    blocks += (
        list(_iter_surrounding_blocks(path, blocks, article_depth)) if blocks else []
    )
    confident_indices = sorted(block.number for block in blocks if block.is_sure)
    return sorted(
        block.number
        for block in blocks
        if confident_indices
        and confident_indices[0] <= block.number <= confident_indices[-1]
    )
